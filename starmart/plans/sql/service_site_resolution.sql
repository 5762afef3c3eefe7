SELECT s.id AS id_servicio, u.sede_id AS id_sede, se.cliente_id AS id_cliente_sede,
       s.cliente_id AS id_cliente_servicio,
       COALESCE(se.cliente_id <> s.cliente_id, false) AS client_differs
FROM servicio s LEFT JOIN usuario u ON s.usuario_id = u.id LEFT JOIN sede se ON u.sede_id = se.sede_id
