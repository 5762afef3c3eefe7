-- uses: warehouse
SELECT * FROM (
  SELECT id_cliente, nombre_cliente, id_sede, sede_nombre, services,
         CAST(rank() OVER (PARTITION BY id_cliente ORDER BY services DESC) AS INTEGER) AS rank
  FROM (SELECT u.id_cliente, u.nombre_cliente, u.id_sede, u.sede_nombre, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
        FROM hecho_servicios h JOIN dim_ubicacion u USING (key_dim_ubicacion) GROUP BY 1, 2, 3, 4))
WHERE rank <= 3
