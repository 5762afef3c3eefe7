-- uses: warehouse
WITH p AS (
  SELECT u.id_cliente, m.id_mensajero, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
  FROM hecho_servicios h JOIN dim_ubicacion u USING (key_dim_ubicacion) JOIN dim_mensajero m USING (key_dim_mensajero)
  GROUP BY 1, 2)
SELECT id_cliente, id_mensajero, services, client_services, services::DOUBLE / client_services::DOUBLE AS share FROM (
  SELECT *, CAST(sum(services) OVER (PARTITION BY id_cliente) AS BIGINT) AS client_services,
         row_number() OVER (PARTITION BY id_cliente ORDER BY services DESC, id_mensajero) AS r FROM p)
WHERE r = 1
