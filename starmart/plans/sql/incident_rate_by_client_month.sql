-- uses: warehouse
WITH s AS (
  SELECT u.id_cliente, f.year, f.month, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
  FROM hecho_servicios h JOIN dim_ubicacion u USING (key_dim_ubicacion) JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2, 3),
i AS (
  SELECT u.id_cliente, f.year, f.month, sum(n.cantidad_novedades) AS incidents
  FROM hecho_novedades n JOIN dim_ubicacion u USING (key_dim_ubicacion) JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2, 3)
SELECT s.id_cliente, s.year, s.month, s.services, CAST(COALESCE(i.incidents, 0) AS BIGINT) AS incidents,
       100.0 * CAST(COALESCE(i.incidents, 0) AS DOUBLE) / s.services::DOUBLE AS per_100
FROM s LEFT JOIN i USING (id_cliente, year, month) WHERE s.services > 0
