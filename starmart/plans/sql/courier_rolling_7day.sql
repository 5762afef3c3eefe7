-- uses: warehouse
WITH d AS (
  SELECT m.id_mensajero, f.date AS fecha, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
  FROM hecho_servicios h JOIN dim_mensajero m USING (key_dim_mensajero) JOIN dim_fecha f USING (key_dim_fecha)
  WHERE m.id_mensajero <> -1 GROUP BY 1, 2)
SELECT a.id_mensajero, a.fecha, a.services,
       (SELECT CAST(sum(b.services) AS BIGINT) FROM d b
        WHERE b.id_mensajero = a.id_mensajero AND b.fecha BETWEEN a.fecha - 6 AND a.fecha) AS services_7d
FROM d a
