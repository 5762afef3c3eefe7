-- uses: warehouse
WITH s AS (
  SELECT key_dim_mensajero, sum(cantidad_servicios) AS services,
         sum(CASE WHEN e.id_estado IN (5, 6) THEN cantidad_servicios ELSE 0 END) AS finished,
         sum(cantidad_paquetes) AS packages, (sum(CAST(round(tiempo_total_minutos * 60000000) AS BIGINT))::DOUBLE / count(tiempo_total_minutos)::DOUBLE / 60000000.0) AS avg_total_minutes,
         (sum(CAST(round(tiempo_fase_entrega * 60000000) AS BIGINT))::DOUBLE / count(tiempo_fase_entrega)::DOUBLE / 60000000.0) AS avg_entrega_minutes
  FROM hecho_servicios h JOIN dim_estado e USING (key_dim_estado) GROUP BY 1),
i AS (SELECT key_dim_mensajero, sum(cantidad_novedades) AS incidents FROM hecho_novedades GROUP BY 1)
SELECT m.id_mensajero, m.username, CAST(COALESCE(s.services, 0) AS BIGINT) AS services,
       CAST(COALESCE(s.finished, 0) AS BIGINT) AS finished, CAST(COALESCE(s.packages, 0) AS BIGINT) AS packages,
       s.avg_total_minutes, s.avg_entrega_minutes, CAST(COALESCE(i.incidents, 0) AS BIGINT) AS incidents
FROM dim_mensajero m LEFT JOIN s USING (key_dim_mensajero) LEFT JOIN i USING (key_dim_mensajero)
WHERE s.services IS NOT NULL OR i.incidents IS NOT NULL
