-- uses: warehouse
SELECT f.year, f.month, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services,
       (sum(CAST(round(h.tiempo_fase_asignacion * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_fase_asignacion)::DOUBLE / 60000000.0) AS avg_asignacion, (sum(CAST(round(h.tiempo_fase_recogida * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_fase_recogida)::DOUBLE / 60000000.0) AS avg_recogida,
       (sum(CAST(round(h.tiempo_fase_entrega * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_fase_entrega)::DOUBLE / 60000000.0) AS avg_entrega, (sum(CAST(round(h.tiempo_fase_cierre * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_fase_cierre)::DOUBLE / 60000000.0) AS avg_cierre,
       (sum(CAST(round(h.tiempo_total_minutos * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_total_minutos)::DOUBLE / 60000000.0) AS avg_total
FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2
