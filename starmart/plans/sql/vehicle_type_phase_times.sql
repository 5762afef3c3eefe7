-- uses: warehouse
SELECT m.tipo_vehiculo, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services,
       (sum(CAST(round(h.tiempo_fase_recogida * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_fase_recogida)::DOUBLE / 60000000.0) AS avg_recogida, (sum(CAST(round(h.tiempo_fase_entrega * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_fase_entrega)::DOUBLE / 60000000.0) AS avg_entrega,
       (sum(CAST(round(h.tiempo_total_minutos * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_total_minutos)::DOUBLE / 60000000.0) AS avg_total
FROM hecho_servicios h JOIN dim_mensajero m USING (key_dim_mensajero) GROUP BY 1
