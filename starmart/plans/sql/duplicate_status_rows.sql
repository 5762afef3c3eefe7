SELECT servicio_id, estado_id, fecha, hora, es_prueba, count(*) AS copies
FROM estado_servicio GROUP BY ALL HAVING count(*) > 1
