-- uses: warehouse
SELECT servicio_id AS id_servicio, count(DISTINCT ts) AS assignments, min(ts) AS first_assigned, max(ts) AS last_assigned
FROM wh_history WHERE estado_id = 2
GROUP BY servicio_id HAVING count(DISTINCT ts) > 1
