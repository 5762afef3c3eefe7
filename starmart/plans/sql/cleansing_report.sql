-- uses: warehouse
WITH lc AS (
  SELECT r.* FROM wh_lifecycle r JOIN wh_kept_services k ON r.id_servicio = k.id),
inc AS (SELECT servicio_id, fecha_utc, count(*) AS c FROM wh_incidents GROUP BY 1, 2)
SELECT 'services_in' AS metric, (SELECT count(*) FROM servicio) AS n
UNION ALL SELECT 'services_no_keys', (SELECT count(*) FROM servicio) - (SELECT count(*) FROM wh_kept_services)
UNION ALL SELECT 'services_out', (SELECT count(*) FROM wh_kept_services)
UNION ALL SELECT 'nulled_asignacion', (SELECT sum(over_asignacion) FROM lc)
UNION ALL SELECT 'nulled_recogida', (SELECT sum(over_recogida) FROM lc)
UNION ALL SELECT 'nulled_entrega', (SELECT sum(over_entrega) FROM lc)
UNION ALL SELECT 'nulled_cierre', (SELECT sum(over_cierre) FROM lc)
UNION ALL SELECT 'nulled_total', (SELECT sum(over_total) FROM lc)
UNION ALL SELECT 'incidents_in', (SELECT count(*) FROM novedad)
UNION ALL SELECT 'incidents_no_service_or_time', (SELECT count(*) FROM novedad) - (SELECT count(*) FROM wh_incidents)
UNION ALL SELECT 'incidents_burst', (SELECT count(*) FROM wh_incidents_ranked WHERE rank > 7)
UNION ALL SELECT 'incidents_no_keys', (SELECT count(*) FROM wh_incidents_ranked r, params p WHERE rank <= 7 AND (r.fecha_utc < p.cal_start OR r.fecha_utc > p.cal_end))
UNION ALL SELECT 'incidents_out', (SELECT count(*) FROM hecho_novedades)
