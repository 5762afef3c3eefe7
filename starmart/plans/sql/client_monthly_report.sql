-- uses: warehouse
WITH limits AS (
  SELECT id_cliente, lower(regexp_replace(phase, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS phase, min(max_minutes) AS max_minutes FROM sla_limits GROUP BY ALL),
phases AS (
  SELECT id_servicio, unnest(['asignacion', 'recogida', 'entrega', 'cierre']) AS phase, unnest([t1, t2, t4, t5]) AS a, unnest([t2, t4, t5, t6]) AS b
  FROM wh_history_summary),
levels AS (
  SELECT s.id AS id_servicio, count(*) AS phases, count(*) FILTER (date_diff('microsecond', a, b) / 6e7 <= max_minutes) AS met
  FROM servicio s JOIN usuario u ON s.usuario_id = u.id JOIN sede se ON u.sede_id = se.sede_id
  JOIN phases p ON p.id_servicio = s.id JOIN limits l ON l.id_cliente = se.cliente_id AND l.phase = p.phase
  WHERE b >= a AND max_minutes IS NOT NULL GROUP BY s.id),
services AS (
  SELECT h.*, u.id_cliente, u.nombre_cliente, f.year, f.month, e.id_estado
  FROM hecho_servicios h JOIN dim_ubicacion u USING (key_dim_ubicacion) JOIN dim_fecha f USING (key_dim_fecha) JOIN dim_estado e USING (key_dim_estado)
  WHERE u.id_cliente <> -1),
reported AS (
  SELECT s.id_cliente, s.year, s.month, t.id_tipo_novedad, t.nombre, count(*) AS n
  FROM hecho_novedades i JOIN novedad n ON i.id_novedad = n.id JOIN services s ON n.servicio_id = s.id_servicio JOIN dim_tipo_novedad t USING (key_dim_tipo_novedad)
  GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER w AS incidents, row_number() OVER (w ORDER BY n DESC, id_tipo_novedad) AS r FROM reported WINDOW w AS (PARTITION BY id_cliente, year, month))
SELECT s.id_cliente, s.nombre_cliente, s.year, s.month, count(*) AS services, count(*) FILTER (id_estado IN (5, 6)) AS finished,
       count(*) FILTER (id_estado = 7) AS cancelled, sum(cantidad_paquetes) AS packages,
       CASE WHEN count(tiempo_total_minutos) > 0 THEN CAST(sum(CAST(round(tiempo_total_minutos * 6e7) AS BIGINT)) AS DOUBLE) / count(tiempo_total_minutos) / 6e7 END AS avg_minutes,
       COALESCE(sum(l.phases), 0) AS sla_phases, COALESCE(sum(l.met), 0) AS sla_met, sum(l.met) / sum(l.phases) AS sla_share,
       COALESCE(any_value(r.incidents), 0) AS incidents, any_value(r.nombre) AS main_incident
FROM services s LEFT JOIN levels l USING (id_servicio)
LEFT JOIN (SELECT * FROM ranked WHERE r = 1) r ON r.id_cliente = s.id_cliente AND r.year = s.year AND r.month = s.month
GROUP BY 1, 2, 3, 4
