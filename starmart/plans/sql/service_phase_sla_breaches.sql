-- uses: warehouse
WITH limits AS (
  SELECT id_cliente, lower(regexp_replace(phase, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS phase, min(max_minutes) AS max_minutes FROM sla_limits GROUP BY ALL),
phases AS (
  SELECT id_servicio, unnest(['asignacion', 'recogida', 'entrega', 'cierre']) AS phase, unnest([t1, t2, t4, t5]) AS a, unnest([t2, t4, t5, t6]) AS b
  FROM wh_history_summary)
SELECT s.id, p.phase, se.cliente_id, date_diff('microsecond', a, b) / 6e7 AS minutes, max_minutes
FROM servicio s JOIN usuario u ON s.usuario_id = u.id JOIN sede se ON u.sede_id = se.sede_id
JOIN phases p ON p.id_servicio = s.id JOIN limits l ON l.id_cliente = se.cliente_id AND l.phase = p.phase
WHERE b >= a AND date_diff('microsecond', a, b) / 6e7 > max_minutes
