-- uses: warehouse
WITH limits AS (
  SELECT id_cliente, lower(regexp_replace(phase, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS phase, min(max_minutes) AS max_minutes FROM sla_limits GROUP BY ALL),
firsts AS (SELECT servicio_id, estado_id, min(ts) AS ts FROM wh_history GROUP BY ALL),
steps(phase, opens, ends) AS (VALUES ('asignacion', 1, [2, 4, 5, 6, 7]), ('recogida', 2, [4, 5, 6, 7]), ('entrega', 4, [5, 6, 7]), ('cierre', 5, [6, 7]))
SELECT s.id, p.phase, se.cliente_id, f.ts, l.max_minutes
FROM firsts f JOIN steps p ON p.opens = f.estado_id
JOIN servicio s ON s.id = f.servicio_id JOIN usuario u ON s.usuario_id = u.id JOIN sede se ON u.sede_id = se.sede_id
JOIN limits l ON l.id_cliente = se.cliente_id AND l.phase = p.phase
WHERE (SELECT max(ts) FROM wh_history) > f.ts + to_minutes(l.max_minutes)
  AND NOT EXISTS (SELECT 1 FROM firsts e WHERE e.servicio_id = f.servicio_id AND list_contains(p.ends, e.estado_id) AND e.ts <= f.ts + to_minutes(l.max_minutes))
