-- uses: warehouse
WITH hist AS (SELECT s.mensajero_id AS m, h.* FROM wh_history h JOIN servicio s ON h.servicio_id = s.id WHERE s.mensajero_id IS NOT NULL),
active AS (
  SELECT m, unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS h
  FROM hist GROUP BY m, CAST(ts AS DATE)),
opened AS (SELECT m, servicio_id, min(ts) FILTER (WHERE estado_id = 2) AS a, max(ts) AS z FROM hist GROUP BY m, servicio_id),
spans AS (
  SELECT o.m, o.a, COALESCE(min(h.ts), any_value(o.z)) AS b
  FROM opened o LEFT JOIN hist h ON h.servicio_id = o.servicio_id AND h.estado_id IN (5, 6, 7) AND h.ts >= o.a
  WHERE o.a IS NOT NULL GROUP BY o.m, o.servicio_id, o.a),
busy AS (SELECT DISTINCT m, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS h FROM spans)
SELECT active.m, CAST(hour(active.h) AS INTEGER), count(*), count(busy.h), count(busy.h) / count(*)
FROM active LEFT JOIN busy ON active.m = busy.m AND active.h = busy.h GROUP BY 1, 2
