WITH h AS (
  SELECT servicio_id, estado_id, fecha, TRY_CAST(strftime(fecha, '%Y-%m-%d') || ' ' || hora AS TIMESTAMP) AS ts
  FROM estado_servicio
  WHERE servicio_id IS NOT NULL AND fecha IS NOT NULL
    AND estado_id IN (SELECT id FROM estado) AND COALESCE(regexp_full_match(hora, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)),
day_last AS (SELECT servicio_id, estado_id, fecha FROM (
  SELECT *, row_number() OVER (PARTITION BY servicio_id, fecha ORDER BY ts DESC, estado_id DESC) AS r FROM h) WHERE r = 1),
snapshots AS (
  SELECT s.id, s.fecha_solicitud, CAST(d.day AS DATE) AS fecha
  FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS d(day) JOIN servicio s ON s.fecha_solicitud <= CAST(d.day AS DATE))
SELECT s.fecha, COALESCE(l.estado_id, -1) AS id_estado, count(*) AS services, avg(s.fecha - s.fecha_solicitud) AS avg_dias,
       CAST(max(s.fecha - s.fecha_solicitud) AS INTEGER) AS max_dias
FROM snapshots s ASOF LEFT JOIN day_last l ON l.servicio_id = s.id AND s.fecha >= l.fecha
WHERE COALESCE(l.estado_id, -1) NOT IN (5, 6, 7)
GROUP BY 1, 2
