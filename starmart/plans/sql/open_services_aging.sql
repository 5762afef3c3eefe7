WITH h AS (
  SELECT servicio_id, estado_id, TRY_CAST(strftime(fecha, '%Y-%m-%d') || ' ' || hora AS TIMESTAMP) AS ts
  FROM estado_servicio
  WHERE servicio_id IS NOT NULL AND fecha IS NOT NULL AND fecha <= DATE '2026-01-31'
    AND estado_id IN (SELECT id FROM estado) AND COALESCE(regexp_full_match(hora, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)),
cur AS (SELECT servicio_id, estado_id FROM (
  SELECT *, row_number() OVER (PARTITION BY servicio_id ORDER BY ts DESC, estado_id DESC) AS r FROM h) WHERE r = 1)
SELECT s.id AS id_servicio, COALESCE(c.estado_id, -1) AS id_estado_actual, s.fecha_solicitud,
       CAST(DATE '2026-01-31' - s.fecha_solicitud AS INTEGER) AS dias_abierto
FROM servicio s LEFT JOIN cur c ON s.id = c.servicio_id
WHERE s.fecha_solicitud IS NOT NULL AND s.fecha_solicitud <= DATE '2026-01-31' AND COALESCE(c.estado_id, -1) NOT IN (5, 6, 7)
