-- uses: warehouse
WITH vals AS (
  SELECT 'asignacion' AS measure, tiempo_fase_asignacion AS x FROM hecho_servicios WHERE tiempo_fase_asignacion IS NOT NULL
  UNION ALL
  SELECT 'recogida' AS measure, tiempo_fase_recogida AS x FROM hecho_servicios WHERE tiempo_fase_recogida IS NOT NULL
  UNION ALL
  SELECT 'entrega' AS measure, tiempo_fase_entrega AS x FROM hecho_servicios WHERE tiempo_fase_entrega IS NOT NULL
  UNION ALL
  SELECT 'cierre' AS measure, tiempo_fase_cierre AS x FROM hecho_servicios WHERE tiempo_fase_cierre IS NOT NULL
  UNION ALL
  SELECT 'total' AS measure, tiempo_total_minutos AS x FROM hecho_servicios WHERE tiempo_total_minutos IS NOT NULL
),
ranked AS (SELECT measure, x, row_number() OVER (PARTITION BY measure ORDER BY x) - 1 AS i FROM vals),
measures AS (SELECT * FROM (VALUES ('asignacion'), ('recogida'), ('entrega'), ('cierre'), ('total')) t(measure)),
sizes AS (SELECT m.measure, (SELECT count(*) FROM vals v WHERE v.measure = m.measure) AS n FROM measures m)
SELECT m.measure, m.n,
       CASE WHEN m.n > 0 THEN (SELECT v_lo + (v_hi - v_lo) * (pos - lo) FROM (
        SELECT 0.5 * (m.n - 1) AS pos, floor(0.5 * (m.n - 1)) AS lo,
               (SELECT x FROM ranked r WHERE r.measure = m.measure AND r.i = CAST(floor(0.5 * (m.n - 1)) AS BIGINT)) AS v_lo,
               (SELECT x FROM ranked r WHERE r.measure = m.measure AND r.i = CAST(ceil(0.5 * (m.n - 1)) AS BIGINT)) AS v_hi)) END AS p50,
       CASE WHEN m.n > 0 THEN (SELECT v_lo + (v_hi - v_lo) * (pos - lo) FROM (
        SELECT 0.9 * (m.n - 1) AS pos, floor(0.9 * (m.n - 1)) AS lo,
               (SELECT x FROM ranked r WHERE r.measure = m.measure AND r.i = CAST(floor(0.9 * (m.n - 1)) AS BIGINT)) AS v_lo,
               (SELECT x FROM ranked r WHERE r.measure = m.measure AND r.i = CAST(ceil(0.9 * (m.n - 1)) AS BIGINT)) AS v_hi)) END AS p90,
       CASE WHEN m.n > 0 THEN (SELECT v_lo + (v_hi - v_lo) * (pos - lo) FROM (
        SELECT 0.99 * (m.n - 1) AS pos, floor(0.99 * (m.n - 1)) AS lo,
               (SELECT x FROM ranked r WHERE r.measure = m.measure AND r.i = CAST(floor(0.99 * (m.n - 1)) AS BIGINT)) AS v_lo,
               (SELECT x FROM ranked r WHERE r.measure = m.measure AND r.i = CAST(ceil(0.99 * (m.n - 1)) AS BIGINT)) AS v_hi)) END AS p99
FROM sizes m
