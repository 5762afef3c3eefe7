-- uses: warehouse
WITH rows AS (SELECT DISTINCT servicio_id, estado_id, ts FROM wh_history),
steps AS (
  SELECT servicio_id, estado_id AS a, ts, lead(estado_id) OVER w AS b, lead(ts) OVER w AS ts_b
  FROM rows WINDOW w AS (PARTITION BY servicio_id ORDER BY ts, estado_id))
SELECT a, b, count(*), count(DISTINCT servicio_id), CAST(sum(date_diff('microsecond', ts, ts_b)) AS DOUBLE) / count(*) / 6e7
FROM steps WHERE b IS NOT NULL GROUP BY a, b
