-- uses: warehouse
SELECT day_type, count(*) AS days, CAST(COALESCE(sum(s), 0) AS BIGINT) AS services,
       CAST(COALESCE(sum(s), 0) AS DOUBLE) / count(*)::DOUBLE AS per_day
FROM (SELECT CASE WHEN f.is_holiday THEN 'holiday' WHEN f.weekend THEN 'weekend' ELSE 'workday' END AS day_type,
             (SELECT sum(cantidad_servicios) FROM hecho_servicios h WHERE h.key_dim_fecha = f.key_dim_fecha) AS s
      FROM dim_fecha f)
GROUP BY 1
