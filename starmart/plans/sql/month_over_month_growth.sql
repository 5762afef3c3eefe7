-- uses: warehouse
SELECT year, month, services, prev_services,
       CASE WHEN prev_services IS NOT NULL AND prev_services <> 0
            THEN (services - prev_services)::DOUBLE / prev_services::DOUBLE END AS growth
FROM (SELECT year, month, services, lag(services) OVER (ORDER BY year, month) AS prev_services
      FROM (SELECT m.year, m.month, CAST(COALESCE(s.services, 0) AS BIGINT) AS services
            FROM (SELECT DISTINCT year, month FROM dim_fecha) m
            LEFT JOIN (SELECT f.year, f.month, sum(h.cantidad_servicios) AS services
                       FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2) s
            ON m.year = s.year AND m.month = s.month))
