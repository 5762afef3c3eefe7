WITH days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
names AS (SELECT DISTINCT d, regexp_replace(holiday, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS name FROM holidays WHERE d IS NOT NULL),
off AS (SELECT d, string_agg(name, '; ' ORDER BY name) FILTER (WHERE name NOT IN ('', 'nan', 'None', 'NaT', 'NO APLICA')) AS names FROM names GROUP BY d)
SELECT row_number() OVER (ORDER BY day) AS key_dim_fecha, CAST(day AS TIMESTAMP) AS date, year(day), month(day), day(day), isodow(day) - 1,
       quarter(day), dayofyear(day), day(last_day(day)), monthname(day), dayname(day), strftime(day, '%d/%m/%Y'),
       d IS NOT NULL AS "is_Holiday", COALESCE(names, 'NO APLICA') AS holiday, isodow(day) >= 6 AS weekend, DATE '2026-02-01' AS saved
FROM days LEFT JOIN off ON day = d
