-- uses: warehouse
SELECT 'hecho_servicios' AS table_name, count(*) AS rows FROM hecho_servicios
UNION ALL
SELECT 'hecho_novedades' AS table_name, count(*) AS rows FROM hecho_novedades
