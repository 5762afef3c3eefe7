-- uses: warehouse
SELECT 'dim_fecha' AS table_name, count(*) AS rows FROM dim_fecha
UNION ALL
SELECT 'dim_tiempo' AS table_name, count(*) AS rows FROM dim_tiempo
UNION ALL
SELECT 'dim_ubicacion' AS table_name, count(*) AS rows FROM dim_ubicacion
UNION ALL
SELECT 'dim_mensajero' AS table_name, count(*) AS rows FROM dim_mensajero
UNION ALL
SELECT 'dim_estado' AS table_name, count(*) AS rows FROM dim_estado
UNION ALL
SELECT 'dim_tipo_novedad' AS table_name, count(*) AS rows FROM dim_tipo_novedad
UNION ALL
SELECT 'hecho_servicios' AS table_name, count(*) AS rows FROM hecho_servicios
UNION ALL
SELECT 'hecho_novedades' AS table_name, count(*) AS rows FROM hecho_novedades
