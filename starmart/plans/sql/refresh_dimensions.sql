-- uses: warehouse
SELECT 'dim_fecha' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS new_members, CAST(0 AS BIGINT) AS removed_members FROM dim_fecha
UNION ALL
SELECT 'dim_tiempo' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS new_members, CAST(0 AS BIGINT) AS removed_members FROM dim_tiempo
UNION ALL
SELECT 'dim_ubicacion' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS new_members, CAST(0 AS BIGINT) AS removed_members FROM dim_ubicacion
UNION ALL
SELECT 'dim_mensajero' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS new_members, CAST(0 AS BIGINT) AS removed_members FROM dim_mensajero
UNION ALL
SELECT 'dim_estado' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS new_members, CAST(0 AS BIGINT) AS removed_members FROM dim_estado
UNION ALL
SELECT 'dim_tipo_novedad' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS new_members, CAST(0 AS BIGINT) AS removed_members FROM dim_tipo_novedad
