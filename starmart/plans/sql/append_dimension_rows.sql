-- uses: warehouse
SELECT 'dim_estado' AS table_name, count(*) AS rows_before, count(*) AS rows_added,
       2 * count(*) AS rows_after FROM dim_estado
