-- uses: warehouse
SELECT table_name, year, month, rows, test_rows, test_rows::DOUBLE / rows::DOUBLE AS share FROM (
  SELECT 'hecho_servicios' AS table_name, f.year, f.month, count(*) AS rows, count(*) FILTER (WHERE h.es_prueba) AS test_rows
  FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'hecho_novedades', f.year, f.month, count(*), count(*) FILTER (WHERE n.es_prueba)
  FROM hecho_novedades n JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2, 3)
