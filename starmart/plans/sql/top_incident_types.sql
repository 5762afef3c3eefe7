-- uses: warehouse
SELECT *, CAST(rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS rank FROM (
  SELECT t.id_tipo_novedad, t.nombre, CAST(sum(n.cantidad_novedades) AS BIGINT) AS incidents
  FROM hecho_novedades n JOIN dim_tipo_novedad t USING (key_dim_tipo_novedad) GROUP BY 1, 2)
