-- uses: warehouse
SELECT tt.franja_horaria, t.id_tipo_novedad, t.nombre AS tipo_novedad,
       CAST(sum(n.cantidad_novedades) AS BIGINT) AS incidents
FROM hecho_novedades n JOIN dim_tipo_novedad t USING (key_dim_tipo_novedad) JOIN dim_tiempo tt USING (key_dim_tiempo)
GROUP BY 1, 2, 3
