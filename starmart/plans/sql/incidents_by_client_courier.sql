-- uses: warehouse
SELECT t.id_tipo_novedad, t.nombre AS tipo_novedad, u.id_cliente, u.nombre_cliente,
       m.id_mensajero, m.username, CAST(sum(n.cantidad_novedades) AS BIGINT) AS incidents
FROM hecho_novedades n JOIN dim_tipo_novedad t USING (key_dim_tipo_novedad) JOIN dim_ubicacion u USING (key_dim_ubicacion)
JOIN dim_mensajero m USING (key_dim_mensajero) GROUP BY 1, 2, 3, 4, 5, 6
