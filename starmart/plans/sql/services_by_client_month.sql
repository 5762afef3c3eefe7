-- uses: warehouse
SELECT u.id_cliente, u.nombre_cliente, f.year, f.month, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
FROM hecho_servicios h JOIN dim_ubicacion u USING (key_dim_ubicacion) JOIN dim_fecha f USING (key_dim_fecha)
GROUP BY 1, 2, 3, 4
