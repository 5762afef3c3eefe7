-- uses: warehouse
SELECT m.id_mensajero, m.username, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services,
       CAST(sum(h.cantidad_paquetes) AS BIGINT) AS packages
FROM hecho_servicios h JOIN dim_mensajero m USING (key_dim_mensajero) GROUP BY 1, 2
