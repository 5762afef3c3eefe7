-- uses: warehouse
SELECT f.weekday, t.hora, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha) JOIN dim_tiempo t USING (key_dim_tiempo) GROUP BY 1, 2
