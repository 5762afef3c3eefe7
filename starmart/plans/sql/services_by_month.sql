-- uses: warehouse
SELECT f.month, f.month_str, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha) GROUP BY 1, 2
