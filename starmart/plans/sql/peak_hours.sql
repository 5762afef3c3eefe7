-- uses: warehouse
SELECT t.hora, t.franja_horaria, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
FROM hecho_servicios h JOIN dim_tiempo t USING (key_dim_tiempo) GROUP BY 1, 2
