-- uses: warehouse
SELECT t.franja_horaria, CAST(t.hora // 2 * 2 AS INTEGER) AS hour_from,
       CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
FROM hecho_servicios h JOIN dim_tiempo t USING (key_dim_tiempo) GROUP BY 1, 2
