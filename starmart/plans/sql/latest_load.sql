-- uses: warehouse
SELECT (SELECT max(saved) FROM hecho_servicios) AS last_saved,
       (SELECT f.date FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha)
        ORDER BY h.key_hecho_servicios DESC LIMIT 1) AS last_fact_date
