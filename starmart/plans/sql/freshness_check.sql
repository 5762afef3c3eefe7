-- uses: warehouse
SELECT last_fact_date > last_saved AS stored_verdict,
       (SELECT count(*) > 0 FROM servicio WHERE fecha_solicitud > last_saved) AS source_newer,
       last_fact_date > last_saved OR (SELECT count(*) > 0 FROM servicio WHERE fecha_solicitud > last_saved) AS reload,
       last_saved, last_fact_date
FROM (SELECT (SELECT max(saved) FROM hecho_servicios) AS last_saved,
             (SELECT f.date FROM hecho_servicios h JOIN dim_fecha f USING (key_dim_fecha)
              ORDER BY h.key_hecho_servicios DESC LIMIT 1) AS last_fact_date)
