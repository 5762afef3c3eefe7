-- uses: warehouse
SELECT id AS id_novedad, servicio_id AS id_servicio, fecha_utc, rank FROM wh_incidents_ranked WHERE rank <= 7
