-- uses: warehouse
SELECT id_servicio, id_estado_actual, ts_ultimo FROM wh_current
