SELECT servicio_id, estado_id, fecha, hora, es_prueba,
       CASE WHEN estado_id IS NULL OR estado_id NOT IN (SELECT id FROM estado) THEN 'unknown_status' ELSE 'no_time' END AS reason
FROM estado_servicio
WHERE estado_id IS NULL OR estado_id NOT IN (SELECT id FROM estado) OR fecha IS NULL
   OR NOT COALESCE(regexp_full_match(hora, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)
