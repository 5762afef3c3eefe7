SELECT DISTINCT id, fecha_solicitud, hora_solicitud, mensajero_id, cliente_id, usuario_id, tipo_vehiculo_id, es_prueba, activo
FROM servicio
WHERE fecha_solicitud IS NOT NULL AND COALESCE(regexp_full_match(hora_solicitud, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)
