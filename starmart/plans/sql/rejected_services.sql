SELECT id AS id_servicio,
       CASE WHEN fecha_solicitud IS NULL OR fecha_solicitud < DATE '2023-01-01' OR fecha_solicitud > DATE '2025-12-31'
            THEN 'outside_calendar' ELSE 'no_hour' END AS reason
FROM servicio
WHERE fecha_solicitud IS NULL OR fecha_solicitud < DATE '2023-01-01' OR fecha_solicitud > DATE '2025-12-31'
   OR NOT COALESCE(regexp_full_match(hora_solicitud, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)
