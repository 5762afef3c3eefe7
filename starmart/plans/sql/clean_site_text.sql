SELECT sede_id, CASE WHEN nombre IS NULL OR regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS nombre, CASE WHEN direccion IS NULL OR regexp_replace(direccion, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(direccion, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS direccion, CASE WHEN telefono IS NULL OR regexp_replace(telefono, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(telefono, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS telefono,
       cliente_id, ciudad_id FROM sede
