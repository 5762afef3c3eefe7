SELECT id AS id_mensajero, CASE WHEN CASE WHEN regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN username ELSE regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END IS NULL OR regexp_replace(CASE WHEN regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN username ELSE regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(CASE WHEN regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN username ELSE regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS nombre FROM mensajero
