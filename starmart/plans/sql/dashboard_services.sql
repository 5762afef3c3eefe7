-- uses: warehouse
WITH couriers AS (
SELECT id AS id_mensajero, CASE WHEN CASE WHEN regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN username ELSE regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END IS NULL OR regexp_replace(CASE WHEN regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN username ELSE regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(CASE WHEN regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN username ELSE regexp_replace(COALESCE(first_name, '') || ' ' || COALESCE(last_name, ''), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS nombre FROM mensajero
),
reported AS (SELECT n.servicio_id, count(*) AS incidents FROM hecho_novedades f JOIN novedad n ON f.id_novedad = n.id GROUP BY n.servicio_id)
SELECT f.id_servicio, d.date, t.hora,
       CASE t.hora // 6 WHEN 0 THEN 'Madrugada (00-05)' WHEN 1 THEN 'Manana (06-11)' WHEN 2 THEN 'Tarde (12-17)' ELSE 'Noche (18-23)' END,
       u.id_cliente, u.nombre_cliente, u.id_sede, u.sede_nombre, u.ciudad, u.departamento,
       m.id_mensajero, COALESCE(c.nombre, 'NO APLICA'), m.tipo_vehiculo, e.nombre, f.cantidad_paquetes, f.tiempo_total_minutos,
       f.tiempo_fase_asignacion, f.tiempo_fase_recogida, f.tiempo_fase_entrega, f.tiempo_fase_cierre, COALESCE(r.incidents, 0), f.es_prueba
FROM hecho_servicios f JOIN dim_fecha d USING (key_dim_fecha) JOIN dim_tiempo t USING (key_dim_tiempo)
JOIN dim_ubicacion u USING (key_dim_ubicacion) JOIN dim_mensajero m USING (key_dim_mensajero) JOIN dim_estado e USING (key_dim_estado)
LEFT JOIN couriers c ON c.id_mensajero = m.id_mensajero LEFT JOIN reported r ON r.servicio_id = f.id_servicio
