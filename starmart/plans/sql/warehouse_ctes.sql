-- Warehouse tables in plain SQL over the source tables, as a common table
-- expression list (no leading WITH). Dimension and fact rules follow the
-- Spark builders but are written independently, with windows and subqueries.
params AS (
  SELECT DATE '2026-02-01' AS load_date, DATE '2023-01-01' AS cal_start, DATE '2025-12-31' AS cal_end
),
wh_years AS (
  SELECT CAST(unnest(generate_series(year(cal_start), year(cal_end))) AS INTEGER) AS y FROM params
),
wh_easter AS (
  SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, ((h + l - 7 * m + 114) % 31) + 1) AS easter
  FROM (
    SELECT y, h, l, (a + 11 * h + 22 * l) // 451 AS m
    FROM (
      SELECT y, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l
      FROM (
        SELECT y, a, e, i, k, (19 * a + b - d - g + 15) % 30 AS h
        FROM (
          SELECT y, y % 19 AS a, y // 100 AS b, (y // 100) // 4 AS d, (y // 100) % 4 AS e,
                 ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 AS g, (y % 100) // 4 AS i, (y % 100) % 4 AS k
          FROM wh_years))))
),
wh_holidays AS (
  SELECT DISTINCT d FROM (
    SELECT make_date(y, m, dd) AS d
    FROM wh_years, (VALUES (1, 1), (5, 1), (7, 20), (8, 7), (12, 8), (12, 25)) f(m, dd)
    UNION ALL
    SELECT CAST(x + CAST((8 - isodow(x)) % 7 AS INTEGER) AS DATE) AS d
    FROM (SELECT make_date(y, m, dd) AS x
          FROM wh_years, (VALUES (1, 6), (3, 19), (6, 29), (8, 15), (10, 12), (11, 1), (11, 11)) f(m, dd))
    UNION ALL
    SELECT CAST(easter + off AS DATE) AS d FROM wh_easter, (VALUES (-3), (-2), (43), (64), (71)) f(off))
),
dim_fecha AS (
  SELECT CAST(d - cal_start + 1 AS BIGINT) AS key_dim_fecha, d AS date, year(d) AS year, month(d) AS month,
         CAST(isodow(d) - 1 AS INTEGER) AS weekday, quarter(d) AS quarter, monthname(d) AS month_str,
         dayname(d) AS day_str, d IN (SELECT d FROM wh_holidays) AS is_holiday, isodow(d) >= 6 AS weekend
  FROM (SELECT CAST(unnest(generate_series(cal_start, cal_end, INTERVAL 1 DAY)) AS DATE) AS d, cal_start FROM params)
),
dim_tiempo AS (
  SELECT CAST(hora + 1 AS BIGINT) AS key_dim_tiempo, hora,
         CASE hora // 2 * 2 WHEN 0 THEN 'Medianoche' WHEN 2 THEN 'Madrugada' WHEN 4 THEN 'Amanecer'
           WHEN 6 THEN 'Mañana temprano' WHEN 8 THEN 'Mañana' WHEN 10 THEN 'Media mañana' WHEN 12 THEN 'Mediodía'
           WHEN 14 THEN 'Tarde' WHEN 16 THEN 'Tarde' WHEN 18 THEN 'Atardecer' ELSE 'Noche' END
         || ' (' || lpad(CAST(hora // 2 * 2 AS VARCHAR), 2, '0') || ':00 - '
         || lpad(CAST(hora // 2 * 2 + 1 AS VARCHAR), 2, '0') || ':59)' AS franja_horaria
  FROM (SELECT CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hora)
),
dim_estado AS (
  SELECT CAST(row_number() OVER (ORDER BY id_estado) AS BIGINT) AS key_dim_estado, *, (SELECT load_date FROM params) AS saved FROM (
    SELECT CAST(-1 AS BIGINT) AS id_estado, 'NO APLICA' AS nombre, 'NO APLICA' AS descripcion
    UNION ALL
    SELECT id, CASE WHEN nombre IS NULL OR regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN descripcion IS NULL OR regexp_replace(descripcion, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(descripcion, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END FROM estado)
),
dim_tipo_novedad AS (
  SELECT CAST(row_number() OVER (ORDER BY id_tipo_novedad) AS BIGINT) AS key_dim_tipo_novedad, *, (SELECT load_date FROM params) AS saved FROM (
    SELECT CAST(-1 AS BIGINT) AS id_tipo_novedad, 'NO APLICA' AS nombre
    UNION ALL
    SELECT id, CASE WHEN nombre IS NULL OR regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END FROM tipo_novedad)
),
dim_ubicacion AS (
  SELECT CAST(row_number() OVER (ORDER BY id_sede) AS BIGINT) AS key_dim_ubicacion, *, (SELECT load_date FROM params) AS saved FROM (
    SELECT CAST(-1 AS BIGINT) AS id_sede, 'NO APLICA' AS sede_nombre, 'NO APLICA' AS sede_direccion,
           'NO APLICA' AS sede_telefono, CAST(-1 AS BIGINT) AS id_cliente, 'NO APLICA' AS nombre_cliente,
           'NO APLICA' AS nit_cliente, 'NO APLICA' AS sector_cliente, 'NO APLICA' AS tipo_cliente,
           CAST(-1 AS BIGINT) AS id_ciudad, 'NO APLICA' AS ciudad, CAST(-1 AS BIGINT) AS id_departamento,
           'NO APLICA' AS departamento
    UNION ALL
    SELECT s.sede_id, CASE WHEN s.nombre IS NULL OR regexp_replace(s.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(s.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN s.direccion IS NULL OR regexp_replace(s.direccion, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(s.direccion, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN s.telefono IS NULL OR regexp_replace(s.telefono, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(s.telefono, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, COALESCE(s.cliente_id, -1),
           CASE WHEN c.nombre IS NULL OR regexp_replace(c.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(c.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN c.nit_cliente IS NULL OR regexp_replace(c.nit_cliente, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(c.nit_cliente, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN c.sector IS NULL OR regexp_replace(c.sector, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(c.sector, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN c.tipo_cliente IS NULL OR regexp_replace(c.tipo_cliente, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(c.tipo_cliente, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END,
           COALESCE(s.ciudad_id, -1), CASE WHEN ci.nombre IS NULL OR regexp_replace(ci.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(ci.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, COALESCE(ci.departamento_id, -1), CASE WHEN ci.departamento IS NULL OR regexp_replace(ci.departamento, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(ci.departamento, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END
    FROM sede s LEFT JOIN cliente c ON s.cliente_id = c.cliente_id LEFT JOIN ciudad ci ON s.ciudad_id = ci.ciudad_id)
),
wh_vehicle_usage AS (
  SELECT s.mensajero_id AS id_mensajero, v.nombre AS tipo_vehiculo, count(*) AS n
  FROM servicio s JOIN tipo_vehiculo v ON s.tipo_vehiculo_id = v.id
  WHERE s.mensajero_id IS NOT NULL
  GROUP BY 1, 2
),
wh_top_vehicle AS (
  SELECT id_mensajero, tipo_vehiculo, n FROM (
    SELECT *, row_number() OVER (PARTITION BY id_mensajero ORDER BY n DESC, tipo_vehiculo ASC NULLS LAST) AS r
    FROM wh_vehicle_usage) WHERE r = 1
),
dim_mensajero AS (
  SELECT CAST(row_number() OVER (ORDER BY id_mensajero) AS BIGINT) AS key_dim_mensajero, *, (SELECT load_date FROM params) AS saved FROM (
    SELECT CAST(-1 AS BIGINT) AS id_mensajero, 'NO APLICA' AS username, 'NO APLICA' AS nombre,
           'NO APLICA' AS telefono, false AS activo, CAST(-1 AS BIGINT) AS id_ciudad_operacion,
           'NO APLICA' AS ciudad_operacion, 'NO APLICA' AS tipo_vehiculo
    UNION ALL
    SELECT m.id, CASE WHEN m.username IS NULL OR regexp_replace(m.username, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(m.username, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN m.username IS NULL OR regexp_replace(m.username, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(m.username, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN m.telefono IS NULL OR regexp_replace(m.telefono, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(m.telefono, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END, COALESCE(m.activo, false),
           COALESCE(m.ciudad_operacion_id, -1), CASE WHEN ci.nombre IS NULL OR regexp_replace(ci.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(ci.nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END,
           CASE WHEN tv.id_mensajero IS NULL THEN 'NO APLICA' ELSE CASE WHEN tv.tipo_vehiculo IS NULL OR regexp_replace(tv.tipo_vehiculo, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'NaT') THEN 'NO APLICA' ELSE regexp_replace(tv.tipo_vehiculo, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END END
    FROM mensajero m LEFT JOIN ciudad ci ON m.ciudad_operacion_id = ci.ciudad_id
    LEFT JOIN wh_top_vehicle tv ON m.id = tv.id_mensajero)
),
wh_history AS (
  SELECT servicio_id, estado_id,
         TRY_CAST(strftime(fecha, '%Y-%m-%d') || ' ' || hora AS TIMESTAMP) AS ts, fecha
  FROM estado_servicio
  WHERE servicio_id IS NOT NULL AND fecha IS NOT NULL AND estado_id IN (SELECT id FROM estado)
    AND COALESCE(regexp_full_match(hora, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)
),
wh_history_summary AS (
  SELECT servicio_id AS id_servicio,
         min(ts) FILTER (WHERE estado_id = 1) AS t1, min(ts) FILTER (WHERE estado_id = 2) AS t2,
         min(ts) FILTER (WHERE estado_id = 4) AS t4, min(ts) FILTER (WHERE estado_id = 5) AS t5,
         min(ts) FILTER (WHERE estado_id = 6) AS t6
  FROM wh_history GROUP BY servicio_id
),
wh_current AS (
  SELECT servicio_id AS id_servicio, estado_id AS id_estado_actual, ts AS ts_ultimo FROM (
    SELECT *, row_number() OVER (PARTITION BY servicio_id ORDER BY ts DESC, estado_id DESC) AS r FROM wh_history)
  WHERE r = 1
),
wh_requests AS (
  SELECT id, CASE WHEN COALESCE(regexp_full_match(hora_solicitud, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)
                  THEN TRY_CAST(strftime(fecha_solicitud, '%Y-%m-%d') || ' ' || hora_solicitud AS TIMESTAMP) END AS req_ts
  FROM servicio
),
wh_lifecycle_raw AS (
  SELECT s.id AS id_servicio, COALESCE(c.id_estado_actual, -1) AS id_estado_actual,
         CASE WHEN h.t2 >= h.t1 THEN CAST(epoch_us(h.t2) - epoch_us(h.t1) AS DOUBLE) / 60000000.0 END AS asignacion, CASE WHEN h.t4 >= h.t2 THEN CAST(epoch_us(h.t4) - epoch_us(h.t2) AS DOUBLE) / 60000000.0 END AS recogida, CASE WHEN h.t5 >= h.t4 THEN CAST(epoch_us(h.t5) - epoch_us(h.t4) AS DOUBLE) / 60000000.0 END AS entrega,
         CASE WHEN h.t6 >= h.t5 THEN CAST(epoch_us(h.t6) - epoch_us(h.t5) AS DOUBLE) / 60000000.0 END AS cierre,
         COALESCE(CASE WHEN COALESCE(h.t6, h.t5) >= COALESCE(h.t1, h.t2) THEN CAST(epoch_us(COALESCE(h.t6, h.t5)) - epoch_us(COALESCE(h.t1, h.t2)) AS DOUBLE) / 60000000.0 END, CASE WHEN h.t6 >= s.req_ts THEN CAST(epoch_us(h.t6) - epoch_us(s.req_ts) AS DOUBLE) / 60000000.0 END) AS total
  FROM wh_requests s LEFT JOIN wh_history_summary h ON s.id = h.id_servicio LEFT JOIN wh_current c ON s.id = c.id_servicio
),
wh_lifecycle AS (
  SELECT id_servicio, id_estado_actual,
         CASE WHEN asignacion <= 1440 THEN asignacion END AS tiempo_fase_asignacion,
         CASE WHEN recogida <= 1440 THEN recogida END AS tiempo_fase_recogida,
         CASE WHEN entrega <= 1440 THEN entrega END AS tiempo_fase_entrega,
         CASE WHEN cierre <= 2880 THEN cierre END AS tiempo_fase_cierre,
         CASE WHEN total <= 4320 THEN total END AS tiempo_total_minutos,
         CASE WHEN asignacion > 1440 THEN 1 ELSE 0 END AS over_asignacion,
         CASE WHEN recogida > 1440 THEN 1 ELSE 0 END AS over_recogida,
         CASE WHEN entrega > 1440 THEN 1 ELSE 0 END AS over_entrega,
         CASE WHEN cierre > 2880 THEN 1 ELSE 0 END AS over_cierre,
         CASE WHEN total > 4320 THEN 1 ELSE 0 END AS over_total
  FROM wh_lifecycle_raw
),
wh_packages AS (
  SELECT servicio_id AS id_servicio, count(*) AS cantidad_paquetes
  FROM documento WHERE servicio_id IS NOT NULL GROUP BY servicio_id
),
wh_kept_services AS (
  SELECT s.*, f.key_dim_fecha, t.key_dim_tiempo
  FROM servicio s
  JOIN dim_fecha f ON s.fecha_solicitud = f.date
  JOIN dim_tiempo t ON COALESCE(regexp_full_match(s.hora_solicitud, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false)
                   AND t.hora = TRY_CAST(substr(s.hora_solicitud, 1, 2) AS INTEGER)
),
hecho_servicios AS (
  SELECT CAST(row_number() OVER (ORDER BY s.id) AS BIGINT) AS key_hecho_servicios, s.id AS id_servicio,
         s.key_dim_fecha, s.key_dim_tiempo,
         COALESCE(du.key_dim_ubicacion, (SELECT key_dim_ubicacion FROM dim_ubicacion WHERE id_sede = -1)) AS key_dim_ubicacion,
         COALESCE(dm.key_dim_mensajero, (SELECT key_dim_mensajero FROM dim_mensajero WHERE id_mensajero = -1)) AS key_dim_mensajero,
         COALESCE(de.key_dim_estado, (SELECT key_dim_estado FROM dim_estado WHERE id_estado = -1)) AS key_dim_estado,
         1 AS cantidad_servicios, CAST(COALESCE(p.cantidad_paquetes, 0) AS INTEGER) AS cantidad_paquetes,
         l.tiempo_total_minutos, l.tiempo_fase_asignacion, l.tiempo_fase_recogida, l.tiempo_fase_entrega,
         l.tiempo_fase_cierre, COALESCE(s.es_prueba, false) AS es_prueba, (SELECT load_date FROM params) AS saved,
         l.id_estado_actual, s.fecha_solicitud, TRY_CAST(substr(s.hora_solicitud, 1, 2) AS INTEGER) AS hora
  FROM wh_kept_services s
  JOIN wh_lifecycle l ON s.id = l.id_servicio
  LEFT JOIN wh_packages p ON s.id = p.id_servicio
  LEFT JOIN usuario u ON s.usuario_id = u.id
  LEFT JOIN dim_ubicacion du ON u.sede_id = du.id_sede
  LEFT JOIN dim_mensajero dm ON s.mensajero_id = dm.id_mensajero
  LEFT JOIN dim_estado de ON l.id_estado_actual = de.id_estado
),
wh_incidents AS (
  SELECT n.*, DATE '1970-01-01' + CAST(epoch_us(fecha_novedad) // 86400000000 AS INTEGER) AS fecha_utc,
         CAST((epoch_us(fecha_novedad) - (epoch_us(fecha_novedad) // 86400000000) * 86400000000) // 3600000000 AS INTEGER) AS hora_utc
  FROM novedad n WHERE servicio_id IS NOT NULL AND fecha_novedad IS NOT NULL
),
wh_incidents_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY servicio_id, fecha_utc ORDER BY id) AS INTEGER) AS rank FROM wh_incidents
),
hecho_novedades AS (
  SELECT CAST(row_number() OVER (ORDER BY n.id) AS BIGINT) AS key_hecho_novedades, n.id AS id_novedad,
         f.key_dim_fecha, t.key_dim_tiempo,
         COALESCE(du.key_dim_ubicacion, (SELECT key_dim_ubicacion FROM dim_ubicacion WHERE id_sede = -1)) AS key_dim_ubicacion,
         COALESCE(dm.key_dim_mensajero, (SELECT key_dim_mensajero FROM dim_mensajero WHERE id_mensajero = -1)) AS key_dim_mensajero,
         COALESCE(dt.key_dim_tipo_novedad, (SELECT key_dim_tipo_novedad FROM dim_tipo_novedad WHERE id_tipo_novedad = -1)) AS key_dim_tipo_novedad,
         COALESCE((SELECT key_dim_estado FROM dim_estado WHERE id_estado = 3),
                  (SELECT key_dim_estado FROM dim_estado WHERE id_estado = -1)) AS key_dim_estado,
         1 AS cantidad_novedades, COALESCE(n.es_prueba, false) AS es_prueba, (SELECT load_date FROM params) AS saved,
         n.fecha_utc, n.hora_utc
  FROM wh_incidents_ranked n
  JOIN dim_fecha f ON n.fecha_utc = f.date
  JOIN dim_tiempo t ON n.hora_utc = t.hora
  LEFT JOIN servicio s ON n.servicio_id = s.id
  LEFT JOIN usuario u ON s.usuario_id = u.id
  LEFT JOIN dim_ubicacion du ON u.sede_id = du.id_sede
  LEFT JOIN dim_mensajero dm ON n.mensajero_id = dm.id_mensajero
  LEFT JOIN dim_tipo_novedad dt ON n.tipo_novedad_id = dt.id_tipo_novedad
  WHERE n.rank <= 7
)
