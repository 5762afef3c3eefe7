-- uses: warehouse
SELECT 'dim_fecha' AS table_name, 'key_dim_fecha' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_fecha WHERE key_dim_fecha IS NOT NULL GROUP BY key_dim_fecha HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_fecha' AS table_name, 'date' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_fecha WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_tiempo' AS table_name, 'key_dim_tiempo' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_tiempo WHERE key_dim_tiempo IS NOT NULL GROUP BY key_dim_tiempo HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_tiempo' AS table_name, 'hora' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_tiempo WHERE hora IS NOT NULL GROUP BY hora HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_ubicacion' AS table_name, 'key_dim_ubicacion' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_ubicacion WHERE key_dim_ubicacion IS NOT NULL GROUP BY key_dim_ubicacion HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_ubicacion' AS table_name, 'id_sede' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_ubicacion WHERE id_sede IS NOT NULL GROUP BY id_sede HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_mensajero' AS table_name, 'key_dim_mensajero' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_mensajero WHERE key_dim_mensajero IS NOT NULL GROUP BY key_dim_mensajero HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_mensajero' AS table_name, 'id_mensajero' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_mensajero WHERE id_mensajero IS NOT NULL GROUP BY id_mensajero HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_estado' AS table_name, 'key_dim_estado' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_estado WHERE key_dim_estado IS NOT NULL GROUP BY key_dim_estado HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_estado' AS table_name, 'id_estado' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_estado WHERE id_estado IS NOT NULL GROUP BY id_estado HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_tipo_novedad' AS table_name, 'key_dim_tipo_novedad' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_tipo_novedad WHERE key_dim_tipo_novedad IS NOT NULL GROUP BY key_dim_tipo_novedad HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_tipo_novedad' AS table_name, 'id_tipo_novedad' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_tipo_novedad WHERE id_tipo_novedad IS NOT NULL GROUP BY id_tipo_novedad HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'hecho_servicios' AS table_name, 'key_hecho_servicios' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM hecho_servicios WHERE key_hecho_servicios IS NOT NULL GROUP BY key_hecho_servicios HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'hecho_novedades' AS table_name, 'key_hecho_novedades' AS column_name, 'duplicate' AS check_name, CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM hecho_novedades WHERE key_hecho_novedades IS NOT NULL GROUP BY key_hecho_novedades HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'hecho_servicios', 'key_dim_fecha', 'null', CAST((SELECT count(*) FROM hecho_servicios WHERE key_dim_fecha IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_fecha', 'orphan', CAST((SELECT count(*) FROM hecho_servicios x WHERE key_dim_fecha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_fecha d WHERE d.key_dim_fecha = x.key_dim_fecha)) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_tiempo', 'null', CAST((SELECT count(*) FROM hecho_servicios WHERE key_dim_tiempo IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_tiempo', 'orphan', CAST((SELECT count(*) FROM hecho_servicios x WHERE key_dim_tiempo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_tiempo d WHERE d.key_dim_tiempo = x.key_dim_tiempo)) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_ubicacion', 'null', CAST((SELECT count(*) FROM hecho_servicios WHERE key_dim_ubicacion IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_ubicacion', 'orphan', CAST((SELECT count(*) FROM hecho_servicios x WHERE key_dim_ubicacion IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_ubicacion d WHERE d.key_dim_ubicacion = x.key_dim_ubicacion)) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_mensajero', 'null', CAST((SELECT count(*) FROM hecho_servicios WHERE key_dim_mensajero IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_mensajero', 'orphan', CAST((SELECT count(*) FROM hecho_servicios x WHERE key_dim_mensajero IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_mensajero d WHERE d.key_dim_mensajero = x.key_dim_mensajero)) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_estado', 'null', CAST((SELECT count(*) FROM hecho_servicios WHERE key_dim_estado IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_servicios', 'key_dim_estado', 'orphan', CAST((SELECT count(*) FROM hecho_servicios x WHERE key_dim_estado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_estado d WHERE d.key_dim_estado = x.key_dim_estado)) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_fecha', 'null', CAST((SELECT count(*) FROM hecho_novedades WHERE key_dim_fecha IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_fecha', 'orphan', CAST((SELECT count(*) FROM hecho_novedades x WHERE key_dim_fecha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_fecha d WHERE d.key_dim_fecha = x.key_dim_fecha)) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_tiempo', 'null', CAST((SELECT count(*) FROM hecho_novedades WHERE key_dim_tiempo IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_tiempo', 'orphan', CAST((SELECT count(*) FROM hecho_novedades x WHERE key_dim_tiempo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_tiempo d WHERE d.key_dim_tiempo = x.key_dim_tiempo)) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_ubicacion', 'null', CAST((SELECT count(*) FROM hecho_novedades WHERE key_dim_ubicacion IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_ubicacion', 'orphan', CAST((SELECT count(*) FROM hecho_novedades x WHERE key_dim_ubicacion IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_ubicacion d WHERE d.key_dim_ubicacion = x.key_dim_ubicacion)) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_mensajero', 'null', CAST((SELECT count(*) FROM hecho_novedades WHERE key_dim_mensajero IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_mensajero', 'orphan', CAST((SELECT count(*) FROM hecho_novedades x WHERE key_dim_mensajero IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_mensajero d WHERE d.key_dim_mensajero = x.key_dim_mensajero)) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_tipo_novedad', 'null', CAST((SELECT count(*) FROM hecho_novedades WHERE key_dim_tipo_novedad IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_tipo_novedad', 'orphan', CAST((SELECT count(*) FROM hecho_novedades x WHERE key_dim_tipo_novedad IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_tipo_novedad d WHERE d.key_dim_tipo_novedad = x.key_dim_tipo_novedad)) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_estado', 'null', CAST((SELECT count(*) FROM hecho_novedades WHERE key_dim_estado IS NULL) AS BIGINT)
UNION ALL
SELECT 'hecho_novedades', 'key_dim_estado', 'orphan', CAST((SELECT count(*) FROM hecho_novedades x WHERE key_dim_estado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_estado d WHERE d.key_dim_estado = x.key_dim_estado)) AS BIGINT)
