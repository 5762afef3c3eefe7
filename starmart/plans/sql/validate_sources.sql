SELECT 'ciudad' AS table_name, 'ciudad_id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM ciudad WHERE ciudad_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'ciudad', 'ciudad_id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM ciudad WHERE ciudad_id IS NOT NULL GROUP BY ciudad_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'tipo_vehiculo' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM tipo_vehiculo WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'tipo_vehiculo', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM tipo_vehiculo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'estado' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM estado WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'estado', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM estado WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'tipo_novedad' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM tipo_novedad WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'tipo_novedad', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM tipo_novedad WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'cliente' AS table_name, 'cliente_id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM cliente WHERE cliente_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'cliente', 'cliente_id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM cliente WHERE cliente_id IS NOT NULL GROUP BY cliente_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'sede' AS table_name, 'sede_id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM sede WHERE sede_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'sede', 'sede_id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM sede WHERE sede_id IS NOT NULL GROUP BY sede_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'usuario' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM usuario WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'usuario', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM usuario WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'mensajero' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM mensajero WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'mensajero', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM mensajero WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'servicio' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM servicio WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'servicio', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM servicio WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'novedad' AS table_name, 'id' AS column_name, 'null_key' AS check_name, CAST((SELECT count(*) FROM novedad WHERE id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'novedad', 'id', 'duplicate_key', CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM novedad WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'servicio', 'mensajero_id', 'orphan', CAST((SELECT count(*) FROM servicio x WHERE x.mensajero_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mensajero p WHERE p.id = x.mensajero_id)) AS BIGINT)
UNION ALL
SELECT 'servicio', 'usuario_id', 'orphan', CAST((SELECT count(*) FROM servicio x WHERE x.usuario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usuario p WHERE p.id = x.usuario_id)) AS BIGINT)
UNION ALL
SELECT 'servicio', 'cliente_id', 'orphan', CAST((SELECT count(*) FROM servicio x WHERE x.cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cliente p WHERE p.cliente_id = x.cliente_id)) AS BIGINT)
UNION ALL
SELECT 'servicio', 'tipo_vehiculo_id', 'orphan', CAST((SELECT count(*) FROM servicio x WHERE x.tipo_vehiculo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tipo_vehiculo p WHERE p.id = x.tipo_vehiculo_id)) AS BIGINT)
UNION ALL
SELECT 'usuario', 'sede_id', 'orphan', CAST((SELECT count(*) FROM usuario x WHERE x.sede_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sede p WHERE p.sede_id = x.sede_id)) AS BIGINT)
UNION ALL
SELECT 'sede', 'cliente_id', 'orphan', CAST((SELECT count(*) FROM sede x WHERE x.cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cliente p WHERE p.cliente_id = x.cliente_id)) AS BIGINT)
UNION ALL
SELECT 'sede', 'ciudad_id', 'orphan', CAST((SELECT count(*) FROM sede x WHERE x.ciudad_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ciudad p WHERE p.ciudad_id = x.ciudad_id)) AS BIGINT)
UNION ALL
SELECT 'mensajero', 'ciudad_operacion_id', 'orphan', CAST((SELECT count(*) FROM mensajero x WHERE x.ciudad_operacion_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ciudad p WHERE p.ciudad_id = x.ciudad_operacion_id)) AS BIGINT)
UNION ALL
SELECT 'estado_servicio', 'servicio_id', 'orphan', CAST((SELECT count(*) FROM estado_servicio x WHERE x.servicio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servicio p WHERE p.id = x.servicio_id)) AS BIGINT)
UNION ALL
SELECT 'estado_servicio', 'estado_id', 'orphan', CAST((SELECT count(*) FROM estado_servicio x WHERE x.estado_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM estado p WHERE p.id = x.estado_id)) AS BIGINT)
UNION ALL
SELECT 'documento', 'servicio_id', 'orphan', CAST((SELECT count(*) FROM documento x WHERE x.servicio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servicio p WHERE p.id = x.servicio_id)) AS BIGINT)
UNION ALL
SELECT 'novedad', 'servicio_id', 'orphan', CAST((SELECT count(*) FROM novedad x WHERE x.servicio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM servicio p WHERE p.id = x.servicio_id)) AS BIGINT)
UNION ALL
SELECT 'novedad', 'mensajero_id', 'orphan', CAST((SELECT count(*) FROM novedad x WHERE x.mensajero_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mensajero p WHERE p.id = x.mensajero_id)) AS BIGINT)
UNION ALL
SELECT 'novedad', 'tipo_novedad_id', 'orphan', CAST((SELECT count(*) FROM novedad x WHERE x.tipo_novedad_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tipo_novedad p WHERE p.id = x.tipo_novedad_id)) AS BIGINT)
