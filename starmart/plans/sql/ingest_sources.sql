SELECT 'ciudad' AS table_name, count(*) AS rows FROM ciudad
UNION ALL
SELECT 'tipo_vehiculo' AS table_name, count(*) AS rows FROM tipo_vehiculo
UNION ALL
SELECT 'estado' AS table_name, count(*) AS rows FROM estado
UNION ALL
SELECT 'tipo_novedad' AS table_name, count(*) AS rows FROM tipo_novedad
UNION ALL
SELECT 'cliente' AS table_name, count(*) AS rows FROM cliente
UNION ALL
SELECT 'sede' AS table_name, count(*) AS rows FROM sede
UNION ALL
SELECT 'usuario' AS table_name, count(*) AS rows FROM usuario
UNION ALL
SELECT 'mensajero' AS table_name, count(*) AS rows FROM mensajero
UNION ALL
SELECT 'servicio' AS table_name, count(*) AS rows FROM servicio
UNION ALL
SELECT 'estado_servicio' AS table_name, count(*) AS rows FROM estado_servicio
UNION ALL
SELECT 'documento' AS table_name, count(*) AS rows FROM documento
UNION ALL
SELECT 'novedad' AS table_name, count(*) AS rows FROM novedad
