-- uses: warehouse
SELECT phase, avg_minutes, measured,
       CAST(rank() OVER (ORDER BY avg_minutes DESC NULLS LAST) AS INTEGER) AS rank FROM (
  SELECT 'asignacion' AS phase, (sum(CAST(round(tiempo_fase_asignacion * 60000000) AS BIGINT))::DOUBLE / count(tiempo_fase_asignacion)::DOUBLE / 60000000.0) AS avg_minutes, count(tiempo_fase_asignacion) AS measured FROM hecho_servicios
  UNION ALL
  SELECT 'recogida' AS phase, (sum(CAST(round(tiempo_fase_recogida * 60000000) AS BIGINT))::DOUBLE / count(tiempo_fase_recogida)::DOUBLE / 60000000.0) AS avg_minutes, count(tiempo_fase_recogida) AS measured FROM hecho_servicios
  UNION ALL
  SELECT 'entrega' AS phase, (sum(CAST(round(tiempo_fase_entrega * 60000000) AS BIGINT))::DOUBLE / count(tiempo_fase_entrega)::DOUBLE / 60000000.0) AS avg_minutes, count(tiempo_fase_entrega) AS measured FROM hecho_servicios
  UNION ALL
  SELECT 'cierre' AS phase, (sum(CAST(round(tiempo_fase_cierre * 60000000) AS BIGINT))::DOUBLE / count(tiempo_fase_cierre)::DOUBLE / 60000000.0) AS avg_minutes, count(tiempo_fase_cierre) AS measured FROM hecho_servicios)
