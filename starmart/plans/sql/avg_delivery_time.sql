-- uses: warehouse
SELECT (sum(CAST(round(tiempo_total_minutos * 60000000) AS BIGINT))::DOUBLE / count(tiempo_total_minutos)::DOUBLE / 60000000.0) AS avg_minutes,
       count(tiempo_total_minutos) AS measured_services, count(*) AS services
FROM hecho_servicios
