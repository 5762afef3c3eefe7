-- uses: warehouse
SELECT CAST(row_number() OVER (ORDER BY services DESC, id_mensajero) AS INTEGER) AS rank, * FROM (
  SELECT m.id_mensajero, m.username, count(*) AS services, (sum(CAST(round(h.tiempo_total_minutos * 60000000) AS BIGINT))::DOUBLE / count(h.tiempo_total_minutos)::DOUBLE / 60000000.0) AS avg_minutes
  FROM hecho_servicios h JOIN dim_estado e USING (key_dim_estado) JOIN dim_mensajero m USING (key_dim_mensajero)
  WHERE e.id_estado IN (5, 6) AND m.id_mensajero <> -1
  GROUP BY 1, 2)
QUALIFY rank <= 10
