SELECT CAST(row_number() OVER (ORDER BY rows DESC, servicio_id) AS INTEGER) AS rank, servicio_id, rows FROM (
  SELECT servicio_id, count(*) AS rows FROM estado_servicio WHERE servicio_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
