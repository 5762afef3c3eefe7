SELECT CAST(DATE '1970-01-01' + CAST(epoch_us(fecha_novedad) // 86400000000 AS INTEGER) AS TIMESTAMP)
         + to_hours(CAST((epoch_us(fecha_novedad) % 86400000000) // 3600000000 AS INTEGER)) AS window_start,
       tipo_novedad_id, count(*) AS incidents
FROM novedad WHERE fecha_novedad IS NOT NULL GROUP BY 1, 2
