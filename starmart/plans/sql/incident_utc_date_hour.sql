SELECT id AS id_novedad,
       DATE '1970-01-01' + CAST(epoch_us(fecha_novedad) // 86400000000 AS INTEGER) AS fecha_utc,
       CAST((epoch_us(fecha_novedad) - (epoch_us(fecha_novedad) // 86400000000) * 86400000000) // 3600000000 AS INTEGER) AS hora_utc
FROM novedad
