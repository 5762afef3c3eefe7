-- uses: warehouse
SELECT key_dim_tipo_novedad, id_tipo_novedad, nombre, saved FROM dim_tipo_novedad
