-- uses: warehouse
SELECT key_hecho_novedades, id_novedad, key_dim_fecha, key_dim_tiempo, key_dim_ubicacion, key_dim_mensajero, key_dim_tipo_novedad, key_dim_estado, cantidad_novedades, es_prueba, saved FROM hecho_novedades
