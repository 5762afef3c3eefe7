-- uses: warehouse
SELECT key_hecho_servicios, id_servicio, key_dim_fecha, key_dim_tiempo, key_dim_ubicacion, key_dim_mensajero, key_dim_estado, cantidad_servicios, cantidad_paquetes, tiempo_total_minutos, tiempo_fase_asignacion, tiempo_fase_recogida, tiempo_fase_entrega, tiempo_fase_cierre, es_prueba, saved FROM hecho_servicios
