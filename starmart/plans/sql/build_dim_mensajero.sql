-- uses: warehouse
SELECT key_dim_mensajero, id_mensajero, username, nombre, telefono, activo, id_ciudad_operacion, ciudad_operacion, tipo_vehiculo, saved FROM dim_mensajero
