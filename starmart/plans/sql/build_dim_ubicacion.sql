-- uses: warehouse
SELECT key_dim_ubicacion, id_sede, sede_nombre, sede_direccion, sede_telefono, id_cliente, nombre_cliente, nit_cliente, sector_cliente, tipo_cliente, id_ciudad, ciudad, id_departamento, departamento, saved FROM dim_ubicacion
