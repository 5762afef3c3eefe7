-- uses: warehouse
SELECT key_dim_estado, id_estado, nombre, descripcion, saved FROM dim_estado
