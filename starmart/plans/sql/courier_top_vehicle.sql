-- uses: warehouse
SELECT id_mensajero, tipo_vehiculo, n FROM wh_top_vehicle
