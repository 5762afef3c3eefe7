-- uses: warehouse
SELECT id_servicio, cantidad_paquetes FROM wh_packages
