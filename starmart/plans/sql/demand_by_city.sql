-- uses: warehouse
SELECT id_departamento, departamento, id_ciudad, ciudad, services,
       services::DOUBLE / (sum(services) OVER ())::DOUBLE AS share
FROM (SELECT u.id_departamento, u.departamento, u.id_ciudad, u.ciudad, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
      FROM hecho_servicios h JOIN dim_ubicacion u USING (key_dim_ubicacion) GROUP BY 1, 2, 3, 4)
