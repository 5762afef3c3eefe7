-- uses: warehouse
SELECT id_estado, nombre, services, services::DOUBLE / (sum(services) OVER ())::DOUBLE AS share
FROM (SELECT e.id_estado, e.nombre, CAST(sum(h.cantidad_servicios) AS BIGINT) AS services
      FROM hecho_servicios h JOIN dim_estado e USING (key_dim_estado) GROUP BY 1, 2)
