-- uses: warehouse
WITH typed AS (
  SELECT DISTINCT n.servicio_id, COALESCE(t.id, -1) AS id_tipo FROM novedad n LEFT JOIN tipo_novedad t ON n.tipo_novedad_id = t.id),
times AS (SELECT id_servicio, CAST(round(tiempo_total_minutos * 6e7) AS HUGEINT) AS m FROM wh_lifecycle),
base AS (
  SELECT CAST(sum(m) AS DOUBLE) / count(m) / 6e7 AS b FROM times WHERE id_servicio NOT IN (SELECT servicio_id FROM novedad WHERE servicio_id IS NOT NULL)),
means AS (
  SELECT id_tipo, count(*) AS n, CAST(sum(m) AS DOUBLE) / count(m) / 6e7 AS a FROM typed JOIN times ON servicio_id = id_servicio GROUP BY id_tipo)
SELECT id_tipo, nombre, n, a, b, a - b FROM means JOIN dim_tipo_novedad ON id_tipo = id_tipo_novedad, base
