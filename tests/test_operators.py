"""Golden cases and brute-force checks of the DataFrame operators."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from starmart.operators.enrich import courier_top_vehicle, courier_vehicle_usage
from starmart.operators.incidents import incident_burst_cap
from starmart.operators.keys import attach_key, number_rows, with_unknown_member
from starmart.operators.lifecycle import service_lifecycle, service_status_summary
from starmart.operators.quantiles import exact_percentiles
from starmart.plans.audit import duplicate_status_rows

ESTADO = [(i, f"s{i}", None) for i in range(1, 8)]


def _history(case_rows):
    out = []
    for sid, hist in case_rows.items():
        for status, when in hist:
            if when is None:
                out.append((sid, status, dt.date(2024, 3, 1), None, False))
            else:
                out.append((sid, status, when.date(), when.strftime("%H:%M:%S") + (
                    f".{when.microsecond:06d}" if when.microsecond else ""), False))
    return out


def test_lifecycle_golden_cases(spark):
    d = dt.datetime(2024, 3, 1)
    at = lambda hh, mm=0, ss=0, days=0: d + dt.timedelta(days=days, hours=hh, minutes=mm, seconds=ss)
    cases = {
        1: [(1, at(8)), (2, at(8, 10)), (4, at(8, 30, 30)), (5, at(9)), (6, at(9, 5))],
        2: [(1, at(8)), (2, at(8, 5)), (2, at(8, 20)), (4, at(8, 30))],
        3: [(1, at(8)), (2, at(8, 30)), (4, at(8, 20)), (5, at(9))],
        4: [(2, at(8, 10)), (5, at(9, 10))],
        5: [(6, at(10))],
        6: [(1, at(11)), (6, at(10))],
        7: [(1, at(8)), (2, at(8, days=1))],
        8: [(1, at(8)), (2, at(8, 0, 1, days=1))],
        9: [(1, at(8)), (5, at(9)), (6, at(8, 1, days=3))],
        10: [],
        11: [(1, at(8)), (3, at(8, 15)), (99, at(9)), (6, None)],
        12: [(1, at(8)), (5, at(9)), (6, at(9))],
    }
    expected = {  # assign, pickup, deliver, close, total, status
        1: (10, 20.5, 29.5, 5, 65, 6), 2: (5, 25, None, None, None, 4), 3: (30, None, 40, None, 60, 5),
        4: (None, None, None, None, 60, 5), 5: (None, None, None, None, 120, 6), 6: (None, None, None, None, 120, 1),
        7: (1440, None, None, None, None, 2), 8: (None, None, None, None, None, 2),
        9: (None, None, None, None, None, 6), 10: (None, None, None, None, None, -1),
        11: (None, None, None, None, None, 3), 12: (None, None, None, 0, 60, 6),
    }
    servicio = spark.createDataFrame(
        [(sid, dt.date(2024, 3, 1), "08:00:00", None, None, None, None, False, True) for sid in cases],
        "id bigint, fecha_solicitud date, hora_solicitud string, mensajero_id bigint, cliente_id bigint, "
        "usuario_id bigint, tipo_vehiculo_id bigint, es_prueba boolean, activo boolean")
    hist = spark.createDataFrame(_history(cases), "servicio_id bigint, estado_id bigint, fecha date, hora string, es_prueba boolean")
    estado = spark.createDataFrame(ESTADO, "id bigint, nombre string, descripcion string")
    rows = {r.id_servicio: r for r in service_lifecycle(servicio, estado, hist).collect()}
    for sid, exp in expected.items():
        r = rows[sid]
        got = (r.tiempo_fase_asignacion, r.tiempo_fase_recogida, r.tiempo_fase_entrega, r.tiempo_fase_cierre,
               r.tiempo_total_minutos, r.id_estado_actual)
        assert got == exp, (sid, got, exp)


def test_repeated_history_rows_change_nothing(spark):
    estado = spark.createDataFrame(ESTADO, "id bigint, nombre string, descripcion string")
    servicio = spark.createDataFrame([(1, dt.date(2024, 3, 1), "08:00:00", None, None, None, None, None, None)],
                                     "id bigint, fecha_solicitud date, hora_solicitud string, mensajero_id bigint, "
                                     "cliente_id bigint, usuario_id bigint, tipo_vehiculo_id bigint, es_prueba boolean, activo boolean")
    rows = [(1, 1, dt.date(2024, 3, 1), "08:00:00", False), (1, 6, dt.date(2024, 3, 1), "09:00:00", None)]
    schema = "servicio_id bigint, estado_id bigint, fecha date, hora string, es_prueba boolean"
    once = service_lifecycle(servicio, estado, spark.createDataFrame(rows, schema)).collect()
    twice = service_lifecycle(servicio, estado, spark.createDataFrame(rows * 3, schema)).collect()
    assert once == twice


def test_burst_cap_cases(spark):
    base = dt.datetime(2024, 3, 1, 20, 0, tzinfo=dt.timezone.utc)
    rows = [(i, base - dt.timedelta(minutes=i), 1, 10, 1, False, "x") for i in range(1, 10)]
    # seven on each side of UTC midnight for service 20
    midnight = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    rows += [(100 + i, midnight - dt.timedelta(minutes=i + 1), 1, 20, 1, False, None) for i in range(7)]
    rows += [(200 + i, midnight + dt.timedelta(minutes=i), 1, 20, 1, False, None) for i in range(7)]
    rows += [(300, None, 1, 30, 1, False, None), (301, base, 1, None, 1, False, None)]
    nov = spark.createDataFrame(rows, "id bigint, fecha_novedad timestamp, tipo_novedad_id bigint, servicio_id bigint, "
                                      "mensajero_id bigint, es_prueba boolean, descripcion string")
    kept = {r.id_novedad: r.rank for r in incident_burst_cap(nov).collect()}
    assert sorted(i for i in kept if i < 100) == list(range(1, 8))
    assert len([i for i in kept if 100 <= i < 300]) == 14
    assert 300 not in kept and 301 not in kept
    assert kept[1] == 1 and kept[7] == 7


def test_top_vehicle_ties_and_nulls(spark):
    tipo = spark.createDataFrame([(1, "Moto"), (2, "Carro"), (3, None), (4, "Moto")], "id bigint, nombre string")
    svc = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (3, 3), (3, 2), (4, 4), (4, 1), (5, 99)]
    servicio = spark.createDataFrame([(i, None, None, m, None, None, v, None, None) for i, (m, v) in enumerate(svc)],
                                     "id bigint, fecha_solicitud date, hora_solicitud string, mensajero_id bigint, "
                                     "cliente_id bigint, usuario_id bigint, tipo_vehiculo_id bigint, es_prueba boolean, activo boolean")
    usage = courier_vehicle_usage(servicio, tipo)
    top = {r.id_mensajero: (r.tipo_vehiculo, r.n) for r in courier_top_vehicle(usage).collect()}
    assert top == {1: ("Moto", 2), 2: ("Carro", 1), 3: (None, 2), 4: ("Moto", 2)}


def test_number_rows_matches_sorted_order(spark):
    random.seed(7)
    ids = random.sample(range(-5, 10_000_000), 5000) + [2**40, -1]
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "id bigint, v string").repartition(13)
    got = {r.id: r.k for r in number_rows(df, "id", "k", start=1, num_partitions=7).collect()}
    assert got == {i: n + 1 for n, i in enumerate(sorted(ids))}
    got2 = {r.id: r.k for r in number_rows(df, "id", "k", start=101).collect()}
    assert got2 == {i: n + 101 for n, i in enumerate(sorted(ids))}


def test_unknown_member_and_key_lookup(spark):
    dim = spark.createDataFrame([(10, "a", True), (20, "b", None)], "id_x bigint, name string, flag boolean")
    dim = with_unknown_member(dim)
    assert dim.where("id_x = -1").first().asDict() == {"id_x": -1, "name": "NO APLICA", "flag": False}
    keyed = number_rows(dim, "id_x", "key_x")
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 77)], "f bigint, x bigint")
    got = {r.f: r.key_x for r in attach_key(fact, "x", keyed, "id_x", "key_x", "key_x", 1).collect()}
    assert got == {1: 2, 2: 1, 3: 1}


def test_exact_percentiles_against_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=2000).round(3), "b": rng.integers(0, 5, size=501).astype(float),
              "c": np.array([4.25])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(9)
    res = {r.g: r for r in exact_percentiles(df, "g", "x", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).collect()}
    for g, vals in groups.items():
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
            assert abs(res[g][name] - float(np.percentile(vals, p * 100))) < 1e-9, (g, name)
        assert res[g].n == len(vals)


def test_null_keys_are_spread_and_get_the_default(spark):
    from starmart.operators.keys import NULL_SPREAD
    confs = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
             "spark.sql.shuffle.partitions": "32"}
    old = {k: spark.conf.get(k) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        fact = spark.range(20000).select(F.col("id").alias("f"),
                                         F.when(F.col("id") % 1000 == 0, F.col("id") % 7).alias("x"))
        dim = spark.createDataFrame([(i, 100 + i) for i in range(7)], "id_x bigint, key_x bigint")
        out = attach_key(fact, "x", dim, "id_x", "key_x", "key_x", -9)
        rows = out.collect()
        assert len(rows) == 20000
        assert all(r.key_x == (100 + r.x if r.x is not None else -9) for r in rows)
        per_part = (out.where(F.col("x").isNull()).groupBy(F.spark_partition_id().alias("p")).count().collect())
        assert len(per_part) > NULL_SPREAD // 4
        assert max(r["count"] for r in per_part) < 20000 // 4
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_hot_keys_are_salted_without_changing_results(spark):
    from starmart.operators.keys import hot_keys
    confs = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
             "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        # one id holds a third of the rows, another a sixth; the rest are spread
        fact = spark.range(30000).select(F.col("id").alias("f"), F.when(F.col("id") % 3 == 0, F.lit(5))
                                         .when(F.col("id") % 6 == 1, F.lit(6)).otherwise(F.col("id") % 100 + 10).alias("x"))
        hot = hot_keys(fact, "x")
        assert set(hot) == {5, 6}
        dim = spark.createDataFrame([(i, 1000 + i) for i in range(120)], "id_x bigint, key_x bigint")
        out = attach_key(fact, "x", dim, "id_x", "key_x", "key_x", -9, hot=hot)
        rows = out.collect()
        assert len(rows) == 30000 and all(r.key_x == 1000 + r.x for r in rows)
        per_part = out.where(F.col("x") == 5).groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_part) > 4 and max(r["count"] for r in per_part) < 10000 // 2
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_summary_does_not_sort_the_history(spark):
    rows = [(1, 2, 10), (1, 2 ** 62, 10), (1, 9, 9), (2, -2 ** 62, -5), (2, -2 ** 63, -5), (3, 7, 253_402_300_799_999_999), (3, 8, 0)]
    summary = service_status_summary(spark.createDataFrame(rows, "servicio_id bigint, estado_id bigint, t bigint"), as_timestamps=False)
    assert "SortAggregate" not in _plan(summary)
    assert {r.id_servicio: (r.id_estado_actual, r.ts_ultimo) for r in summary.collect()} == {
        1: (2 ** 62, 10), 2: (-2 ** 62, -5), 3: (7, 253_402_300_799_999_999)}


def test_duplicate_status_rows_are_counted_after_the_shuffle(spark):
    day = dt.date(2024, 3, 1)
    rows = [(1, 1, day, "08:00:00", None)] * 3 + [(1, 1, day, "08:00:00", False), (None, None, None, None, None), (None, None, None, None, None)]
    found = duplicate_status_rows(spark.createDataFrame(rows, "servicio_id bigint, estado_id bigint, fecha date, hora string, es_prueba boolean"))
    assert "Aggregate" not in _plan(found).split("Exchange", 1)[1]
    assert sorted((r.servicio_id or 0, r.copies) for r in found.collect()) == [(0, 2), (1, 3)]
