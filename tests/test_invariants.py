"""Invariants of the warehouse: row accounting, caps, uniqueness, repeatability and plan shape."""

import datetime as dt

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.lifecycle import DURATION_CAPS
from starmart.plans import refresh
from starmart.plans.warehouse import warehouse_from_sources
from starmart.session import new_work_path
from starmart.sources.store import WarehouseStore
from starmart.sources.tables import SourceTables


def test_fact_accounting_and_caps(spark, sf001):
    wh = warehouse_from_sources(spark, sf001)
    hs, hn = wh["hecho_servicios"], wh["hecho_novedades"]
    report = {r.metric: r.n for r in jobs.cleansing_report(spark, sf001).collect()}
    assert report["services_in"] == report["services_out"] + report["services_no_keys"]
    assert report["services_out"] == hs.count()
    assert report["incidents_in"] == (report["incidents_out"] + report["incidents_no_service_or_time"]
                                      + report["incidents_burst"] + report["incidents_no_keys"])
    assert report["incidents_out"] == hn.count()
    for col, cap in DURATION_CAPS.items():
        assert hs.where((F.col(col) < 0) | (F.col(col) > cap)).count() == 0
    assert hs.select("id_servicio").distinct().count() == hs.count()
    assert hn.select("id_novedad").distinct().count() == hn.count()


def test_at_most_seven_incidents_per_service_day(spark, sf001):
    capped = jobs.incident_burst_cap(spark, sf001)
    assert capped.groupBy("id_servicio", "fecha_utc").count().where("count > 7").count() == 0


def test_refresh_twice_gives_identical_tables(spark, sf0001):
    src = SourceTables.from_path(spark, sf0001)
    a = WarehouseStore(spark, new_work_path(spark, "wh-a"))
    b = WarehouseStore(spark, new_work_path(spark, "wh-b"))
    load = dt.date(2026, 2, 1)
    refresh.refresh_full(spark, src, a, load, force=True)
    refresh.refresh_full(spark, src, b, load, force=True)
    refresh.refresh_full(spark, src, b, load, force=True)
    for table, df in a.tables().items():
        other = b.read(table)
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, table


def test_refresh_skips_when_fresh(spark, sf0001):
    src = SourceTables.from_path(spark, sf0001)
    store = WarehouseStore(spark, new_work_path(spark, "wh"))
    load = dt.date(2026, 2, 1)
    refresh.refresh_full(spark, src, store, load, force=True)
    before = store.current()
    verdict = refresh.freshness_check(spark, store, src.servicio).first()
    assert not verdict.reload
    refresh.refresh_full(spark, src, store, load)
    assert store.current() == before


def test_refresh_dimensions_keeps_keys(spark, sf0001):
    src = SourceTables.from_path(spark, sf0001)
    store = WarehouseStore(spark, new_work_path(spark, "wh"))
    load = dt.date(2026, 2, 1)
    refresh.refresh_full(spark, src, store, load, force=True)
    old = {t: store.read(t) for t in ("dim_estado", "dim_ubicacion")}
    # one status disappears from the source and one new status appears (made up for the test)
    estado = src.estado.where("id <> 7").unionByName(
        spark.createDataFrame([(42, " Nuevo ", None)], "id bigint, nombre string, descripcion string"))
    report = {r.table_name: r for r in refresh.refresh_dimensions(spark, src.replace(estado=estado), store, load).collect()}
    assert report["dim_estado"].new_members == 1
    new = store.read("dim_estado")
    kept = old["dim_estado"].join(new, ["id_estado", "key_dim_estado"]).count()
    assert kept == old["dim_estado"].count() - report["dim_estado"].removed_members
    assert new.where("id_estado = 42").first().key_dim_estado == old["dim_estado"].agg(F.max("key_dim_estado")).first()[0] + 1
    assert new.where("id_estado = 42").first().nombre == "Nuevo"


def test_restart_resumes_a_stopped_run(spark, sf0001):
    src = SourceTables.from_path(spark, sf0001)
    load = dt.date(2026, 2, 1)
    store = WarehouseStore(spark, new_work_path(spark, "wh"))
    # a run that stopped after staging two dimensions
    params = refresh.run_params(load, "", refresh.DEFAULT_START, refresh.DEFAULT_END)
    run_id = store.begin_run(params)
    for name in ("dim_fecha", "dim_estado"):
        store.stage(name, refresh.build_dimension(name, spark, src, load), run_id)
    assert store.current() == {}
    counts = {r.table_name: r.rows for r in refresh.refresh_restart(spark, src, store, load).collect()}
    assert set(store.current().values()) == {run_id}
    clean = WarehouseStore(spark, new_work_path(spark, "wh"))
    expected = {r.table_name: r.rows for r in refresh.refresh_full(spark, src, clean, load, force=True).collect()}
    assert counts == expected


def test_fact_plans_have_no_python_and_no_single_partition_window(spark, sf0001):
    from starmart.plans import facts
    wh = warehouse_from_sources(spark, sf0001)
    src = SourceTables.from_path(spark, sf0001)
    for rows in (facts.hecho_servicios_rows(src, wh, dt.date(2026, 2, 1)),
                 facts.hecho_novedades_rows(src, wh, dt.date(2026, 2, 1))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_truncate_empties_all_tables_at_once(spark, sf0001):
    src = SourceTables.from_path(spark, sf0001)
    store = WarehouseStore(spark, new_work_path(spark, "wh"))
    refresh.refresh_full(spark, src, store, dt.date(2026, 2, 1), force=True)
    refresh.truncate_warehouse(store)
    tables = store.tables()
    assert len(tables) == 8 and all(df.count() == 0 for df in tables.values())
    assert refresh.freshness_check(spark, store, src.servicio).first().stored_verdict
