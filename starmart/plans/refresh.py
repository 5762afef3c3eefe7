"""Refresh jobs: full reload, fact-only and dimension-only refreshes, restarts, appends and merges.

Every job stages what it builds as new table versions, checks key integrity
on the staged versions, and publishes them together with one manifest
(:class:`starmart.sources.store.WarehouseStore`), so a failed or stopped run
never leaves a published table empty or half written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import DEFAULT_END, DEFAULT_START
from starmart.functions.clock import utc_date
from starmart.operators.keys import number_rows
from starmart.plans import dimensions as D
from starmart.plans import facts as H
from starmart.plans.audit import cleansing_report, key_integrity
from starmart.schemas import (
    DIMENSION_NATURAL_KEYS, DIMENSIONS, FACT_NATURAL_KEYS, FACTS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, surrogate_key_of,
)
from starmart.sources.store import MONTH, WarehouseStore, new_run_id
from starmart.session import checkpoint_dir
from starmart.sources.tables import SourceTables


class IntegrityError(RuntimeError):
    """Staged warehouse tables violate a primary or foreign key."""


def build_dimension(name: str, spark: SparkSession, src: SourceTables, load_date: dt.date,
                    start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, holidays: DataFrame | None = None,
                    six_hour_bands: bool = False, courier_name: str = "username") -> DataFrame:
    """Build one dimension.

    ``holidays`` replaces the built-in public holidays, ``six_hour_bands`` the two-hour bands of the
    day, and ``courier_name="full_name"`` names couriers by first and last name.
    """
    if name == "dim_fecha":
        return D.build_dim_fecha(spark, load_date, start, end, holidays)
    if name == "dim_tiempo":
        return D.build_dim_tiempo(spark, load_date, six_hour_bands)
    if name == "dim_estado":
        return D.build_dim_estado(src.estado, load_date)
    if name == "dim_tipo_novedad":
        return D.build_dim_tipo_novedad(src.tipo_novedad, load_date)
    if name == "dim_ubicacion":
        return D.build_dim_ubicacion(src.sede, src.cliente, src.ciudad, load_date)
    if name == "dim_mensajero":
        return D.build_dim_mensajero(src.mensajero, src.ciudad, src.servicio, src.tipo_vehiculo, load_date, courier_name)
    raise KeyError(name)


def build_fact(name: str, src: SourceTables, dims: dict[str, DataFrame], load_date: dt.date, counts: H.CleansingCounts | None = None) -> DataFrame:
    if name == "hecho_servicios":
        return H.build_hecho_servicios(src, dims, load_date, counts)
    if name == "hecho_novedades":
        return H.build_hecho_novedades(src, dims, load_date, counts)
    raise KeyError(name)


def build_and_stage_fact(store: WarehouseStore, name: str, src: SourceTables, dims: dict[str, DataFrame], load_date: dt.date, run_id: str) -> DataFrame:
    """Build and write a fact, and note beside the run how many rows were dropped and durations nulled."""
    counts = H.CleansingCounts()
    staged = stage_fact(store, name, build_fact(name, src, dims, load_date, counts), dims["dim_fecha"], run_id)
    rows = counts.rows()
    if rows is None:
        first, last = dims["dim_fecha"].agg(F.to_date(F.min("date")), F.to_date(F.max("date"))).first()
        own = ("services", "nulled") if name == "hecho_servicios" else ("incidents",)
        rows = [(r["metric"], r["n"]) for r in cleansing_report(src, first, last).collect() if r["metric"].startswith(own)]
    store.note_cleansing(run_id, name, rows)
    return staged


def _month(day: F.Column) -> F.Column:
    return F.year(day) * 100 + F.month(day)


def stage_fact(store: WarehouseStore, name: str, fact: DataFrame, dim_fecha: DataFrame, run_id: str) -> DataFrame:
    """Write a fact by calendar month, so that later loads can replace single months."""
    # One row for each day of the calendar.
    months = F.broadcast(dim_fecha.select("key_dim_fecha", _month(F.col("date")).alias(MONTH)))
    return store.stage(name, fact.join(months, "key_dim_fecha", "left").select(*fact.columns, F.coalesce(MONTH, F.lit(0)).alias(MONTH)), run_id)


def stored_dimensions(store: WarehouseStore) -> dict[str, DataFrame]:
    """The stored dimensions as facts refer to them: one row for each member, also after appends."""
    return {d: store.members(d, DIMENSION_NATURAL_KEYS[d], surrogate_key_of(d)) for d in DIMENSIONS}


def row_counts(tables: dict[str, DataFrame], names: list[str] | None = None) -> list[tuple[str, int]]:
    """Row counts of several tables, computed in one job."""
    names = names or list(tables)
    if not names:
        return []
    parts = [tables[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n") for t in names]
    found = dict(reduce(lambda a, b: a.unionByName(b), parts).collect())
    return [(t, found[t]) for t in names]


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _check_integrity(tables: dict[str, DataFrame]) -> None:
    bad = key_integrity(tables).where(F.col("violations") > 0).collect()
    if bad:
        raise IntegrityError("; ".join(f"{r.table_name}.{r.column_name} {r.check_name}={r.violations}" for r in bad))


# -- freshness ---------------------------------------------------------------

def latest_load(hecho_servicios: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Latest ``saved`` of the service fact and the calendar date of its highest-keyed row."""
    last = hecho_servicios.agg(F.max("saved").alias("last_saved"),
                               F.max_by("key_dim_fecha", "key_hecho_servicios").alias("_k"))
    days = F.broadcast(dim_fecha.select(F.col("key_dim_fecha").alias("_k"), F.to_date("date").alias("last_fact_date")))
    return last.join(days, "_k", "left").select("last_saved", "last_fact_date")


def freshness_check(spark: SparkSession, store: WarehouseStore, servicio: DataFrame, force: bool = False) -> DataFrame:
    """Whether the warehouse needs a reload (one row).

    stored_verdict: the fact is missing or empty, or its last fact date is
    after its last load date. source_newer: a service was requested after the
    last load date (or there is no fact).
    """
    if store.has("hecho_servicios") and store.has("dim_fecha"):
        ll = latest_load(store.read("hecho_servicios"), store.read("dim_fecha")).first()
        last_saved, last_fact_date = ll["last_saved"], ll["last_fact_date"]
    else:
        last_saved = last_fact_date = None
    stored = last_saved is None or (last_fact_date is not None and last_fact_date > last_saved)
    if last_saved is None:
        newer = True
    else:
        newer = servicio.where(F.col("fecha_solicitud") > F.lit(last_saved)).limit(1).count() > 0
    row = (stored, newer, bool(force or stored or newer), last_saved, last_fact_date)
    return spark.createDataFrame([row], "stored_verdict boolean, source_newer boolean, reload boolean, "
                                        "last_saved date, last_fact_date date")


# -- full refresh and restart ---------------------------------------------------

def run_params(load_date: dt.date, source_id: str, start: dt.date, end: dt.date) -> dict[str, str]:
    return {"job": "refresh_full", "load_date": load_date.isoformat(), "sources": source_id,
            "calendar": f"{start.isoformat()}..{end.isoformat()}"}


def _full_build(spark: SparkSession, src: SourceTables, store: WarehouseStore, load_date: dt.date, run_id: str,
                start: dt.date, end: dt.date, resume: bool) -> dict[str, DataFrame]:
    staged: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        if resume and store.is_complete(name, run_id):
            staged[name] = store.read_version(name, run_id)
        else:
            staged[name] = store.stage(name, build_dimension(name, spark, src, load_date, start, end), run_id)
    for name in FACTS:
        if resume and store.is_complete(name, run_id):
            staged[name] = store.read_version(name, run_id)
        else:
            staged[name] = build_and_stage_fact(store, name, src, staged, load_date, run_id)
    _check_integrity(staged)
    store.publish({t: run_id for t in WAREHOUSE_TABLES}, run_id)
    return staged


def refresh_full(spark: SparkSession, src: SourceTables, store: WarehouseStore, load_date: dt.date,
                 force: bool = False, source_id: str = "", start: dt.date = DEFAULT_START,
                 end: dt.date = DEFAULT_END) -> DataFrame:
    """Rebuild all six dimensions, then both facts against them, validate, and publish all eight.

    Runs only when forced or when :func:`freshness_check` asks for a reload;
    otherwise writes nothing. Returns (table_name, rows) after the run.
    """
    verdict = freshness_check(spark, store, src.servicio, force).first()
    if verdict["reload"]:
        with store.running(store.begin_run(run_params(load_date, source_id, start, end))) as run_id:
            _full_build(spark, src, store, load_date, run_id, start, end, resume=False)
    tables = store.tables()
    return counts_frame(spark, row_counts(tables, [t for t in WAREHOUSE_TABLES if t in tables]))


def scheduled_refresh(spark: SparkSession, src: SourceTables, store: WarehouseStore, load_dates: list[dt.date],
                      source_id: str = "") -> DataFrame:
    """Run the gated full refresh once for each load date on the same warehouse; one log row per run."""
    log = []
    for run, load_date in enumerate(load_dates, 1):
        before = store.current()
        counts = {r["table_name"]: r["rows"] for r in refresh_full(spark, src, store, load_date, source_id=source_id).collect()}
        last_saved = store.read("hecho_servicios").agg(F.max("saved")).first()[0]
        log.append((run, load_date, store.current() != before, last_saved, counts["hecho_servicios"], counts["hecho_novedades"]))
    return spark.createDataFrame(log, "run int, load_date date, reloaded boolean, last_saved date, services bigint, incidents bigint")


def refresh_restart(spark: SparkSession, src: SourceTables, store: WarehouseStore, load_date: dt.date,
                    source_id: str = "", start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Finish a full reload that stopped part-way.

    The stopped run (same parameters, never published) is resumed: its
    committed table versions are reused, the rest are rebuilt, and the result
    is validated and published exactly like an uninterrupted run. Without a
    stopped run this is a forced full reload. What other stopped runs of this
    process have left is removed.
    """
    params = run_params(load_date, source_id, start, end)
    run_id = store.unpublished_run(params)
    resume = run_id is not None
    if run_id is None:
        run_id = store.begin_run(params)
    with store.running(run_id):
        _full_build(spark, src, store, load_date, run_id, start, end, resume=resume)
    store.clean_up(superseded=False)
    tables = store.tables()
    return counts_frame(spark, row_counts(tables, WAREHOUSE_TABLES))


# -- partial refreshes ----------------------------------------------------------

def refresh_facts(spark: SparkSession, src: SourceTables, store: WarehouseStore, load_date: dt.date) -> DataFrame:
    """Rebuild both facts against the stored dimensions and their surrogate keys."""
    with store.running(new_run_id()) as run_id:
        staged = _staged_facts(src, store, stored_dimensions(store), load_date, run_id)
        store.publish({f: run_id for f in FACTS}, run_id)
    return counts_frame(spark, row_counts(staged, FACTS))


def _staged_facts(src: SourceTables, store: WarehouseStore, dims: dict[str, DataFrame], load_date: dt.date, run_id: str) -> dict[str, DataFrame]:
    staged = dims | {f: build_and_stage_fact(store, f, src, dims, load_date, run_id) for f in FACTS}
    _check_integrity(staged)
    return staged


def extend_calendar(spark: SparkSession, src: SourceTables, store: WarehouseStore, new_end: dt.date, load_date: dt.date,
                    holidays: DataFrame | None = None) -> DataFrame:
    """Add the days after the stored calendar up to ``new_end``, and the facts that had no calendar day before.

    Stored days stay as they are and new ones get the next keys. Calendar and facts are published
    together. If no day is missing, nothing is written. Returns rows before and after and the last
    calendar date of the three tables.
    """
    tables = ["dim_fecha", *FACTS]
    before = dict(row_counts({t: store.read(t) for t in tables}))
    last = store.read("dim_fecha").agg(F.to_date(F.max("date")), F.max("key_dim_fecha")).first()
    if last[0] < new_end:
        with store.running(new_run_id()) as run_id:
            days = build_dimension("dim_fecha", spark, src, load_date, last[0] + dt.timedelta(1), new_end, holidays)
            days = store.stage("dim_fecha", days.withColumn("key_dim_fecha", F.col("key_dim_fecha") + last[1]), run_id)
            dims = stored_dimensions(store)
            _staged_facts(src, store, dims | {"dim_fecha": dims["dim_fecha"].unionByName(days)}, load_date, run_id)
            store.publish({t: run_id for t in tables}, run_id, added=["dim_fecha"])
    calendar = store.read("dim_fecha").select("key_dim_fecha", F.to_date("date").alias("day"))
    rows = [store.read(t).select("key_dim_fecha").join(F.broadcast(calendar), "key_dim_fecha", "left").agg(
        F.count("*").alias("rows_after"), F.max("day").alias("last_date")).select(
            F.lit(t).alias("table_name"), F.lit(before[t]).cast("long").alias("rows_before"), "rows_after", "last_date") for t in tables]
    return reduce(DataFrame.unionByName, rows)


def rekey_dimension(fresh_rows: DataFrame, stored: DataFrame, natural: str, key: str,
                    used_keys: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New dimension content that keeps stored surrogate keys.

    Returns (rows, new members, removed members). Ids already stored keep
    their key; new ids get keys above the stored maximum in ascending id
    order; stored members missing from the source stay while a fact still
    uses their key, otherwise they are removed.
    """
    old_keys = stored.select(F.col(natural).alias("_nat"), F.col(key).alias("_old_key"))
    matched = fresh_rows.join(old_keys, F.col(natural) == F.col("_nat"), "left").drop("_nat")
    existing = matched.where(F.col("_old_key").isNotNull()).withColumn(key, F.col("_old_key")).drop("_old_key")
    max_key = stored.agg(F.max(key)).first()[0] or 0
    fresh_new = matched.where(F.col("_old_key").isNull()).drop("_old_key", key)
    new_members = number_rows(fresh_new, natural, key, start=max_key + 1)
    gone = stored.join(fresh_rows.select(F.col(natural).alias("_nat")), F.col(natural) == F.col("_nat"), "left_anti")
    still_used = gone.join(used_keys.select(F.col(key).alias("_k")).distinct(), F.col(key) == F.col("_k"), "left_semi")
    removed = gone.join(used_keys.select(F.col(key).alias("_k")).distinct(), F.col(key) == F.col("_k"), "left_anti")
    cols = stored.columns
    rows = existing.select(*cols).unionByName(new_members.select(*cols)).unionByName(still_used.select(*cols))
    return rows, new_members, removed


def refresh_dimensions(spark: SparkSession, src: SourceTables, store: WarehouseStore, load_date: dt.date,
                       start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Refresh the six dimensions while keeping the surrogate keys stored facts use."""
    run_id = new_run_id()
    facts = {f: store.read(f) for f in FACTS if store.has(f)}
    staged = {}
    report = []
    for name in DIMENSIONS:
        key, natural = surrogate_key_of(name), DIMENSION_NATURAL_KEYS[name]
        fresh = build_dimension(name, spark, src, load_date, start, end)
        if not store.has(name):
            staged[name] = store.stage(name, fresh, run_id)
            report.append((name, staged[name].count(), staged[name].count(), 0))
            continue
        used = [f.select(key) for f in facts.values() if key in f.columns]
        used_keys = reduce(lambda a, b: a.unionByName(b), used) if used else fresh.select(key).limit(0)
        rows, new_members, removed = rekey_dimension(fresh, store.members(name, natural, key), natural, key, used_keys)
        staged[name] = store.stage(name, D.conform(rows, name), run_id)
        report.append((name, staged[name].count(), new_members.count(), removed.count()))
    _check_integrity({**staged, **facts})
    store.publish({d: run_id for d in DIMENSIONS}, run_id)
    return spark.createDataFrame(report, "table_name string, rows bigint, new_members bigint, removed_members bigint")


def append_dimension_rows(spark: SparkSession, src: SourceTables, store: WarehouseStore, table_name: str,
                          load_date: dt.date) -> DataFrame:
    """Append freshly built rows of one dimension to its stored table, by column name, without deduplication."""
    before = store.read(table_name).count()
    fresh = build_dimension(table_name, spark, src, load_date)
    added = fresh.count()
    store.append(table_name, fresh)
    after = store.read(table_name).count()
    return spark.createDataFrame([(table_name, before, added, after)],
                                 "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


# -- fact merges ----------------------------------------------------------------

def merge_hecho_servicios(stored: DataFrame, rebuilt_rows: DataFrame, load_date: dt.date, max_key: int) -> DataFrame:
    """Merge rebuilt service facts (rows without keys) into the stored ones of the same services.

    Every service of the rebuild gets one row. Stored services keep their key;
    new ones get keys above ``max_key`` by ascending id. ``saved`` stays as
    stored when nothing else changed, else it becomes ``load_date``.
    """
    key = "key_hecho_servicios"
    compare = [c for c in stored.columns if c not in (key, "id_servicio", "saved")]
    old = stored.select(F.col("id_servicio").alias("_id"), F.col(key).alias("_key"), F.col("saved").alias("_saved"),
                        *[F.col(c).alias(f"_o_{c}") for c in compare])
    joined = rebuilt_rows.drop(key).join(old, F.col("id_servicio") == F.col("_id"), "left").checkpoint(eager=True)  # read by two branches below
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in compare])
    joined = joined.withColumn("saved", F.when(F.col("_key").isNotNull() & same, F.col("_saved")).otherwise(F.lit(load_date)))
    existing = joined.where(F.col("_key").isNotNull()).withColumn(key, F.col("_key"))
    new = number_rows(joined.where(F.col("_key").isNull()), "id_servicio", key, start=max_key + 1)
    return existing.select(*stored.columns).unionByName(new.select(*stored.columns))


def merge_hecho_novedades(stored: DataFrame, rebuilt_rows: DataFrame, load_date: dt.date, max_key: int) -> DataFrame:
    """Merge rebuilt incident facts into the stored ones of the same service-days, keeping the burst cap.

    The result holds exactly the incidents of the rebuild: stored rows that a
    late, lower id displaced are gone; kept stored rows keep all columns;
    added rows get keys above ``max_key`` by ascending id.
    """
    key = "key_hecho_novedades"
    kept = stored.join(rebuilt_rows.select("id_novedad"), "id_novedad", "left_semi")
    added_rows = rebuilt_rows.drop(key).join(stored.select("id_novedad"), "id_novedad", "left_anti")
    added = number_rows(added_rows.withColumn("saved", F.lit(load_date)), "id_novedad", key, start=max_key + 1)
    return kept.select(*stored.columns).unionByName(added.select(*stored.columns))


def _of_services(src: SourceTables, ids: DataFrame) -> SourceTables:
    """The services with the given ids (column ``id_servicio``), their status history and documents."""
    return src.replace(servicio=src.servicio.join(ids, F.col("id") == F.col("id_servicio"), "left_semi"),
                       estado_servicio=src.estado_servicio.join(ids, F.col("servicio_id") == F.col("id_servicio"), "left_semi"),
                       documento=src.documento.join(ids, F.col("servicio_id") == F.col("id_servicio"), "left_semi"))


def _of_incidents(src: SourceTables, novedad: DataFrame) -> SourceTables:
    """Some incidents and the services that they belong to."""
    ids = novedad.select(F.col("servicio_id").alias("id_servicio")).distinct()
    return src.replace(novedad=novedad, servicio=src.servicio.join(ids, F.col("id") == F.col("id_servicio"), "left_semi"))


def _affected(src: SourceTables, arrived: SourceTables, fact: str) -> tuple[SourceTables, DataFrame]:
    """What of the sources decides the facts that arrived rows can change, and the ids of these facts."""
    if fact == "hecho_servicios":
        parts = [arrived.servicio.select(F.col("id").alias("id_servicio")), arrived.estado_servicio.select(F.col("servicio_id").alias("id_servicio")),
                 arrived.documento.select(F.col("servicio_id").alias("id_servicio"))]
        ids = reduce(DataFrame.unionByName, parts).distinct().checkpoint(eager=True)
        return _of_services(src, ids), ids
    # The cap counts the incidents of a service and day, so all of them are looked at again.
    days = arrived.novedad.select(F.col("servicio_id").alias("_s"), utc_date("fecha_novedad").alias("_d")).distinct()
    same_day = (F.col("servicio_id") == F.col("_s")) & (utc_date("fecha_novedad") == F.col("_d"))
    novedad = src.novedad.join(days, same_day, "left_semi").checkpoint(eager=True)
    return _of_incidents(src, novedad), novedad.select(F.col("id").alias("id_novedad"))


def _months_of(facts: DataFrame, dim_fecha: DataFrame) -> set[int]:
    days = facts.select("key_dim_fecha").distinct()  # at most the days of the calendar
    return {r[0] for r in days.join(dim_fecha, "key_dim_fecha").select(_month(F.col("date"))).distinct().collect()}


def upsert_fact(spark: SparkSession, src: SourceTables, store: WarehouseStore, fact: str, load_date: dt.date,
                arrived: SourceTables | None = None) -> DataFrame:
    """Merge the current sources into a stored fact and publish the merged months.

    ``arrived`` holds the source rows that came since the last load (services, status rows and
    documents, or incidents). Only facts that these can change are built again, and only their
    months are written; without it, all are. The result equals a full rebuild but for keys and
    ``saved``.
    """
    checkpoint_dir(spark)
    dims, stored, natural = stored_dimensions(store), store.read(fact), FACT_NATURAL_KEYS[fact]
    part, affected = (src, None) if arrived is None else _affected(src, arrived, fact)
    build, merge = {"hecho_servicios": (H.hecho_servicios_rows, merge_hecho_servicios),
                    "hecho_novedades": (H.hecho_novedades_rows, merge_hecho_novedades)}[fact]
    rows = build(part, dims, load_date).checkpoint(eager=True)
    known = stored if affected is None else stored.join(affected, natural, "left_semi")
    months = _months_of(rows, dims["dim_fecha"]) | _months_of(known, dims["dim_fecha"])
    if months:
        merged = merge(known, rows, load_date, stored.agg(F.max(surrogate_key_of(fact))).first()[0] or 0)
        if affected is not None:
            merged = merged.unionByName(store.read(fact, months).join(affected, natural, "left_anti"))
        with store.running(new_run_id()) as run_id:
            stage_fact(store, fact, D.conform(merged, fact), dims["dim_fecha"], run_id)
            store.publish({fact: run_id}, run_id, months=months)
    return store.read(fact)


def reload_months(spark: SparkSession, src: SourceTables, store: WarehouseStore, months: list[int], load_date: dt.date) -> None:
    """Build both facts of the given months (as 202506) again from all source rows; leave all other months untouched.

    Facts that were stored before keep their keys. Dimensions aren't written.
    """
    checkpoint_dir(spark)
    dims = stored_dimensions(store)
    services = src.servicio.where(_month(F.col("fecha_solicitud")).isin(months))
    incidents = src.novedad.where(_month(utc_date("fecha_novedad")).isin(months))
    of_services = _of_services(src, services.select(F.col("id").alias("id_servicio"))).replace(servicio=services)
    built = {"hecho_servicios": H.hecho_servicios_rows(of_services, dims, load_date),
             "hecho_novedades": H.hecho_novedades_rows(_of_incidents(src, incidents), dims, load_date)}
    with store.running(new_run_id()) as run_id:
        staged = dict(dims)
        for fact, rows in built.items():
            key, natural = surrogate_key_of(fact), FACT_NATURAL_KEYS[fact]
            rows = rows.drop(key).join(store.read(fact, months).select(natural, key), natural, "left").checkpoint(eager=True)
            new = number_rows(rows.where(F.col(key).isNull()).drop(key), natural, key, start=(store.read(fact).agg(F.max(key)).first()[0] or 0) + 1)
            staged[fact] = stage_fact(store, fact, D.conform(rows.where(F.col(key).isNotNull()).unionByName(new), fact), dims["dim_fecha"], run_id)
        _check_integrity(staged)
        store.publish({f: run_id for f in FACTS}, run_id, months=months)


def clean_up(spark: SparkSession, store: WarehouseStore) -> DataFrame:
    """Free the space of table copies that this process wrote and that are no longer published.

    One row for each table: rows, latest ``saved`` and bytes freed.
    """
    freed = store.clean_up()
    rows = [df.agg(F.count("*").alias("rows"), F.max("saved").alias("last_saved")).select(
        F.lit(t).alias("table_name"), "rows", "last_saved", F.lit(freed.get(t, 0)).cast("long").alias("bytes_freed")) for t, df in store.tables().items()]
    return reduce(DataFrame.unionByName, rows)


def truncate_warehouse(store: WarehouseStore) -> None:
    """Empty all eight tables at once (one manifest), keeping their schemas."""
    store.truncate({t: WAREHOUSE_SCHEMAS[t] for t in FACTS + DIMENSIONS})
