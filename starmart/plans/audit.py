"""Data audits: source validation, warehouse key integrity, profiles and cleansing counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.clock import clock_micros, is_valid_clock, utc_date
from starmart.functions.calendar import DEFAULT_END, DEFAULT_START
from starmart.operators.incidents import MAX_INCIDENTS_PER_SERVICE_DAY
from starmart.operators.lifecycle import DURATION_CAPS, history_rows, lifecycle_durations, service_status_summary
from starmart.operators.quantiles import exact_percentiles
from starmart.plans.facts import NULLED
from starmart.schemas import (
    DIMENSION_NATURAL_KEYS, FACT_FOREIGN_KEYS, KEYED_SOURCES, SOURCE_SCHEMAS, WAREHOUSE_TABLES, surrogate_key_of,
)
from starmart.sources.tables import SourceTables

#: Rows of the status history that one task compares with each other to find copies.
ROWS_PER_COUNT = 500_000

CHECK_SCHEMA = "table_name string, column_name string, check_name string, violations bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check_row(df_agg: DataFrame, table: str, column: str, check: str) -> DataFrame:
    return df_agg.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(check).alias("check_name"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))


def duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL value occurs more than once (one-row frame, column ``v``)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))
            .where(F.col("c") > 1).agg(F.sum("c").alias("v")))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no matching parent row, counted per row.

    Child values are counted per distinct value first, so a hot value (one
    courier on a third of the services) is reduced before the anti join.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return values.join(keys, F.col("_v") == F.col("_pk"), "left_anti").agg(F.sum("_c").alias("v"))


# References checked in the sources: (table, column, parent table, parent key).
SOURCE_REFERENCES = [
    ("servicio", "mensajero_id", "mensajero", "id"),
    ("servicio", "usuario_id", "usuario", "id"),
    ("servicio", "cliente_id", "cliente", "cliente_id"),
    ("servicio", "tipo_vehiculo_id", "tipo_vehiculo", "id"),
    ("usuario", "sede_id", "sede", "sede_id"),
    ("sede", "cliente_id", "cliente", "cliente_id"),
    ("sede", "ciudad_id", "ciudad", "ciudad_id"),
    ("mensajero", "ciudad_operacion_id", "ciudad", "ciudad_id"),
    ("estado_servicio", "servicio_id", "servicio", "id"),
    ("estado_servicio", "estado_id", "estado", "id"),
    ("documento", "servicio_id", "servicio", "id"),
    ("novedad", "servicio_id", "servicio", "id"),
    ("novedad", "mensajero_id", "mensajero", "id"),
    ("novedad", "tipo_novedad_id", "tipo_novedad", "id"),
]


def validate_sources(src: SourceTables) -> DataFrame:
    """Key and reference problems of the source tables, one row per check."""
    checks = []
    for table in KEYED_SOURCES:
        key = SOURCE_SCHEMAS[table].fields[0].name
        df = src[table]
        checks.append(_check_row(df.agg(F.count_if(F.col(key).isNull()).alias("v")), table, key, "null_key"))
        checks.append(_check_row(duplicate_rows(df, key), table, key, "duplicate_key"))
    for table, column, parent, pkey in SOURCE_REFERENCES:
        checks.append(_check_row(orphan_rows(src[table], column, src[parent], pkey), table, column, "orphan"))
    return _union(checks)


def _as_long(df: DataFrame, column: str) -> F.Column:
    """A key column as a long (calendar dates as day numbers), so all keys share one column."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return F.unix_date(F.to_date(F.col(column))).cast("long")
    return F.col(column).cast("long")


def key_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary and foreign key violations of the warehouse; zero everywhere for a correct build.

    Two aggregations cover every check: one over all key values of all
    tables (duplicates), one over all foreign-key values of both facts
    (NULLs and orphans). Both aggregate partially before the shuffle, so the
    unknown member's key, shared by many facts, is reduced map-side.
    """
    spark = next(iter(tables.values())).sparkSession
    key_cols = []
    for table in WAREHOUSE_TABLES:
        key_cols.append((table, surrogate_key_of(table)))
        if table in DIMENSION_NATURAL_KEYS:
            key_cols.append((table, DIMENSION_NATURAL_KEYS[table]))
    values = _union([tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                      _as_long(tables[t], c).alias("v")) for t, c in key_cols])
    dups = (values.where(F.col("v").isNotNull()).groupBy("table_name", "column_name", "v")
            .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
            .groupBy("table_name", "column_name").agg(F.sum("c").alias("violations")))
    names = spark.createDataFrame(key_cols, "table_name string, column_name string")
    dup_checks = (names.join(dups, ["table_name", "column_name"], "left")
                  .select("table_name", "column_name", F.lit("duplicate").alias("check_name"),
                          F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))

    fk_cols = [(fact, col, dim) for fact, fks in FACT_FOREIGN_KEYS.items() for col, dim in fks.items()]
    fk_values = _union([
        tables[fact].groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        .select(F.lit(fact).alias("table_name"), F.lit(col).alias("column_name"), F.lit(dim).alias("dim"), "v", "c")
        for fact, col, dim in fk_cols])
    dim_keys = _union([tables[d].select(F.lit(d).alias("dim"), F.col(surrogate_key_of(d)).cast("long").alias("v"))
                       for d in sorted({d for _, _, d in fk_cols})])
    matched = fk_values.join(dim_keys.withColumn("_hit", F.lit(True)), ["dim", "v"], "left")
    per_col = matched.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).alias("null"),
        F.sum(F.when(F.col("v").isNotNull() & F.col("_hit").isNull(), F.col("c")).otherwise(0)).alias("orphan"))
    fk_names = spark.createDataFrame([(f, c) for f, c, _ in fk_cols], "table_name string, column_name string")
    per_col = fk_names.join(per_col, ["table_name", "column_name"], "left")
    fk_checks = per_col.select("table_name", "column_name", F.explode(F.array(
        F.struct(F.lit("null").alias("check_name"), F.coalesce("null", F.lit(0)).cast("long").alias("violations")),
        F.struct(F.lit("orphan").alias("check_name"), F.coalesce("orphan", F.lit(0)).cast("long").alias("violations")),
    )).alias("e")).select("table_name", "column_name", "e.check_name", "e.violations")
    return dup_checks.unionByName(fk_checks)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every warehouse table."""
    return _union([tables[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n")
                   for t in WAREHOUSE_TABLES if t in tables])


_NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.ShortType, T.FloatType)


def fact_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Summary statistics of every column of both facts.

    Numeric columns: count, distinct count, mean, sample standard deviation,
    min, exact quartiles (linear interpolation) and max. Other columns:
    count, distinct count, and the most frequent value as text (ties to the
    smallest text) with its frequency.
    """
    out = []
    for fact in ("hecho_servicios", "hecho_novedades"):
        df = tables[fact]
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
        other = [f.name for f in df.schema.fields if f.name not in numeric]
        # long format: (column_name, numeric value) / (column_name, text value)
        if numeric:
            nv = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                       F.col(c).cast("double").alias("x")) for c in numeric])).alias("e")
                           ).select("e.column_name", "e.x")
            stats = nv.groupBy("column_name").agg(
                F.count("x").alias("non_null"), F.count_distinct("x").alias("n_distinct"), F.avg("x").alias("mean"),
                F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"), F.max("x").alias("max"))
            pct = exact_percentiles(nv, "column_name", "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
            out.append(stats.join(pct, "column_name", "left").select(
                F.lit(fact).alias("table_name"), "column_name", "non_null", "n_distinct", "mean", "stddev", "min",
                "p25", "p50", "p75", "max", F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq")))
        if other:
            tv = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                       F.col(c).cast("string").alias("x")) for c in other])).alias("e")
                           ).select("e.column_name", "e.x").where(F.col("x").isNotNull())
            freq = tv.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
            top = freq.groupBy("column_name").agg(
                F.sum("c").alias("non_null"), F.count(F.lit(1)).alias("n_distinct"),
                F.min(F.struct((-F.col("c")).alias("nc"), F.col("x"))).alias("t"))
            dbl = F.lit(None).cast("double")
            out.append(top.select(
                F.lit(fact).alias("table_name"), "column_name", "non_null", "n_distinct", dbl.alias("mean"),
                dbl.alias("stddev"), dbl.alias("min"), dbl.alias("p25"), dbl.alias("p50"), dbl.alias("p75"),
                dbl.alias("max"), F.col("t.x").alias("top"), (-F.col("t.nc")).cast("long").alias("freq")))
            # columns whose values are all NULL still get a row
            present = [F.lit(c) for c in other]
            empty = (df.sparkSession.range(1).select(F.explode(F.array(*present)).alias("column_name"))
                     .join(top.select("column_name"), "column_name", "left_anti"))
            out.append(empty.select(F.lit(fact).alias("table_name"), "column_name", F.lit(0).cast("long").alias("non_null"),
                                    F.lit(0).cast("long").alias("n_distinct"), dbl.alias("mean"), dbl.alias("stddev"),
                                    dbl.alias("min"), dbl.alias("p25"), dbl.alias("p50"), dbl.alias("p75"),
                                    dbl.alias("max"), F.lit(None).cast("string").alias("top"),
                                    F.lit(None).cast("long").alias("freq")))
    return _union(out)


def status_log_quarantine(estado_servicio: DataFrame, estado: DataFrame) -> DataFrame:
    """Status-history rows that cannot be used, with the reason; repeated rows stay repeated."""
    known = F.broadcast(estado.select(F.col("id").alias("_eid"), F.lit(True).alias("_known")))
    tagged = estado_servicio.join(known, F.col("estado_id") == F.col("_eid"), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_status"))
              .when(F.col("fecha").isNull() | ~is_valid_clock("hora"), F.lit("no_time")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("servicio_id", "estado_id", "fecha", "hora", "es_prueba", "reason"))


def status_log_accepted(estado_servicio: DataFrame, estado: DataFrame) -> DataFrame:
    """The complement of :func:`status_log_quarantine`."""
    known = F.broadcast(estado.select(F.col("id").alias("_eid")))
    return (estado_servicio.join(known, F.col("estado_id") == F.col("_eid"), "left_semi")
            .where(F.col("fecha").isNotNull() & is_valid_clock("hora")))


def rejected_services(servicio: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Services the service fact drops, with the reason."""
    d = F.col("fecha_solicitud")
    reason = (F.when(d.isNull() | (d < F.lit(start)) | (d > F.lit(end)), F.lit("outside_calendar"))
              .when(~is_valid_clock("hora_solicitud"), F.lit("no_hour")))
    return (servicio.select(F.col("id").alias("id_servicio"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_status_rows(estado_servicio: DataFrame) -> DataFrame:
    """Status-history rows recorded more than once, with their copy counts (NULLs equal NULLs).

    Nearly all rows differ, so counting them before the shuffle would only fill a task's memory
    with its whole part of the table. They are dealt out first, and each task counts a share
    of about :data:`ROWS_PER_COUNT`, however large the table is.
    """
    cols = ["servicio_id", "estado_id", "fecha", "hora", "es_prueba"]
    parts = estado_servicio.count() // ROWS_PER_COUNT + 1
    return (estado_servicio.repartition(parts, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def busiest_service_logs(estado_servicio: DataFrame, k: int = 20) -> DataFrame:
    """The k services with the most history rows (ties by lower id)."""
    counts = (estado_servicio.where(F.col("servicio_id").isNotNull())
              .groupBy("servicio_id").agg(F.count(F.lit(1)).alias("rows")))
    # top-k: a bounded global limit, applied per task before the final merge
    top = counts.orderBy(F.col("rows").desc(), F.col("servicio_id").asc()).limit(k)
    # numbering k rows in one task is bounded by k
    w = Window.orderBy(F.col("rows").desc(), F.col("servicio_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "servicio_id", "rows")


def cleansing_report(src: SourceTables, start=DEFAULT_START, end=DEFAULT_END,
                     cap_limit: int = MAX_INCIDENTS_PER_SERVICE_DAY) -> DataFrame:
    """Rows dropped and values nulled by the fact cleansing rules; ins equal outs plus drops.

    Burst drops are computed from per-(service, day) counts, so a service-day
    with a huge burst is reduced by partial aggregation, never ranked whole.
    """
    d = F.col("fecha_solicitud")
    in_calendar = d.isNotNull() & (d >= F.lit(start)) & (d <= F.lit(end))
    keyed = in_calendar & is_valid_clock("hora_solicitud")
    svc = src.servicio
    svc_counts = svc.agg(F.count(F.lit(1)).alias("services_in"), F.count_if(~keyed).alias("services_no_keys"),
                         F.count_if(keyed).alias("services_out"))
    kept = svc.where(keyed).select(F.col("id").alias("id_servicio"),
                                   clock_micros("fecha_solicitud", "hora_solicitud").alias("_req"))
    summary = service_status_summary(history_rows(src.estado_servicio, src.estado), as_timestamps=False)
    raw = lifecycle_durations(kept.join(summary, "id_servicio", "left"), F.col("_req"), apply_caps=False)
    nulled = raw.agg(*[F.count_if(F.col(c) > F.lit(DURATION_CAPS[c])).alias(m) for c, m in NULLED.items()])
    nov = src.novedad
    has_keys = F.col("servicio_id").isNotNull() & F.col("fecha_novedad").isNotNull()
    inc_counts = nov.agg(F.count(F.lit(1)).alias("incidents_in"),
                         F.count_if(~has_keys).alias("incidents_no_service_or_time"))
    groups = (nov.where(has_keys).groupBy("servicio_id", utc_date("fecha_novedad").alias("fecha_utc"))
              .agg(F.count(F.lit(1)).alias("c")))
    day = F.col("fecha_utc")
    outside = (day < F.lit(start)) | (day > F.lit(end))
    kept_per_group = F.least(F.col("c"), F.lit(cap_limit))
    inc_drops = groups.agg(
        F.coalesce(F.sum(F.col("c") - kept_per_group), F.lit(0)).alias("incidents_burst"),
        F.coalesce(F.sum(F.when(outside, kept_per_group).otherwise(0)), F.lit(0)).alias("incidents_no_keys"),
        F.coalesce(F.sum(F.when(~outside, kept_per_group).otherwise(0)), F.lit(0)).alias("incidents_out"))

    def as_rows(agg: DataFrame, metrics: list[str]) -> DataFrame:
        return agg.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("n"))
                                              for m in metrics])).alias("e")).select("e.metric", "e.n")

    return _union([
        as_rows(svc_counts, ["services_in", "services_no_keys", "services_out"]),
        as_rows(nulled, list(NULLED.values())),
        as_rows(inc_counts, ["incidents_in", "incidents_no_service_or_time"]),
        as_rows(inc_drops, ["incidents_burst", "incidents_no_keys", "incidents_out"]),
    ])
