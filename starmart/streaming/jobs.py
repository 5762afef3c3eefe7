"""Incremental jobs over streams of source rows, arriving as files in any order.

Each job reduces its micro-batches to partial results and adds them to a table that can merge
them: latest status, earliest times, counts, lowest ids. The stream itself keeps no state but its
checkpoint, so a busy service or a long history costs it no more than their new rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.clock import MICROS_PER_MINUTE, is_valid_clock, micros_to_timestamp, utc_date, utc_hour_start
from starmart.operators.incidents import MAX_INCIDENTS_PER_SERVICE_DAY
from starmart.operators.lifecycle import ASSIGNED, CANCELLED, CLOSED, DELIVERED, PICKED_UP, STARTED, history_rows
from starmart.schemas import SOURCE_SCHEMAS
from starmart.streaming.merged import MergedTable


def read_stream(spark: SparkSession, table: str, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream a source table from a folder or glob of Parquet files, with its declared schema."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _run(stream: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- current status ---------------------------------------------------------------

def _latest_status(out_path: str) -> MergedTable:
    return MergedTable(out_path, "id_servicio bigint, latest struct<t: bigint, estado_id: bigint>",
                       lambda rows: rows.groupBy("id_servicio").agg(F.max("latest").alias("latest")))


def run_current_status(spark: SparkSession, status_path: str, estado: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int = 1000):
    """Keep the latest valid history row of every service, ties to the higher status."""
    rows = history_rows(read_stream(spark, "estado_servicio", status_path, files_per_batch), estado).select(
        F.col("servicio_id").alias("id_servicio"), F.struct("t", "estado_id").alias("latest"))
    return _run(rows, _latest_status(out_path).add, checkpoint, available_now)


def current_status_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The status of every service and its time."""
    return _latest_status(out_path).read(spark).select(
        "id_servicio", F.col("latest.estado_id").alias("id_estado_actual"), micros_to_timestamp("latest.t").alias("ts_ultimo"))


# -- overdue phases -----------------------------------------------------------------

#: Statuses in the order in which a service goes through them, and the phases that start with them.
STEPS = (STARTED, ASSIGNED, PICKED_UP, DELIVERED, CLOSED, CANCELLED)
PHASE_STARTS = {"asignacion": STARTED, "recogida": ASSIGNED, "entrega": PICKED_UP, "cierre": DELIVERED}


def _step_times(out_path: str) -> MergedTable:
    return MergedTable(out_path, "id_servicio bigint, last bigint, " + ", ".join(f"t{s} bigint" for s in STEPS), lambda rows: rows.groupBy(
        "id_servicio").agg(F.max("last").alias("last"), *(F.min(f"t{s}").alias(f"t{s}") for s in STEPS)))


def run_overdue_phases(spark: SparkSession, status_path: str, estado: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int = 1000):
    """Keep the first time of every step of every service, from which alerts are raised."""
    rows = history_rows(read_stream(spark, "estado_servicio", status_path, files_per_batch), estado).select(
        F.col("servicio_id").alias("id_servicio"), F.col("t").alias("last"), *(F.when(F.col("estado_id") == s, F.col("t")).alias(f"t{s}") for s in STEPS))
    return _run(rows, _step_times(out_path).add, checkpoint, available_now)


def overdue_phases_table(spark: SparkSession, out_path: str, limits: DataFrame) -> DataFrame:
    """Current alerts: phases that weren't over in time, as of the latest status row of all services.

    ``limits`` has each service's client and its limits in minutes, in a column for each phase. A
    phase is over with the first later step, even if that was recorded before the phase began.
    """
    times = _step_times(out_path).read(spark)
    now = times.agg(F.max("last")).first()[0]
    phases = F.array(*(F.struct(F.lit(phase).alias("phase"), F.col(f"t{start}").alias("t"), F.col(phase).alias("max_minutes"),
                                F.least(*(f"t{s}" for s in STEPS[STEPS.index(start) + 1:])).alias("over")) for phase, start in PHASE_STARTS.items()))
    due = F.col("t") + F.col("max_minutes") * MICROS_PER_MINUTE
    return (times.join(limits, "id_servicio").select("id_servicio", "id_cliente", F.inline(phases))
            .where((due < F.lit(now).cast("long")) & (F.col("over").isNull() | (F.col("over") > due)))
            .select("id_servicio", "phase", "id_cliente", micros_to_timestamp("t").alias("started"), "max_minutes"))


# -- hourly incident counts ---------------------------------------------------------

def _hourly_counts(out_path: str) -> MergedTable:
    return MergedTable(out_path, "window_start timestamp_ntz, tipo_novedad_id bigint, incidents bigint",
                       lambda rows: rows.groupBy("window_start", "tipo_novedad_id").agg(F.sum("incidents").alias("incidents")))


def run_incident_counts(spark: SparkSession, incident_path: str, out_path: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int = 1000):
    """Count incidents per UTC hour and type, late ones too."""
    rows = read_stream(spark, "novedad", incident_path, files_per_batch).where(F.col("fecha_novedad").isNotNull()).select(
        utc_hour_start("fecha_novedad").alias("window_start"), "tipo_novedad_id", F.lit(1).cast("long").alias("incidents"))
    return _run(rows, _hourly_counts(out_path).add, checkpoint, available_now)


def incident_counts_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Incidents of every hour and type."""
    return _hourly_counts(out_path).read(spark)


# -- validated service ingest ----------------------------------------------------------

def _services(path: str, *key: str) -> MergedTable:
    """Service rows without repeats of ``key``, or of whole rows."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS["servicio"].fields)
    return MergedTable(path, ddl, lambda rows: rows.dropDuplicates([*key] or None))


def run_service_ingest(spark: SparkSession, service_path: str, accepted_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True, files_per_batch: int = 1000):
    """Sort services into accepted ones and those without a usable request time, each row once."""
    valid = F.col("fecha_solicitud").isNotNull() & F.coalesce(is_valid_clock("hora_solicitud"), F.lit(False))

    def add(batch: DataFrame, batch_id: int) -> None:
        _services(accepted_path, "id").add(batch.where(valid), batch_id)
        _services(quarantine_path).add(batch.where(~valid), batch_id)
    return _run(read_stream(spark, "servicio", service_path, files_per_batch), add, checkpoint, available_now)


def accepted_services_table(spark: SparkSession, accepted_path: str) -> DataFrame:
    """Accepted services, one row for each id."""
    return _services(accepted_path, "id").read(spark)


def quarantined_services_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rows without a usable request date or time; of equal rows one."""
    return _services(quarantine_path).read(spark)


# -- incident burst cap ----------------------------------------------------------------------

def _lowest_ids(out_path: str, limit: int) -> MergedTable:
    order = Window.partitionBy("id_servicio", "fecha_utc").orderBy("id_novedad")

    def merge(rows: DataFrame) -> DataFrame:
        # Spark applies the limit in each task before the shuffle, so no task gets a whole burst.
        ranked = rows.drop("rank").distinct().withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= limit)
    return MergedTable(out_path, "id_novedad bigint, id_servicio bigint, fecha_utc date, rank int", merge)


def run_burst_cap(spark: SparkSession, incident_path: str, out_path: str, checkpoint: str, available_now: bool = True,
                  limit: int = MAX_INCIDENTS_PER_SERVICE_DAY, files_per_batch: int = 1000):
    """Keep the ``limit`` lowest incident ids of every service and UTC day; late lower ids displace higher ones."""
    rows = read_stream(spark, "novedad", incident_path, files_per_batch).where(F.col("servicio_id").isNotNull() & F.col("fecha_novedad").isNotNull()).select(
        F.col("id").alias("id_novedad"), F.col("servicio_id").alias("id_servicio"), utc_date("fecha_novedad").alias("fecha_utc"))
    return _run(rows, _lowest_ids(out_path, limit).add, checkpoint, available_now)


def burst_cap_table(spark: SparkSession, out_path: str, limit: int = MAX_INCIDENTS_PER_SERVICE_DAY) -> DataFrame:
    """Kept incidents, ranked by id within their service and day."""
    return _lowest_ids(out_path, limit).read(spark)
