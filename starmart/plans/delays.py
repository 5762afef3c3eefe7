"""Where services lose time: broken service levels, steps between statuses, incidents and idle couriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from starmart.functions.text import NA_TEXT, clean_text, strip_ws
from starmart.operators.keys import UNKNOWN_ID, hot_keys, left_join_spreading_nulls
from starmart.operators.lifecycle import (
    ASSIGNED, CANCELLED, CLOSED, DELIVERED, history_rows, lifecycle_durations, service_lifecycle, service_status_summary,
)
from starmart.plans.reports import PHASE_COLUMNS, duration_sums, mean_from_sums
from starmart.sources.tables import SourceTables


def phase_limits(sla_limits: DataFrame) -> DataFrame:
    """One row per client with its lowest agreed limit of each phase, in a column named after the phase."""
    agreed = sla_limits.where("id_cliente is not null").select("id_cliente", F.lower(strip_ws(F.col("phase"))).alias("phase"), "max_minutes")
    return agreed.groupBy("id_cliente").agg(*(F.min(F.when(F.col("phase") == p, F.col("max_minutes"))).alias(p) for p in PHASE_COLUMNS))


def service_limits(src: SourceTables) -> DataFrame:
    """Services with the client of their requester's site and its limits, in a column for each phase.

    Limits are looked up once per requester, so that services are joined to one table only.
    """
    requesters = (src.usuario.select(F.col("id").alias("_uid"), "sede_id")
                  .join(src.sede.select("sede_id", F.col("cliente_id").alias("id_cliente")), "sede_id")
                  .join(phase_limits(src.sla_limits), "id_cliente").drop("sede_id"))
    services = src.servicio.where("usuario_id is not null").select(F.col("id").alias("id_servicio"), "usuario_id")
    found = left_join_spreading_nulls(services, F.col("usuario_id"), requesters, "_uid", hot=hot_keys(services, "usuario_id")).where("_uid is not null")
    return found.select("id_servicio", "id_cliente", *PHASE_COLUMNS)


def limited_phases(src: SourceTables) -> DataFrame:
    """Phases of services that have a duration, and a limit agreed with the client of the requester's site.

    Durations are not capped, so the longest waits count.
    """
    summary = service_status_summary(history_rows(src.estado_servicio, src.estado), as_timestamps=False)
    timed = lifecycle_durations(summary, apply_caps=False).select("id_servicio", *PHASE_COLUMNS.values())
    phases = F.array(*(F.struct(F.lit(p).alias("phase"), F.col(c).alias("minutes"), F.col(p).alias("max_minutes")) for p, c in PHASE_COLUMNS.items()))
    return service_limits(src).join(timed, "id_servicio").select("id_servicio", "id_cliente", F.inline(phases)).where("minutes is not null and max_minutes is not null")


def service_phase_sla_breaches(src: SourceTables) -> DataFrame:
    """Phases that took longer than the limit agreed with the client of the requester's site."""
    return limited_phases(src).where("minutes > max_minutes").select("id_servicio", "phase", "id_cliente", "minutes", "max_minutes")


def status_transitions(src: SourceTables) -> DataFrame:
    """Every direct step between two statuses: how often, in how many services, and the mean wait.

    Rows are put in order within each day of a service, and the days are then linked by their
    first and last rows, so a service with a huge history is not sorted in one task.
    """
    rows = history_rows(src.estado_servicio, src.estado).select(
        "servicio_id", F.floor(F.col("t") / MICROS_PER_DAY).alias("day"), F.struct("t", "estado_id").alias("row"))
    in_day = rows.withColumn("before", F.lag("row").over(Window.partitionBy("servicio_id", "day").orderBy("row")))
    days = rows.groupBy("servicio_id", "day").agg(F.min("row").alias("row"), F.max("row").alias("last"))
    between = days.withColumn("before", F.lag("last").over(Window.partitionBy("servicio_id").orderBy("day")))
    # A row equal to the one before it is a copy.
    steps = in_day.select("servicio_id", "before", "row").unionAll(between.select("servicio_id", "before", "row")).where("before <> row")
    by_service = steps.groupBy(F.col("before.estado_id").alias("from_estado"), F.col("row.estado_id").alias("to_estado"), "servicio_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("row.t") - F.col("before.t")).cast("decimal(38,0)").alias("micros"))
    mean = F.sum("micros").cast("double") / F.sum("n") / F.lit(float(MICROS_PER_MINUTE))
    return by_service.groupBy("from_estado", "to_estado").agg(
        F.sum("n").alias("steps"), F.count(F.lit(1)).alias("services"), mean.alias("avg_minutes"))


def incident_delay_impact(src: SourceTables) -> DataFrame:
    """Mean total time of services with each type of incident, against services without any."""
    types = src.tipo_novedad.select(F.col("id").alias("id_tipo_novedad"), clean_text("nombre").alias("nombre"))
    known = F.broadcast(types.select("id_tipo_novedad"))
    unknown = F.lit(UNKNOWN_ID).cast("long")
    # At most one entry for each incident type of a service.
    reported = (src.novedad.where("servicio_id is not null").join(known, F.col("tipo_novedad_id") == F.col("id_tipo_novedad"), "left")
                .groupBy(F.col("servicio_id").alias("id_servicio")).agg(F.collect_set(F.coalesce("id_tipo_novedad", unknown)).alias("types")))
    total = "tiempo_total_minutos"
    life = service_lifecycle(src.servicio, src.estado, src.estado_servicio).select("id_servicio", total)
    by_type = (life.join(reported, "id_servicio", "left").select(total, F.explode_outer("types").alias("id_tipo_novedad"))
               .groupBy("id_tipo_novedad").agg(F.count(F.lit(1)).alias("services"), *duration_sums([total]))
               .withColumn("avg_minutes", mean_from_sums(total)))
    # One row for each incident type, and one without a type: the baseline.
    baseline = F.max(F.when(F.col("id_tipo_novedad").isNull(), F.col("avg_minutes"))).over(Window.partitionBy())
    return (by_type.withColumn("baseline_minutes", baseline).where("id_tipo_novedad is not null")
            .join(F.broadcast(types), "id_tipo_novedad", "left")
            .select("id_tipo_novedad", F.coalesce("nombre", F.lit(NA_TEXT)).alias("nombre"), "services", "avg_minutes", "baseline_minutes",
                    (F.col("avg_minutes") - F.col("baseline_minutes")).alias("extra_minutes")))


def courier_utilisation_by_hour(src: SourceTables) -> DataFrame:
    """Share of each courier's active hours in which a service was open, by hour of the day.

    A courier is active from the first to the last recorded hour of a date. A service is open from
    its assignment to its next delivery, closing or cancellation, or else to its last record.
    """
    history = history_rows(src.estado_servicio, src.estado)
    couriers = src.servicio.where("mensajero_id is not null").select(F.col("id").alias("servicio_id"), F.col("mensajero_id").alias("id_mensajero"))
    hour = lambda t: F.floor(t / MICROS_PER_HOUR)
    days = history.groupBy("servicio_id", F.floor(F.col("t") / MICROS_PER_DAY).alias("day")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    active = (days.join(couriers, "servicio_id").groupBy("id_mensajero", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .select("id_mensajero", F.explode(F.sequence(hour(F.col("first")), hour(F.col("last")))).alias("at")))

    opened = history.groupBy("servicio_id").agg(F.min(F.when(F.col("estado_id") == ASSIGNED, F.col("t"))).alias("opened"), F.max("t").alias("last"))
    opened = opened.where("opened is not null").join(couriers, "servicio_id")
    ended = (history.where(F.col("estado_id").isin(DELIVERED, CLOSED, CANCELLED)).join(opened.select("servicio_id", "opened"), "servicio_id")
             .where("t >= opened").groupBy("servicio_id").agg(F.min("t").alias("ended")))
    busy = (opened.join(ended, "servicio_id", "left")
            .select("id_mensajero", F.explode(F.sequence(hour(F.col("opened")), hour(F.coalesce("ended", "last")))).alias("at"))
            .distinct().withColumn("busy", F.lit(1)))
    return (active.join(busy, ["id_mensajero", "at"], "left")
            .groupBy("id_mensajero", F.pmod("at", F.lit(24)).cast("int").alias("hora"))
            .agg(F.count(F.lit(1)).alias("active_hours"), F.count("busy").alias("busy_hours"))
            .withColumn("share", F.col("busy_hours") / F.col("active_hours")))
