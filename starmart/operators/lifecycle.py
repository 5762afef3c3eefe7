"""Service lifecycle from the status history.

All per-service results (first time of each milestone, the current status and
its time) come from a single ``groupBy`` over the history, so the largest
table is shuffled once and aggregated partially before the shuffle; a service
holding a large share of the history does not overload one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.clock import clock_micros, is_valid_clock, micros_to_timestamp, minutes_between_micros, valid_clock_micros

# Status ids of the service workflow.
STARTED, ASSIGNED, INCIDENT, PICKED_UP, DELIVERED, CLOSED, CANCELLED = 1, 2, 3, 4, 5, 6, 7

# Milestone statuses and the column holding the first time each was reached.
MILESTONES = {
    STARTED: "ts_iniciado",
    ASSIGNED: "ts_asignado",
    PICKED_UP: "ts_recogido",
    DELIVERED: "ts_entregado",
    CLOSED: "ts_cerrado",
}

# Duration caps in minutes; a larger value is treated as bad data and set to NULL.
DURATION_CAPS = {
    "tiempo_fase_asignacion": 1440,
    "tiempo_fase_recogida": 1440,
    "tiempo_fase_entrega": 1440,
    "tiempo_fase_cierre": 2880,
    "tiempo_total_minutos": 4320,
}

PHASES = {
    "tiempo_fase_asignacion": ("ts_iniciado", "ts_asignado"),
    "tiempo_fase_recogida": ("ts_asignado", "ts_recogido"),
    "tiempo_fase_entrega": ("ts_recogido", "ts_entregado"),
    "tiempo_fase_cierre": ("ts_entregado", "ts_cerrado"),
}

#: More than the distance between any two 64-bit status ids.
STATUS_SPAN = Decimal(2 * 10 ** 19)


def history_rows(estado_servicio: DataFrame, estado: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Usable history rows: (servicio_id, estado_id, t), ``t`` in wall-clock microseconds.

    A row is usable when its status exists in the status lookup, its service
    id is present and its date plus clock text form a valid time. The lookup
    is a fixed, tiny table, so it is broadcast for a semi join.
    """
    rows = estado_servicio.where(F.col("servicio_id").isNotNull() & F.col("fecha").isNotNull() & is_valid_clock("hora"))
    if as_of is not None:
        rows = rows.where(F.col("fecha") <= F.lit(as_of))
    known = F.broadcast(estado.select(F.col("id").alias("_estado")))
    rows = rows.join(known, F.col("estado_id") == F.col("_estado"), "left_semi")
    return rows.select("servicio_id", "estado_id", valid_clock_micros("fecha", "hora").alias("t"))


def service_status_summary(history: DataFrame, milestones: dict[int, str] | None = None,
                           as_timestamps: bool = True) -> DataFrame:
    """One row per service: first time of each milestone, current status and its time.

    The current status is the status of the latest row; among rows at that
    time the highest status id wins. Repeated rows change nothing. Times are
    aggregated as microsecond longs; ``as_timestamps`` turns the results into
    ``timestamp_ntz`` columns (per service, after the aggregation).

    Time and status of the latest row are compared as one number: Spark aggregates
    numbers by hashing, but sorts all rows of the history for the maximum of a struct.
    """
    milestones = MILESTONES if milestones is None else milestones
    aggs = [F.min(F.when(F.col("estado_id") == s, F.col("t"))).alias(name) for s, name in milestones.items()]
    at = lambda t: F.col(t).cast("decimal(18,0)") * F.lit(STATUS_SPAN)
    aggs += [F.max("t").alias("ts_ultimo"), F.max(at("t") + F.col("estado_id").cast("decimal(19,0)")).alias("_latest")]
    out = (history.groupBy(F.col("servicio_id").alias("id_servicio")).agg(*aggs)
           .withColumn("id_estado_actual", (F.col("_latest") - at("ts_ultimo")).cast("long"))
           .select("id_servicio", *milestones.values(), "id_estado_actual", "ts_ultimo"))
    if as_timestamps:
        out = out.withColumns({c: micros_to_timestamp(c) for c in [*milestones.values(), "ts_ultimo"]})
    return out


def cap(c: Column, limit: float) -> Column:
    """Keep a value at or below ``limit``; a larger value becomes NULL (no clamping)."""
    return F.when(c <= F.lit(limit), c)


def lifecycle_durations(summary: DataFrame, request_t: Column | None = None,
                        apply_caps: bool = True) -> DataFrame:
    """Add phase and total durations (fractional minutes) to a status summary in microseconds.

    total = start (started, else assigned) to end (closed, else delivered);
    when that is NULL, request time to closed. Caps apply last.
    """
    cols = {name: minutes_between_micros(a, b) for name, (a, b) in PHASES.items()}
    total = minutes_between_micros(F.coalesce("ts_iniciado", "ts_asignado"), F.coalesce("ts_cerrado", "ts_entregado"))
    if request_t is not None:
        total = F.coalesce(total, minutes_between_micros(request_t, F.col("ts_cerrado")))
    cols["tiempo_total_minutos"] = total
    out = summary.withColumns(cols)
    return capped(out) if apply_caps else out


def capped(durations: DataFrame) -> DataFrame:
    """Durations without those beyond their caps."""
    return durations.withColumns({c: cap(F.col(c), lim) for c, lim in DURATION_CAPS.items()})


def service_lifecycle(servicio: DataFrame, estado: DataFrame, estado_servicio: DataFrame,
                      as_of: dt.date | None = None) -> DataFrame:
    """Per service: current status (-1 without history) and capped phase and total durations."""
    summary = service_status_summary(history_rows(estado_servicio, estado, as_of), as_timestamps=False)
    services = servicio.select(
        F.col("id").alias("id_servicio"),
        clock_micros("fecha_solicitud", "hora_solicitud").alias("_request_t"))
    joined = services.join(summary, "id_servicio", "left")
    out = lifecycle_durations(joined, F.col("_request_t"))
    return out.withColumn("id_estado_actual", F.coalesce(F.col("id_estado_actual"), F.lit(-1).cast("long")))
