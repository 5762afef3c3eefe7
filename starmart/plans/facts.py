"""Fact builders: the service accumulating snapshot and the incident transactions.

Both facts take the six dimensions as DataFrames (freshly built or read back
from the store), so a fact rebuild can reuse stored surrogate keys. Calendar
and hour dimensions are bounded by construction and broadcast; growing
dimensions are joined through adaptive execution, which broadcasts them only
when their measured size is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.clock import clock_hour, clock_micros
from starmart.operators.enrich import package_counts
from starmart.operators.incidents import rank_within_service_day
from starmart.operators.keys import UNKNOWN_ID, attach_key, hot_keys, left_join_spreading_nulls, number_rows
from starmart.operators.lifecycle import DURATION_CAPS, INCIDENT, capped, history_rows, lifecycle_durations, service_status_summary
from starmart.plans.dimensions import conform
from starmart.sources.tables import SourceTables


#: Name of the metric that counts the values of a duration beyond its cap.
NULLED = {"tiempo_fase_asignacion": "nulled_asignacion", "tiempo_fase_recogida": "nulled_recogida", "tiempo_fase_entrega": "nulled_entrega",
          "tiempo_fase_cierre": "nulled_cierre", "tiempo_total_minutos": "nulled_total"}


class CleansingCounts:
    """What a fact build reads, drops and sets to NULL, counted while it runs.

    Pass one to a build and ask for :meth:`rows` once the fact is written. Tasks that ran twice may
    count twice; :func:`starmart.plans.audit.cleansing_report` counts again from the sources.
    """

    def __init__(self) -> None:
        self._seen: list[Observation] = []

    def watch(self, df: DataFrame, **metrics: Column) -> DataFrame:
        self._seen.append(Observation())
        return df.observe(self._seen[-1], *(F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in metrics.items()))

    def rows(self) -> list[tuple[str, int]] | None:
        """(metric, n) once the fact is written, or None if Spark has skipped a counted step, as it does over empty tables."""
        found = [dict(seen._jo.getAsJava()) for seen in self._seen]  # Observation.get fails on skipped steps
        if not all(found):
            return None
        n = {name: count for metrics in found for name, count in metrics.items()}
        if "services_in" in n:
            n["services_no_keys"] = n["services_in"] - n["services_out"]
        if "incidents_in" in n:
            capped = n.pop("incidents_capped")
            n["incidents_burst"] = n["incidents_in"] - n["incidents_no_service_or_time"] - capped
            n["incidents_no_keys"] = capped - n["incidents_out"]
        return sorted(n.items())


def _watched(df: DataFrame, counts: CleansingCounts | None, **metrics: Column) -> DataFrame:
    return df if counts is None else counts.watch(df, **metrics)


def _date_lookup(dim_fecha: DataFrame) -> DataFrame:
    return F.broadcast(dim_fecha.select(F.to_date("date").alias("_fd"), "key_dim_fecha"))


def _hour_lookup(dim_tiempo: DataFrame) -> DataFrame:
    return F.broadcast(dim_tiempo.select(F.col("hora").alias("_hh"), "key_dim_tiempo"))


def _unknown_keys(dims: dict[str, DataFrame]) -> dict[str, int | None]:
    """Keys of the unknown members (natural id -1) and of status 3, read in one small job."""
    wanted = [("dim_ubicacion", "id_sede", UNKNOWN_ID), ("dim_mensajero", "id_mensajero", UNKNOWN_ID),
              ("dim_estado", "id_estado", UNKNOWN_ID), ("dim_tipo_novedad", "id_tipo_novedad", UNKNOWN_ID),
              ("dim_estado", "id_estado", INCIDENT)]
    parts = [dims[d].where(F.col(nat) == member).agg(F.min(f"key_{d}").alias("k"))
             .select(F.lit(f"{d}:{member}").alias("name"), "k") for d, nat, member in wanted]
    found = dict(reduce(lambda a, b: a.unionByName(b), parts).collect())
    keys = {d: found.get(f"{d}:{UNKNOWN_ID}") for d, _, m in wanted if m == UNKNOWN_ID}
    keys["incident_status"] = found.get(f"dim_estado:{INCIDENT}")
    if keys["incident_status"] is None:
        keys["incident_status"] = keys["dim_estado"]
    return keys


def hecho_servicios_rows(src: SourceTables, dims: dict[str, DataFrame], load_date: dt.date, counts: CleansingCounts | None = None) -> DataFrame:
    """Service fact rows without the fact's own surrogate key (one row per kept service).

    Plan shape: the status history and the documents are each aggregated to
    one row per service (partial aggregation absorbs the load-test service and
    services with hundreds of documents); both are then joined to the services
    on the same key, so the three inputs share one partitioning. Dimension
    keys are attached afterwards.
    """
    unknown = _unknown_keys(dims)
    summary = service_status_summary(history_rows(src.estado_servicio, src.estado), as_timestamps=False)
    docs = package_counts(src.documento)
    services = (_watched(src.servicio, counts, services_in=F.count("*"))
                .select(F.col("id").alias("id_servicio"), "fecha_solicitud", "hora_solicitud", "mensajero_id",
                        "usuario_id", "es_prueba")
                .join(_date_lookup(dims["dim_fecha"]), F.col("fecha_solicitud") == F.col("_fd"), "inner")
                .join(_hour_lookup(dims["dim_tiempo"]), clock_hour("hora_solicitud") == F.col("_hh"), "inner"))
    request_t = clock_micros("fecha_solicitud", "hora_solicitud")
    rows = (services.join(summary, "id_servicio", "left")
            .join(docs, "id_servicio", "left"))
    rows = lifecycle_durations(rows, request_t, apply_caps=False)
    nulled = {metric: F.count_if(F.col(c) > DURATION_CAPS[c]) for c, metric in NULLED.items()}
    rows = capped(_watched(rows, counts, services_out=F.count("*"), **nulled))
    # ids held by a large share of services, found on the source columns (cheap, bounded lists)
    hot_users = hot_keys(src.servicio, "usuario_id")
    hot_couriers = hot_keys(src.servicio, "mensajero_id")
    users = src.usuario.select(F.col("id").alias("_uid"), F.col("sede_id").alias("_sede"))
    rows = left_join_spreading_nulls(rows, F.col("usuario_id"), users, "_uid", hot=hot_users)
    rows = attach_key(rows, "_sede", dims["dim_ubicacion"], "id_sede", "key_dim_ubicacion", "key_dim_ubicacion",
                      unknown["dim_ubicacion"])
    rows = attach_key(rows, "mensajero_id", dims["dim_mensajero"], "id_mensajero", "key_dim_mensajero",
                      "key_dim_mensajero", unknown["dim_mensajero"], hot=hot_couriers)
    rows = attach_key(rows, F.coalesce(F.col("id_estado_actual"), F.lit(UNKNOWN_ID).cast("long")), dims["dim_estado"],
                      "id_estado", "key_dim_estado", "key_dim_estado", unknown["dim_estado"], broadcast=True)
    return rows.withColumns({
        "cantidad_servicios": F.lit(1),
        "cantidad_paquetes": F.coalesce(F.col("cantidad_paquetes"), F.lit(0)),
        "es_prueba": F.coalesce(F.col("es_prueba"), F.lit(False)),
        "saved": F.lit(load_date),
        "key_hecho_servicios": F.lit(None).cast("long"),
    }).transform(lambda df: conform(df, "hecho_servicios"))


def build_hecho_servicios(src: SourceTables, dims: dict[str, DataFrame], load_date: dt.date, counts: CleansingCounts | None = None) -> DataFrame:
    """Service accumulating-snapshot fact, keys numbered by ascending service id."""
    rows = hecho_servicios_rows(src, dims, load_date, counts).drop("key_hecho_servicios")
    return conform(number_rows(rows, "id_servicio", "key_hecho_servicios"), "hecho_servicios")


def hecho_novedades_rows(src: SourceTables, dims: dict[str, DataFrame], load_date: dt.date, counts: CleansingCounts | None = None) -> DataFrame:
    """Incident fact rows without the fact's own surrogate key.

    The burst cap (seven lowest ids per service and UTC day) runs before any
    key lookup; rows outside the calendar are dropped after it.
    """
    unknown = _unknown_keys(dims)
    status_key = unknown["incident_status"]
    unusable = F.count_if(F.col("servicio_id").isNull() | F.col("fecha_novedad").isNull())
    incidents = _watched(src.novedad, counts, incidents_in=F.count("*"), incidents_no_service_or_time=unusable)
    kept = (_watched(rank_within_service_day(incidents), counts, incidents_capped=F.count("*"))
            .join(_date_lookup(dims["dim_fecha"]), F.col("fecha_utc") == F.col("_fd"), "inner")
            .join(_hour_lookup(dims["dim_tiempo"]), F.col("hora_utc") == F.col("_hh"), "inner"))
    kept = _watched(kept, counts, incidents_out=F.count("*"))
    hot_services = hot_keys(src.novedad, "servicio_id")
    hot_couriers = hot_keys(src.novedad, "mensajero_id")
    services = src.servicio.select(F.col("id").alias("_sid"), F.col("usuario_id").alias("_req"))
    users = src.usuario.select(F.col("id").alias("_uid"), F.col("sede_id").alias("_sede"))
    rows = left_join_spreading_nulls(
        left_join_spreading_nulls(kept, F.col("servicio_id"), services, "_sid", hot=hot_services),
        F.col("_req"), users, "_uid")
    rows = attach_key(rows, "_sede", dims["dim_ubicacion"], "id_sede", "key_dim_ubicacion", "key_dim_ubicacion",
                      unknown["dim_ubicacion"])
    rows = attach_key(rows, "mensajero_id", dims["dim_mensajero"], "id_mensajero", "key_dim_mensajero",
                      "key_dim_mensajero", unknown["dim_mensajero"], hot=hot_couriers)
    rows = attach_key(rows, "tipo_novedad_id", dims["dim_tipo_novedad"], "id_tipo_novedad", "key_dim_tipo_novedad",
                      "key_dim_tipo_novedad", unknown["dim_tipo_novedad"], broadcast=True)
    return rows.withColumns({
        "id_novedad": F.col("id"),
        "key_dim_estado": F.lit(status_key).cast("long"),
        "cantidad_novedades": F.lit(1),
        "es_prueba": F.coalesce(F.col("es_prueba"), F.lit(False)),
        "saved": F.lit(load_date),
        "key_hecho_novedades": F.lit(None).cast("long"),
    }).transform(lambda df: conform(df, "hecho_novedades"))


def build_hecho_novedades(src: SourceTables, dims: dict[str, DataFrame], load_date: dt.date, counts: CleansingCounts | None = None) -> DataFrame:
    """Incident transaction fact, keys numbered by ascending incident id."""
    rows = hecho_novedades_rows(src, dims, load_date, counts).drop("key_hecho_novedades")
    return conform(number_rows(rows, "id_novedad", "key_hecho_novedades"), "hecho_novedades")
