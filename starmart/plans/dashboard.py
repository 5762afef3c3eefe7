"""A flat, readable table of services for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import six_hour_band
from starmart.functions.text import NA_TEXT
from starmart.operators.enrich import courier_display_names
from starmart.operators.keys import hot_keys, left_join_spreading_nulls

MEASURES = ["cantidad_paquetes", "tiempo_total_minutos", "tiempo_fase_asignacion", "tiempo_fase_recogida",
            "tiempo_fase_entrega", "tiempo_fase_cierre"]


def _incident_counts(tables: dict[str, DataFrame], novedad: DataFrame) -> DataFrame:
    """Incident facts of each service."""
    return (tables["hecho_novedades"].select(F.col("id_novedad").alias("id")).join(novedad.select("id", "servicio_id"), "id")
            .groupBy(F.col("servicio_id").alias("id_servicio")).agg(F.count(F.lit(1)).alias("incidents")))


def stored_services(tables: dict[str, DataFrame], novedad: DataFrame) -> DataFrame:
    """Each service fact with its date, status, measures, number of incident facts and load date."""
    days = F.broadcast(tables["dim_fecha"].select("key_dim_fecha", F.col("date").cast("date").alias("fecha")))
    states = F.broadcast(tables["dim_estado"].select("key_dim_estado", "id_estado"))
    return (tables["hecho_servicios"].join(days, "key_dim_fecha", "left").join(states, "key_dim_estado", "left")
            .join(_incident_counts(tables, novedad), "id_servicio", "left")
            .select("id_servicio", "fecha", "id_estado", *MEASURES, F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"), "saved"))


def dashboard_services(tables: dict[str, DataFrame], mensajero: DataFrame, novedad: DataFrame) -> DataFrame:
    """Each service fact with the names behind its keys and the number of its incident facts."""
    days = tables["dim_fecha"].select("key_dim_fecha", F.col("date").cast("date").alias("fecha"))
    hours = tables["dim_tiempo"].select("key_dim_tiempo", "hora", six_hour_band(F.col("hora")).alias("franja"))
    states = tables["dim_estado"].select("key_dim_estado", F.col("nombre").alias("estado"))
    sites = tables["dim_ubicacion"].select(F.col("key_dim_ubicacion").alias("_site"), "id_cliente", "nombre_cliente", "id_sede", "sede_nombre",
                                           "ciudad", "departamento")
    couriers = (tables["dim_mensajero"].select(F.col("key_dim_mensajero").alias("_courier"), "id_mensajero", "tipo_vehiculo")
                .join(courier_display_names(mensajero), "id_mensajero", "left").withColumn("mensajero", F.coalesce("nombre", F.lit(NA_TEXT))).drop("nombre"))
    incidents = _incident_counts(tables, novedad)

    fact = tables["hecho_servicios"]
    out = fact.select("id_servicio", *(c for c in fact.columns if c.startswith("key_dim")), *MEASURES, "es_prueba").join(incidents, "id_servicio", "left")
    for small, key in ((days, "key_dim_fecha"), (hours, "key_dim_tiempo"), (states, "key_dim_estado")):  # of fixed size
        out = out.join(F.broadcast(small), key, "left")
    for large, key, own in ((sites, "key_dim_ubicacion", "_site"), (couriers, "key_dim_mensajero", "_courier")):
        out = left_join_spreading_nulls(out, F.col(key), large, own, hot=hot_keys(fact, key))
    return out.select("id_servicio", "fecha", "hora", "franja", "id_cliente", "nombre_cliente", "id_sede", "sede_nombre", "ciudad", "departamento",
                      "id_mensajero", "mensajero", "tipo_vehiculo", "estado", *MEASURES, F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                      "es_prueba")
