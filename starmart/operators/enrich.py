"""Per-parent summaries joined onto dimensions and facts.

Each summary is aggregated to its parent's grain before any join, which both
prevents fan-out and lets partial aggregation absorb hot keys (one courier,
client or requester far busier than the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import clean_text, strip_ws


def courier_vehicle_usage(servicio: DataFrame, tipo_vehiculo: DataFrame) -> DataFrame:
    """Services per (courier, raw vehicle-type name); NULL names are a group of their own.

    Only services with a courier and a known vehicle type count. The vehicle
    lookup is a fixed small table and is broadcast.
    """
    vehicles = F.broadcast(tipo_vehiculo.select(F.col("id").alias("_vid"), F.col("nombre").alias("tipo_vehiculo")))
    rows = servicio.where(F.col("mensajero_id").isNotNull()).select("mensajero_id", "tipo_vehiculo_id")
    return (rows.join(vehicles, F.col("tipo_vehiculo_id") == F.col("_vid"), "inner")
            .groupBy(F.col("mensajero_id").alias("id_mensajero"), "tipo_vehiculo")
            .agg(F.count(F.lit(1)).alias("n")))


def courier_top_vehicle(usage: DataFrame) -> DataFrame:
    """Each courier's most used vehicle name: highest n, ties to the first name (NULL last).

    ``usage`` is already at (courier, name) grain, so the per-courier window is
    small; Spark applies the rank limit before and after the shuffle.
    """
    w = Window.partitionBy("id_mensajero").orderBy(F.col("n").desc(), F.col("tipo_vehiculo").asc_nulls_last())
    return (usage.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("id_mensajero", "tipo_vehiculo", "n"))


def package_counts(documento: DataFrame) -> DataFrame:
    """Attached documents per service id (repeated rows each count)."""
    return (documento.where(F.col("servicio_id").isNotNull())
            .groupBy(F.col("servicio_id").alias("id_servicio"))
            .agg(F.count(F.lit(1)).alias("cantidad_paquetes")))


def service_site_resolution(servicio: DataFrame, usuario: DataFrame, sede: DataFrame) -> DataFrame:
    """Site and client of each service through its requesting user, against the service's own client."""
    users = usuario.select(F.col("id").alias("_uid"), F.col("sede_id").alias("id_sede"))
    sites = sede.select(F.col("sede_id").alias("_sid"), F.col("cliente_id").alias("id_cliente_sede"))
    s = servicio.select(F.col("id").alias("id_servicio"), "usuario_id", F.col("cliente_id").alias("id_cliente_servicio"))
    out = (s.join(users, F.col("usuario_id") == F.col("_uid"), "left")
           .join(sites, F.col("id_sede") == F.col("_sid"), "left"))
    differs = F.coalesce(F.col("id_cliente_sede") != F.col("id_cliente_servicio"), F.lit(False))
    return out.select("id_servicio", "id_sede", "id_cliente_sede", "id_cliente_servicio",
                      differs.alias("client_differs"))


def display_name(first_name: str = "first_name", last_name: str = "last_name", username: str = "username"):
    """First and last name joined by a space and stripped; empty falls back to the login name, then cleaned."""
    full = strip_ws(F.concat(F.coalesce(F.col(first_name), F.lit("")), F.lit(" "),
                             F.coalesce(F.col(last_name), F.lit(""))))
    return clean_text(F.when(full == "", F.col(username)).otherwise(full))


def courier_display_names(mensajero: DataFrame) -> DataFrame:
    return mensajero.select(F.col("id").alias("id_mensajero"), display_name().alias("nombre"))
