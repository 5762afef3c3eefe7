"""Incident time reduction and the per-service-day burst cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.clock import utc_date, utc_hour

# Incidents kept per service per UTC day (the lowest ids); repeated reports beyond it are bursts.
MAX_INCIDENTS_PER_SERVICE_DAY = 7


def incident_utc_date_hour(novedad: DataFrame) -> DataFrame:
    """UTC date and hour of every incident; NULL time gives NULLs."""
    return novedad.select(F.col("id").alias("id_novedad"),
                          utc_date("fecha_novedad").alias("fecha_utc"),
                          utc_hour("fecha_novedad").alias("hora_utc"))


def rank_within_service_day(novedad: DataFrame, limit: int = MAX_INCIDENTS_PER_SERVICE_DAY) -> DataFrame:
    """Incidents with a service and a time, ranked by id within (service, UTC day); rank <= limit kept.

    Rows without a service or a time cannot be grouped and are dropped first.
    The rank filter directly over ``row_number`` lets Spark keep only the top
    rows of each group inside every map task before the shuffle, so a service
    with a huge burst never sends more than ``limit`` rows per task.
    """
    rows = (novedad.where(F.col("servicio_id").isNotNull() & F.col("fecha_novedad").isNotNull())
            .withColumn("fecha_utc", utc_date("fecha_novedad"))
            .withColumn("hora_utc", utc_hour("fecha_novedad")))
    w = Window.partitionBy("servicio_id", "fecha_utc").orderBy(F.col("id").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def incident_burst_cap(novedad: DataFrame, limit: int = MAX_INCIDENTS_PER_SERVICE_DAY) -> DataFrame:
    return rank_within_service_day(novedad, limit).select(
        F.col("id").alias("id_novedad"), F.col("servicio_id").alias("id_servicio"), "fecha_utc",
        F.col("rank").cast("int").alias("rank"))
