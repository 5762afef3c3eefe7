"""What every client gets to see of its services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import UNKNOWN_ID, hot_keys, left_join_spreading_nulls
from starmart.operators.lifecycle import CANCELLED, CLOSED, DELIVERED
from starmart.plans.delays import limited_phases
from starmart.plans.reports import duration_sums, mean_from_sums
from starmart.sources.tables import SourceTables

TOTAL = "tiempo_total_minutos"


def client_monthly_report(t: dict[str, DataFrame], src: SourceTables) -> DataFrame:
    """Volume, outcome, packages, delivery time, kept service levels and incidents of each client and request month.

    Service levels and incidents are summed up for each service first, so every service fact is
    joined to one row of each and a busy client's services are added up before the shuffle.
    """
    fact = t["hecho_servicios"]
    months = F.broadcast(t["dim_fecha"].select("key_dim_fecha", "year", "month"))
    states = F.broadcast(t["dim_estado"].select("key_dim_estado", "id_estado"))
    sites = t["dim_ubicacion"].where(F.col("id_cliente") != UNKNOWN_ID).select(F.col("key_dim_ubicacion").alias("_site"), "id_cliente", "nombre_cliente")
    services = left_join_spreading_nulls(fact.join(months, "key_dim_fecha").join(states, "key_dim_estado", "left"), F.col("key_dim_ubicacion"),
                                         sites, "_site", hot=hot_keys(fact, "key_dim_ubicacion")).where("id_cliente is not null")

    levels = limited_phases(src).groupBy("id_servicio").agg(F.count("*").alias("sla_phases"), F.count_if(F.col("minutes") <= F.col("max_minutes")).alias("sla_met"))
    types = F.broadcast(t["dim_tipo_novedad"].select("key_dim_tipo_novedad", "id_tipo_novedad", "nombre"))
    reported = (t["hecho_novedades"].select(F.col("id_novedad").alias("id"), "key_dim_tipo_novedad").join(src.novedad.select("id", "servicio_id"), "id")
                .groupBy(F.col("servicio_id").alias("id_servicio"), "key_dim_tipo_novedad").agg(F.count("*").alias("n")))

    month = ["id_cliente", "year", "month"]
    finished = F.col("id_estado").isin(DELIVERED, CLOSED)
    totals = services.join(levels, "id_servicio", "left").groupBy(*month).agg(
        F.max("nombre_cliente").alias("nombre_cliente"), F.count("*").alias("services"), F.count_if(finished).alias("finished"),
        F.count_if(F.col("id_estado") == CANCELLED).alias("cancelled"), F.sum("cantidad_paquetes").alias("packages"), *duration_sums([TOTAL]),
        F.coalesce(F.sum("sla_phases"), F.lit(0)).alias("sla_phases"), F.coalesce(F.sum("sla_met"), F.lit(0)).alias("sla_met"))
    by_type = (services.select("id_servicio", *month).join(reported, "id_servicio").groupBy(*month, "key_dim_tipo_novedad").agg(F.sum("n").alias("n"))
               .join(types, "key_dim_tipo_novedad"))
    incidents = by_type.groupBy(*month).agg(F.sum("n").alias("incidents"), F.min_by("nombre", F.struct(-F.col("n"), "id_tipo_novedad")).alias("main_incident"))
    return totals.join(incidents, month, "left").select(
        "id_cliente", "nombre_cliente", "year", "month", "services", "finished", "cancelled", "packages", mean_from_sums(TOTAL).alias("avg_minutes"),
        "sla_phases", "sla_met", F.try_divide(F.col("sla_met"), F.col("sla_phases")).alias("sla_share"),
        F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"), "main_incident")
