"""Dimension builders.

Each builder cleans text, fills missing ids, adds the unknown member and
numbers rows from 1 by ascending natural id (so the unknown member, id -1,
gets key 1). Calendar and hour keys are arithmetic (day offset + 1, hour + 1),
which is the same numbering for a gap-free range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions.text import NA_TEXT, clean_text_columns
from starmart.operators.enrich import courier_top_vehicle, courier_vehicle_usage, display_name
from starmart.operators.keys import number_rows, with_unknown_member
from starmart.schemas import WAREHOUSE_SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to the warehouse schema of ``table``."""
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _number_small(df: DataFrame, natural: str, key: str) -> DataFrame:
    """Keys for a fixed lookup of a handful of rows (bounded size, one task is fine)."""
    return df.withColumn(key, F.row_number().over(Window.orderBy(F.col(natural).asc())).cast("long"))


def build_dim_fecha(spark: SparkSession, load_date: dt.date, start: dt.date = cal.DEFAULT_START,
                    end: dt.date = cal.DEFAULT_END, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar dimension: one row per day of the inclusive range.

    ``holidays`` (columns ``d``, ``holiday``) replaces the built-in Colombian
    calendar, e.g. for another country.
    """
    days = cal.calendar_spine(spark, start, end)
    hol = cal.named_holidays(holidays) if holidays is not None else cal.holiday_calendar(spark, start.year, end.year)
    d = F.col("d")
    out = (days.join(F.broadcast(hol.select("d", "holiday")), "d", "left")
           .withColumns(cal.calendar_parts(d))
           .withColumns(cal.calendar_labels(d))
           .withColumns({
               "key_dim_fecha": (F.datediff(d, F.lit(start)) + 1).cast("long"),
               "date": d.cast("timestamp_ntz"),
               "is_Holiday": F.col("holiday").isNotNull(),
               "holiday": F.coalesce(F.col("holiday"), F.lit(NA_TEXT)),
               "weekend": cal.weekday_monday0(d) > 4,
               "saved": F.lit(load_date),
           }))
    # one row per calendar day: a single file is enough
    return conform(out, "dim_fecha").coalesce(1)


def build_dim_tiempo(spark: SparkSession, load_date: dt.date, six_hour_bands: bool = False) -> DataFrame:
    """Hour-of-day dimension: 24 rows with band label and day period."""
    hora = F.col("id").cast("int")
    band = cal.six_hour_band(hora) if six_hour_bands else cal.two_hour_band(hora)
    out = spark.range(24).select(
        (hora + 1).cast("long").alias("key_dim_tiempo"), hora.alias("hora"), band.alias("franja_horaria"),
        cal.day_period(hora).alias("periodo_dia"), F.lit(load_date).alias("saved"))
    return conform(out, "dim_tiempo").coalesce(1)


def build_dim_estado(estado: DataFrame, load_date: dt.date) -> DataFrame:
    """Status dimension from the status lookup."""
    rows = estado.select(F.col("id").alias("id_estado"), "nombre", "descripcion")
    rows = clean_text_columns(rows).withColumn("saved", F.lit(load_date)).withColumn("key_dim_estado", F.lit(None).cast("long"))
    rows = with_unknown_member(conform(rows, "dim_estado"), load_date)
    return conform(_number_small(rows.drop("key_dim_estado"), "id_estado", "key_dim_estado"), "dim_estado")


def build_dim_tipo_novedad(tipo_novedad: DataFrame, load_date: dt.date) -> DataFrame:
    """Incident-type dimension from its lookup."""
    rows = tipo_novedad.select(F.col("id").alias("id_tipo_novedad"), "nombre")
    rows = clean_text_columns(rows).withColumn("saved", F.lit(load_date)).withColumn("key_dim_tipo_novedad", F.lit(None).cast("long"))
    rows = with_unknown_member(conform(rows, "dim_tipo_novedad"), load_date)
    return conform(_number_small(rows.drop("key_dim_tipo_novedad"), "id_tipo_novedad", "key_dim_tipo_novedad"),
                   "dim_tipo_novedad")


def dim_ubicacion_rows(sede: DataFrame, cliente: DataFrame, ciudad: DataFrame, load_date: dt.date) -> DataFrame:
    """Location rows without surrogate keys: site, its client and its city, flattened and cleaned."""
    sites = sede.select(F.col("sede_id").alias("id_sede"), F.col("nombre").alias("sede_nombre"),
                        F.col("direccion").alias("sede_direccion"), F.col("telefono").alias("sede_telefono"),
                        "cliente_id", "ciudad_id")
    clients = cliente.select(F.col("cliente_id").alias("_cid"), F.col("nombre").alias("nombre_cliente"),
                             "nit_cliente", F.col("sector").alias("sector_cliente"), "tipo_cliente")
    # The city lookup is a fixed table of a few dozen rows.
    cities = F.broadcast(ciudad.select(F.col("ciudad_id").alias("_ctid"), F.col("nombre").alias("ciudad"),
                                       F.col("departamento_id").alias("_dep"), "departamento"))
    rows = (sites.join(clients, F.col("cliente_id") == F.col("_cid"), "left")
            .join(cities, F.col("ciudad_id") == F.col("_ctid"), "left")
            .withColumns({
                "id_cliente": F.coalesce(F.col("cliente_id"), F.lit(-1).cast("long")),
                "id_ciudad": F.coalesce(F.col("ciudad_id"), F.lit(-1).cast("long")),
                "id_departamento": F.coalesce(F.col("_dep"), F.lit(-1).cast("long")),
                "saved": F.lit(load_date),
                "key_dim_ubicacion": F.lit(None).cast("long"),
            }))
    rows = clean_text_columns(conform(rows, "dim_ubicacion"))
    return with_unknown_member(rows, load_date)


def build_dim_ubicacion(sede: DataFrame, cliente: DataFrame, ciudad: DataFrame, load_date: dt.date) -> DataFrame:
    """Location dimension: one row per client site with client and city hierarchy, plus the unknown member."""
    rows = dim_ubicacion_rows(sede, cliente, ciudad, load_date).drop("key_dim_ubicacion")
    return conform(number_rows(rows, "id_sede", "key_dim_ubicacion"), "dim_ubicacion")


def dim_mensajero_rows(mensajero: DataFrame, ciudad: DataFrame, servicio: DataFrame, tipo_vehiculo: DataFrame,
                       load_date: dt.date, name_from: str = "username") -> DataFrame:
    """Courier rows without surrogate keys.

    ``name_from='username'`` shows the login name as display name;
    ``name_from='full_name'`` uses first and last name, falling back to it.
    """
    top = courier_top_vehicle(courier_vehicle_usage(servicio, tipo_vehiculo)).select(
        F.col("id_mensajero").alias("_mid"), F.col("tipo_vehiculo"), F.lit(True).alias("_has_vehicle"))
    cities = F.broadcast(ciudad.select(F.col("ciudad_id").alias("_ctid"), F.col("nombre").alias("ciudad_operacion")))
    nombre = F.col("username") if name_from == "username" else display_name()
    rows = (mensajero.join(cities, F.col("ciudad_operacion_id") == F.col("_ctid"), "left")
            .join(top, F.col("id") == F.col("_mid"), "left")
            .select(F.col("id").alias("id_mensajero"), "username", nombre.alias("nombre"), "telefono",
                    F.coalesce(F.col("activo"), F.lit(False)).alias("activo"),
                    F.coalesce(F.col("ciudad_operacion_id"), F.lit(-1).cast("long")).alias("id_ciudad_operacion"),
                    "ciudad_operacion",
                    F.when(F.col("_has_vehicle").isNull(), F.lit(NA_TEXT)).otherwise(F.col("tipo_vehiculo"))
                    .alias("tipo_vehiculo"),
                    F.lit(load_date).alias("saved"), F.lit(None).cast("long").alias("key_dim_mensajero")))
    rows = clean_text_columns(conform(rows, "dim_mensajero"))
    return with_unknown_member(rows, load_date)


def build_dim_mensajero(mensajero: DataFrame, ciudad: DataFrame, servicio: DataFrame, tipo_vehiculo: DataFrame,
                        load_date: dt.date, name_from: str = "username") -> DataFrame:
    """Courier dimension with operating city and most-used vehicle type, plus the unknown member."""
    rows = dim_mensajero_rows(mensajero, ciudad, servicio, tipo_vehiculo, load_date, name_from).drop("key_dim_mensajero")
    return conform(number_rows(rows, "id_mensajero", "key_dim_mensajero"), "dim_mensajero")
