"""Business reports over the star schema.

Plan pattern: each report first aggregates the fact on its foreign keys
(partial aggregation before the shuffle absorbs hot members such as the
unknown site or the busiest courier), then joins the much smaller result to
the dimensions it needs, then groups by the reported attributes. Calendar and
hour dimensions are bounded and broadcast; growing dimensions are left to
adaptive execution.

Means of durations are taken through an exact integer sum of whole
microseconds, so they do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.clock import MICROS_PER_MINUTE
from starmart.operators.keys import UNKNOWN_ID
from starmart.operators.quantiles import exact_percentiles

Tables = dict[str, DataFrame]

PHASE_COLUMNS = {
    "asignacion": "tiempo_fase_asignacion",
    "recogida": "tiempo_fase_recogida",
    "entrega": "tiempo_fase_entrega",
    "cierre": "tiempo_fase_cierre",
}
MEASURE_COLUMNS = {**PHASE_COLUMNS, "total": "tiempo_total_minutos"}


# -- helpers -------------------------------------------------------------------

def micros(c: str) -> Column:
    """A minutes value as whole microseconds (exact for values stored as micros / 6e7)."""
    return F.round(F.col(c) * F.lit(float(MICROS_PER_MINUTE))).cast("long")


def duration_sums(cols: list[str]) -> list[Column]:
    """Partial sums for exact means: sum of microseconds and count of non-NULL values."""
    out = []
    for c in cols:
        out += [F.sum(micros(c)).alias(f"_s_{c}"), F.count(F.col(c)).alias(f"_n_{c}")]
    return out


def merge_duration_sums(cols: list[str]) -> list[Column]:
    out = []
    for c in cols:
        out += [F.sum(f"_s_{c}").alias(f"_s_{c}"), F.sum(f"_n_{c}").alias(f"_n_{c}")]
    return out


def mean_from_sums(c: str) -> Column:
    """Mean in minutes from partial sums; NULL when there is no value."""
    return F.try_divide(F.try_divide(F.col(f"_s_{c}").cast("double"), F.col(f"_n_{c}").cast("double")),
                        F.lit(float(MICROS_PER_MINUTE)))


def _dim(tables: Tables, name: str, cols: list[str], bounded: bool = False) -> DataFrame:
    d = tables[name].select(*cols)
    return F.broadcast(d) if bounded else d


def _services(tables: Tables, by: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Service fact pre-aggregated on foreign keys: services, packages and duration sums."""
    aggs = [F.sum("cantidad_servicios").cast("long").alias("services"),
            F.sum("cantidad_paquetes").cast("long").alias("packages")]
    return tables["hecho_servicios"].groupBy(*by).agg(*aggs, *(extra or []))


def _month_of(tables: Tables) -> DataFrame:
    return _dim(tables, "dim_fecha", ["key_dim_fecha", "year", "month", "month_str", "weekday", "day_str",
                                      "quarter", "is_Holiday", "weekend", "date"], bounded=True)


def _by_calendar(tables: Tables, cols: list[str]) -> DataFrame:
    agg = _services(tables, ["key_dim_fecha"])
    return (agg.join(_month_of(tables), "key_dim_fecha").groupBy(*cols)
            .agg(F.sum("services").cast("long").alias("services")))


def _share(df: DataFrame, part: str, name: str = "share") -> DataFrame:
    """Each row's share of the column total (the input is a small, already aggregated result)."""
    total = F.sum(part).over(Window.partitionBy())
    return df.withColumn(name, F.col(part).cast("double") / total.cast("double"))


# -- demand reports --------------------------------------------------------------

def services_by_month(t: Tables) -> DataFrame:
    """Services per month of the year, years pooled."""
    return _by_calendar(t, ["month", "month_str"]).select("month", "month_str", "services")


def services_by_weekday(t: Tables) -> DataFrame:
    """Services per day of the week (0 = Monday)."""
    return _by_calendar(t, ["weekday", "day_str"]).select("weekday", "day_str", "services")


def seasonal_demand(t: Tables) -> DataFrame:
    """Services by year, quarter and holiday flag of the request date."""
    return (_by_calendar(t, ["year", "quarter", "is_Holiday"])
            .select("year", "quarter", F.col("is_Holiday").alias("is_holiday"), "services"))


def _by_hour(t: Tables) -> DataFrame:
    agg = _services(t, ["key_dim_tiempo"])
    return agg.join(_dim(t, "dim_tiempo", ["key_dim_tiempo", "hora", "franja_horaria"], bounded=True), "key_dim_tiempo")


def peak_hours(t: Tables) -> DataFrame:
    """Services per request hour with its two-hour band label."""
    return (_by_hour(t).groupBy("hora", "franja_horaria").agg(F.sum("services").cast("long").alias("services"))
            .select("hora", "franja_horaria", "services"))


def peak_time_bands(t: Tables) -> DataFrame:
    """Services per two-hour band; bands with equal names but different hours stay apart."""
    return (_by_hour(t).groupBy("franja_horaria", (F.floor(F.col("hora") / 2) * 2).cast("int").alias("hour_from"))
            .agg(F.sum("services").cast("long").alias("services")))


def demand_by_weekday_hour(t: Tables) -> DataFrame:
    """Services by weekday and request hour (heat map)."""
    agg = _services(t, ["key_dim_fecha", "key_dim_tiempo"])
    return (agg.join(_month_of(t), "key_dim_fecha")
            .join(_dim(t, "dim_tiempo", ["key_dim_tiempo", "hora"], bounded=True), "key_dim_tiempo")
            .groupBy("weekday", "hora").agg(F.sum("services").cast("long").alias("services")))


def services_by_client_month(t: Tables) -> DataFrame:
    """Services per client of the requester's site and calendar month."""
    agg = _services(t, ["key_dim_ubicacion", "key_dim_fecha"])
    return (agg.join(_dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_cliente", "nombre_cliente"]), "key_dim_ubicacion")
            .join(_month_of(t), "key_dim_fecha")
            .groupBy("id_cliente", "nombre_cliente", "year", "month")
            .agg(F.sum("services").cast("long").alias("services")))


def demand_by_city(t: Tables) -> DataFrame:
    """Services by department and city of the requesting site, with each city's share."""
    agg = _services(t, ["key_dim_ubicacion"])
    out = (agg.join(_dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_departamento", "departamento", "id_ciudad",
                                               "ciudad"]), "key_dim_ubicacion")
           .groupBy("id_departamento", "departamento", "id_ciudad", "ciudad")
           .agg(F.sum("services").cast("long").alias("services")))
    return _share(out, "services")


def month_over_month_growth(t: Tables) -> DataFrame:
    """Services per calendar month (every month of the calendar) and the change from the month before."""
    months = t["dim_fecha"].select("year", "month").distinct()
    per = _by_calendar(t, ["year", "month"])
    out = months.join(per, ["year", "month"], "left").withColumn("services", F.coalesce("services", F.lit(0)).cast("long"))
    # one row per calendar month: bounded by the calendar length
    w = Window.orderBy("year", "month")
    out = out.withColumn("prev_services", F.lag("services").over(w))
    growth = F.when(F.col("prev_services").isNotNull() & (F.col("prev_services") != 0),
                    (F.col("services") - F.col("prev_services")).cast("double") / F.col("prev_services").cast("double"))
    return out.withColumn("growth", growth).select("year", "month", "services", "prev_services", "growth")


def holiday_vs_workday_demand(t: Tables) -> DataFrame:
    """Average daily services on holidays, weekends and working days."""
    day_type = (F.when(F.col("is_Holiday"), F.lit("holiday")).when(F.col("weekend"), F.lit("weekend"))
                .otherwise(F.lit("workday")))
    days = t["dim_fecha"].select("key_dim_fecha", day_type.alias("day_type"))
    per_day = _services(t, ["key_dim_fecha"])
    out = (days.join(per_day, "key_dim_fecha", "left").groupBy("day_type")
           .agg(F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("services"), F.lit(0)).cast("long").alias("services")))
    return out.withColumn("per_day", F.col("services").cast("double") / F.col("days").cast("double"))


def test_row_share(t: Tables) -> DataFrame:
    """Share of test rows in each fact per month of its calendar date."""
    parts = []
    for fact in ("hecho_servicios", "hecho_novedades"):
        agg = (t[fact].groupBy("key_dim_fecha")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("es_prueba")).alias("test_rows")))
        parts.append(agg.join(_month_of(t), "key_dim_fecha").groupBy("year", "month")
                     .agg(F.sum("rows").cast("long").alias("rows"), F.sum("test_rows").cast("long").alias("test_rows"))
                     .select(F.lit(fact).alias("table_name"), "year", "month", "rows", "test_rows"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("share", F.col("test_rows").cast("double") / F.col("rows").cast("double"))


def services_by_status(t: Tables) -> DataFrame:
    """Services by current status, with each status's share."""
    agg = _services(t, ["key_dim_estado"])
    out = (agg.join(_dim(t, "dim_estado", ["key_dim_estado", "id_estado", "nombre"], bounded=True), "key_dim_estado")
           .groupBy("id_estado", "nombre").agg(F.sum("services").cast("long").alias("services")))
    return _share(out, "services")


# -- time reports -----------------------------------------------------------------

def avg_delivery_time(t: Tables) -> DataFrame:
    """Mean total service time over services with a measured total."""
    c = "tiempo_total_minutos"
    agg = t["hecho_servicios"].agg(*duration_sums([c]), F.count(F.lit(1)).alias("services"))
    return agg.select(mean_from_sums(c).alias("avg_minutes"), F.col(f"_n_{c}").cast("long").alias("measured_services"),
                      F.col("services").cast("long"))


def phase_bottleneck(t: Tables) -> DataFrame:
    """Mean wait per phase and the slowest phase (rank 1); a phase without values ranks last."""
    cols = list(PHASE_COLUMNS.values())
    agg = t["hecho_servicios"].agg(*duration_sums(cols))
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("phase"), mean_from_sums(c).alias("avg_minutes"),
                 F.col(f"_n_{c}").cast("long").alias("measured")) for p, c in PHASE_COLUMNS.items()])).alias("e")
    ).select("e.*")
    w = Window.orderBy(F.col("avg_minutes").desc_nulls_last())  # four rows
    return rows.withColumn("rank", F.rank().over(w).cast("int"))


def phase_trend_by_month(t: Tables) -> DataFrame:
    """Monthly means of the phase and total durations."""
    cols = list(MEASURE_COLUMNS.values())
    agg = _services(t, ["key_dim_fecha"], duration_sums(cols))
    out = (agg.join(_month_of(t), "key_dim_fecha").groupBy("year", "month")
           .agg(F.sum("services").cast("long").alias("services"), *merge_duration_sums(cols)))
    return out.select("year", "month", "services",
                      *[mean_from_sums(c).alias(f"avg_{m}") for m, c in MEASURE_COLUMNS.items()])


def vehicle_type_phase_times(t: Tables) -> DataFrame:
    """Mean pickup, delivery and total times by the courier's main vehicle type."""
    cols = ["tiempo_fase_recogida", "tiempo_fase_entrega", "tiempo_total_minutos"]
    agg = _services(t, ["key_dim_mensajero"], duration_sums(cols))
    out = (agg.join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "tipo_vehiculo"]), "key_dim_mensajero")
           .groupBy("tipo_vehiculo").agg(F.sum("services").cast("long").alias("services"), *merge_duration_sums(cols)))
    return out.select("tipo_vehiculo", "services", mean_from_sums(cols[0]).alias("avg_recogida"),
                      mean_from_sums(cols[1]).alias("avg_entrega"), mean_from_sums(cols[2]).alias("avg_total"))


def duration_percentiles(t: Tables) -> DataFrame:
    """Exact median, 90th and 99th percentile of each duration (linear interpolation)."""
    hs = t["hecho_servicios"]
    long = hs.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("x"))
                                         for m, c in MEASURE_COLUMNS.items()])).alias("e")).select("e.*")
    pct = exact_percentiles(long, "measure", "x", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    measures = hs.sparkSession.createDataFrame([(m,) for m in MEASURE_COLUMNS], "measure string")
    return (measures.join(pct, "measure", "left")
            .select("measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "p50", "p90", "p99"))


def approx_duration_percentiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each duration (bounded-memory sketches)."""
    hs = t["hecho_servicios"]
    aggs = []
    for m, c in MEASURE_COLUMNS.items():
        aggs += [F.count(c).alias(f"n_{m}"), F.percentile_approx(c, [0.5, 0.9], accuracy).alias(f"q_{m}")]
    row = hs.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").cast("long").alias("n"),
                 F.col(f"q_{m}")[0].alias("p50"), F.col(f"q_{m}")[1].alias("p90")) for m in MEASURE_COLUMNS
    ])).alias("e")).select("e.*")


# -- courier and client reports ---------------------------------------------------------

def top_couriers(t: Tables, k: int = 10, finished: tuple[int, ...] = (5, 6)) -> DataFrame:
    """The k couriers with most finished services, with their mean total time."""
    c = "tiempo_total_minutos"
    states = _dim(t, "dim_estado", ["key_dim_estado", "id_estado"], bounded=True).where(F.col("id_estado").isin(list(finished)))
    fin = t["hecho_servicios"].join(states.select("key_dim_estado"), "key_dim_estado", "left_semi")
    agg = fin.groupBy("key_dim_mensajero").agg(F.count(F.lit(1)).alias("services"), *duration_sums([c]))
    out = (agg.join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "id_mensajero", "username"]), "key_dim_mensajero")
           .where(F.col("id_mensajero") != UNKNOWN_ID)
           .groupBy("id_mensajero", "username").agg(F.sum("services").cast("long").alias("services"),
                                                     *merge_duration_sums([c])))
    top = out.orderBy(F.col("services").desc(), F.col("id_mensajero").asc()).limit(k)
    w = Window.orderBy(F.col("services").desc(), F.col("id_mensajero").asc())  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id_mensajero", "username", "services",
                      mean_from_sums(c).alias("avg_minutes"))


def top_sites_per_client(t: Tables, n: int = 3) -> DataFrame:
    """The n busiest sites of each client (ties share a rank, so more than n rows can appear)."""
    agg = _services(t, ["key_dim_ubicacion"])
    sites = (agg.join(_dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_cliente", "nombre_cliente", "id_sede",
                                                "sede_nombre"]), "key_dim_ubicacion")
             .where(F.col("services") > 0))
    w = Window.partitionBy("id_cliente").orderBy(F.col("services").desc())
    return (sites.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)
            .select("id_cliente", "nombre_cliente", "id_sede", "sede_nombre", "services", "rank"))


def package_load(t: Tables) -> DataFrame:
    """Services and packages per courier (unknown member included)."""
    agg = _services(t, ["key_dim_mensajero"])
    return (agg.join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "id_mensajero", "username"]), "key_dim_mensajero")
            .groupBy("id_mensajero", "username")
            .agg(F.sum("services").cast("long").alias("services"), F.sum("packages").cast("long").alias("packages")))


def courier_scorecard(t: Tables, finished: tuple[int, ...] = (5, 6)) -> DataFrame:
    """Per courier: services, finished services, packages, mean times and incidents reported."""
    cols = ["tiempo_total_minutos", "tiempo_fase_entrega"]
    states = _dim(t, "dim_estado", ["key_dim_estado", "id_estado"], bounded=True)
    hs = t["hecho_servicios"].join(states, "key_dim_estado", "left")
    svc = hs.groupBy("key_dim_mensajero").agg(
        F.sum("cantidad_servicios").cast("long").alias("services"),
        F.sum(F.when(F.col("id_estado").isin(list(finished)), F.col("cantidad_servicios")).otherwise(0)).cast("long").alias("finished"),
        F.sum("cantidad_paquetes").cast("long").alias("packages"), *duration_sums(cols))
    inc = t["hecho_novedades"].groupBy("key_dim_mensajero").agg(F.sum("cantidad_novedades").cast("long").alias("incidents"))
    both = svc.join(inc, "key_dim_mensajero", "full")
    out = both.join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "id_mensajero", "username"]), "key_dim_mensajero")
    z = F.lit(0).cast("long")
    return out.select("id_mensajero", "username", F.coalesce("services", z).alias("services"),
                      F.coalesce("finished", z).alias("finished"), F.coalesce("packages", z).alias("packages"),
                      mean_from_sums(cols[0]).alias("avg_total_minutes"),
                      mean_from_sums(cols[1]).alias("avg_entrega_minutes"),
                      F.coalesce("incidents", z).alias("incidents"))


def courier_rolling_7day(t: Tables) -> DataFrame:
    """Each known courier's services per request date and over the trailing seven calendar days."""
    agg = _services(t, ["key_dim_mensajero", "key_dim_fecha"])
    daily = (agg.join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "id_mensajero"]), "key_dim_mensajero")
             .where(F.col("id_mensajero") != UNKNOWN_ID)
             .join(_month_of(t), "key_dim_fecha")
             .groupBy("id_mensajero", F.to_date("date").alias("fecha"))
             .agg(F.sum("services").cast("long").alias("services")))
    # per courier at most one row per calendar day, so each window partition is bounded by the calendar
    w = Window.partitionBy("id_mensajero").orderBy(F.unix_date("fecha")).rangeBetween(-6, 0)
    return daily.withColumn("services_7d", F.sum("services").over(w).cast("long"))


def client_courier_share(t: Tables) -> DataFrame:
    """Each client's top courier (ties to the lowest id) and its share of the client's services."""
    agg = _services(t, ["key_dim_ubicacion", "key_dim_mensajero"])
    pairs = (agg.join(_dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_cliente"]), "key_dim_ubicacion")
             .join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "id_mensajero"]), "key_dim_mensajero")
             .groupBy("id_cliente", "id_mensajero").agg(F.sum("services").cast("long").alias("services")))
    per_client = pairs.groupBy("id_cliente").agg(
        F.sum("services").cast("long").alias("client_services"),
        F.min(F.struct((-F.col("services")).alias("neg"), F.col("id_mensajero"))).alias("top"))
    return per_client.select("id_cliente", F.col("top.id_mensajero").alias("id_mensajero"),
                             (-F.col("top.neg")).cast("long").alias("services"), "client_services",
                             ((-F.col("top.neg")).cast("double") / F.col("client_services").cast("double")).alias("share"))


def approx_distinct_couriers_per_client(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct couriers per client and month (HyperLogLog++, mergeable partial sketches)."""
    # distinct (site, day, courier) keys first: far fewer rows than services, and hot keys collapse map-side
    hs = t["hecho_servicios"].select("key_dim_ubicacion", "key_dim_fecha", "key_dim_mensajero").distinct()
    out = (hs.join(_dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_cliente"]), "key_dim_ubicacion")
           .join(_month_of(t), "key_dim_fecha")
           .groupBy("id_cliente", "year", "month")
           .agg(F.approx_count_distinct("key_dim_mensajero", rsd).cast("double").alias("couriers_est")))
    return out


# -- incident reports --------------------------------------------------------------

def top_incident_types(t: Tables) -> DataFrame:
    """Incident types by frequency (equal counts share a rank)."""
    agg = t["hecho_novedades"].groupBy("key_dim_tipo_novedad").agg(F.sum("cantidad_novedades").alias("incidents"))
    out = (agg.join(_dim(t, "dim_tipo_novedad", ["key_dim_tipo_novedad", "id_tipo_novedad", "nombre"], bounded=True),
                    "key_dim_tipo_novedad")
           .groupBy("id_tipo_novedad", "nombre").agg(F.sum("incidents").cast("long").alias("incidents")))
    w = Window.orderBy(F.col("incidents").desc())  # one row per incident type
    return out.withColumn("rank", F.rank().over(w).cast("int"))


def incidents_by_client_courier(t: Tables) -> DataFrame:
    """Incidents by type, client of the requester's site and reporting courier."""
    agg = (t["hecho_novedades"].groupBy("key_dim_tipo_novedad", "key_dim_ubicacion", "key_dim_mensajero")
           .agg(F.sum("cantidad_novedades").alias("incidents")))
    out = (agg.join(_dim(t, "dim_tipo_novedad", ["key_dim_tipo_novedad", "id_tipo_novedad",
                                                  F.col("nombre").alias("tipo_novedad")], bounded=True),
                    "key_dim_tipo_novedad")
           .join(_dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_cliente", "nombre_cliente"]), "key_dim_ubicacion")
           .join(_dim(t, "dim_mensajero", ["key_dim_mensajero", "id_mensajero", "username"]), "key_dim_mensajero"))
    return (out.groupBy("id_tipo_novedad", "tipo_novedad", "id_cliente", "nombre_cliente", "id_mensajero", "username")
            .agg(F.sum("incidents").cast("long").alias("incidents")))


def incidents_by_time_band(t: Tables) -> DataFrame:
    """Incidents by two-hour band of the UTC hour and incident type."""
    agg = (t["hecho_novedades"].groupBy("key_dim_tiempo", "key_dim_tipo_novedad")
           .agg(F.sum("cantidad_novedades").alias("incidents")))
    out = (agg.join(_dim(t, "dim_tiempo", ["key_dim_tiempo", "franja_horaria"], bounded=True), "key_dim_tiempo")
           .join(_dim(t, "dim_tipo_novedad", ["key_dim_tipo_novedad", "id_tipo_novedad",
                                              F.col("nombre").alias("tipo_novedad")], bounded=True),
                 "key_dim_tipo_novedad"))
    return (out.groupBy("franja_horaria", "id_tipo_novedad", "tipo_novedad")
            .agg(F.sum("incidents").cast("long").alias("incidents")))


def incident_rate_by_client_month(t: Tables) -> DataFrame:
    """Incidents per hundred services for each client and month."""
    loc = _dim(t, "dim_ubicacion", ["key_dim_ubicacion", "id_cliente"])
    svc = (_services(t, ["key_dim_ubicacion", "key_dim_fecha"]).join(loc, "key_dim_ubicacion")
           .join(_month_of(t), "key_dim_fecha").groupBy("id_cliente", "year", "month")
           .agg(F.sum("services").cast("long").alias("services")))
    inc = (t["hecho_novedades"].groupBy("key_dim_ubicacion", "key_dim_fecha")
           .agg(F.sum("cantidad_novedades").alias("incidents")).join(loc, "key_dim_ubicacion")
           .join(_month_of(t), "key_dim_fecha").groupBy("id_cliente", "year", "month")
           .agg(F.sum("incidents").cast("long").alias("incidents")))
    out = svc.where(F.col("services") > 0).join(inc, ["id_cliente", "year", "month"], "left")
    out = out.withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("long"))
    return out.withColumn("per_100", F.lit(100.0) * F.col("incidents").cast("double") / F.col("services").cast("double"))
