"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

These are the entry points a scheduler or the command line calls. Jobs that
write (staging tables, warehouse refreshes, rejects) write below the
session's checkpoint folder (``spark.checkpoint.dir``) in a fresh folder per
run and return what they read back. Report jobs read the warehouse built
from the sources with :data:`DEFAULT_LOAD_DATE` (built once per session).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import clean_text_columns
from starmart.operators import enrich, incidents, lifecycle
from starmart.plans import audit, clients, dashboard, delays, forecast, operations, refresh, reports
from starmart.plans.warehouse import DEFAULT_LOAD_DATE, warehouse_from_sources
from starmart.schemas import SOURCE_SCHEMAS
from starmart.session import new_work_path
from starmart.sources.store import WarehouseStore
from starmart.sources.tables import SourceTables, folder_signature
from starmart.streaming import jobs as streaming


#: Load dates of a scheduled refresh that is given none.
SCHEDULED_DATES = (dt.date(2025, 12, 31), dt.date(2026, 2, 1), dt.date(2026, 2, 2))


def _src(spark: SparkSession, source_dir: str, *names: str) -> SourceTables:
    return SourceTables.from_path(spark, source_dir, names=list(names))


def _wh(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return warehouse_from_sources(spark, source_dir, DEFAULT_LOAD_DATE)


def _write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_work_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- ingestion and validation --------------------------------------------------------

def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the twelve sources unchanged as typed staging tables; rows read and written per table.

    Every schema is checked before anything is written.
    """
    src = _src(spark, source_dir)  # raises SchemaMismatch before any write
    base = new_work_path(spark, "staging")
    rows = []
    for name in SOURCE_SCHEMAS:
        path = f"{base}/{name}"
        src[name].write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and duplicate keys and orphan references of the sources (report is written)."""
    return _write_and_read(spark, audit.validate_sources(_src(spark, source_dir)), "validation")


# -- lifecycle and enrichment steps ----------------------------------------------------

def service_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service: current status and phase and total durations in minutes, capped."""
    s = _src(spark, source_dir)
    return lifecycle.service_lifecycle(s.servicio, s.estado, s.estado_servicio).select(
        "id_servicio", "id_estado_actual", "tiempo_fase_asignacion", "tiempo_fase_recogida", "tiempo_fase_entrega",
        "tiempo_fase_cierre", "tiempo_total_minutos")


def service_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """First time each service reached started, assigned, picked up, delivered and closed."""
    return operations.service_milestones(_src(spark, source_dir))


def service_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status of every service with history, and the time of that row."""
    return operations.service_current_status(_src(spark, source_dir))


def courier_vehicle_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services per courier and vehicle-type name."""
    s = _src(spark, source_dir)
    return enrich.courier_vehicle_usage(s.servicio, s.tipo_vehiculo)


def courier_top_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each courier's most used vehicle-type name (ties to the first name, NULL last)."""
    s = _src(spark, source_dir)
    return enrich.courier_top_vehicle(enrich.courier_vehicle_usage(s.servicio, s.tipo_vehiculo))


def package_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attached documents per service id."""
    return enrich.package_counts(_src(spark, source_dir).documento)


def incident_burst_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents kept by the seven-per-service-per-UTC-day cap, with their rank."""
    return incidents.incident_burst_cap(_src(spark, source_dir).novedad)


def incident_utc_date_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC date and hour of every incident."""
    return incidents.incident_utc_date_hour(_src(spark, source_dir).novedad)


def service_site_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site and client of each service through its requester, against the service's own client."""
    s = _src(spark, source_dir)
    return enrich.service_site_resolution(s.servicio, s.usuario, s.sede)


def courier_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier display names from first and last name, falling back to the login name."""
    return enrich.courier_display_names(_src(spark, source_dir).mensajero)


def clean_site_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The site table with its name, address and phone cleaned by the text rule."""
    return clean_text_columns(_src(spark, source_dir).sede, ["nombre", "direccion", "telefono"])


def status_log_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected and the accepted status-history rows; return the rejected ones."""
    s = _src(spark, source_dir)
    _write_and_read(spark, audit.status_log_accepted(s.estado_servicio, s.estado), "status-accepted")
    return _write_and_read(spark, audit.status_log_quarantine(s.estado_servicio, s.estado), "status-quarantine")


def rejected_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services the service fact drops, with the reason (written as a rejects table)."""
    return _write_and_read(spark, audit.rejected_services(_src(spark, source_dir).servicio), "rejected-services")


def duplicate_status_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status-history rows recorded more than once, with their copy counts."""
    return audit.duplicate_status_rows(_src(spark, source_dir).estado_servicio)


def busiest_service_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 services with the most status-history rows (load tests, runaway clients)."""
    return audit.busiest_service_logs(_src(spark, source_dir).estado_servicio)


def status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services that ever reached each status, and services currently in it."""
    return operations.status_funnel(_src(spark, source_dir))


def open_services_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services not yet delivered, closed or cancelled at 2026-01-31, with their age in days."""
    return operations.open_services_aging(_src(spark, source_dir))


def reassigned_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services assigned to a courier more than once, with the first and last assignment times."""
    return operations.reassigned_services(_src(spark, source_dir))


def cleansing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dropped and values nulled by the fact cleansing rules, per rule."""
    return audit.cleansing_report(_src(spark, source_dir))


def service_phase_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases of services that took longer than the limit agreed with the client."""
    return delays.service_phase_sla_breaches(_src(spark, source_dir, "servicio", "usuario", "sede", "estado", "estado_servicio", "sla_limits"))


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every direct step between two statuses, with its frequency and mean wait."""
    return delays.status_transitions(_src(spark, source_dir, "estado", "estado_servicio"))


def incident_delay_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much longer services with each type of incident take than services without any."""
    return delays.incident_delay_impact(_src(spark, source_dir, "servicio", "estado", "estado_servicio", "novedad", "tipo_novedad"))


def courier_utilisation_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each courier's active hours with an open service, by hour of the day."""
    return delays.courier_utilisation_by_hour(_src(spark, source_dir, "servicio", "estado", "estado_servicio"))


def dashboard_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat service table for dashboards, with names instead of keys and the incident count (written as a table)."""
    src = _src(spark, source_dir, "mensajero", "novedad")
    return _write_and_read(spark, dashboard.dashboard_services(_wh(spark, source_dir), src.mensajero, src.novedad), "dashboard_services")


def client_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, outcome, delivery time, kept service levels and incidents of each client and month (written as a table)."""
    src = _src(spark, source_dir, "servicio", "usuario", "sede", "estado", "estado_servicio", "novedad", "sla_limits")
    return _write_and_read(spark, clients.client_monthly_report(_wh(spark, source_dir), src), "client_monthly_report")


def daily_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfinished services at the end of each day, by status and age (written as a table)."""
    return _write_and_read(spark, operations.daily_backlog(_src(spark, source_dir, "servicio", "estado", "estado_servicio")), "daily_backlog")


# -- builders -----------------------------------------------------------------------------

def _build_and_store(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    src = _src(spark, source_dir)
    store = WarehouseStore(spark, new_work_path(spark, "warehouse"))
    run_id = store.begin_run({"job": f"build_{table}"})
    if table.startswith("dim_"):
        out = store.stage(table, refresh.build_dimension(table, spark, src, DEFAULT_LOAD_DATE), run_id)
    else:
        dims = {d: store.stage(d, refresh.build_dimension(d, spark, src, DEFAULT_LOAD_DATE), run_id)
                for d in ("dim_fecha", "dim_tiempo", "dim_ubicacion", "dim_mensajero", "dim_estado", "dim_tipo_novedad")}
        out = refresh.build_and_stage_fact(store, table, src, dims, DEFAULT_LOAD_DATE, run_id)
    store.publish({table: run_id}, run_id)
    return out


def build_dim_fecha(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the calendar dimension with the days off of the folder's holiday table."""
    store = WarehouseStore(spark, new_work_path(spark, "warehouse"))
    run_id = store.begin_run({"job": "build_dim_fecha"})
    src = _src(spark, source_dir, "holidays")
    out = store.stage("dim_fecha", refresh.build_dimension("dim_fecha", spark, src, DEFAULT_LOAD_DATE, holidays=src.holidays), run_id)
    store.publish({"dim_fecha": run_id}, run_id)
    return out


def build_dim_estado(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the status dimension (cleaned lookup plus the unknown member)."""
    return _build_and_store(spark, source_dir, "dim_estado")


def build_dim_tipo_novedad(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the incident-type dimension."""
    return _build_and_store(spark, source_dir, "dim_tipo_novedad")


def build_dim_ubicacion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the location dimension: each site with its client and city hierarchy."""
    return _build_and_store(spark, source_dir, "dim_ubicacion")


def build_dim_mensajero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the courier dimension with operating city and most-used vehicle type."""
    return _build_and_store(spark, source_dir, "dim_mensajero")


def build_hecho_servicios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the service fact: current status, packages and capped phase durations."""
    return _build_and_store(spark, source_dir, "hecho_servicios")


def build_hecho_novedades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the incident fact (UTC date and hour, at most seven per service and day)."""
    return _build_and_store(spark, source_dir, "hecho_novedades")


# -- refresh jobs ---------------------------------------------------------------------------

def _store(spark: SparkSession, warehouse_dir: str | None) -> WarehouseStore:
    return WarehouseStore(spark, warehouse_dir or new_work_path(spark, "warehouse"))


def _loaded_store(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> WarehouseStore:
    """The warehouse kept at ``warehouse_dir``, or else a new one loaded from the sources."""
    store = _store(spark, warehouse_dir)
    if warehouse_dir is None:
        refresh.refresh_full(spark, _src(spark, source_dir), store, DEFAULT_LOAD_DATE, source_id=source_dir)
    return store


def refresh_full(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                 load_date: dt.date = DEFAULT_LOAD_DATE, force: bool = False) -> DataFrame:
    """Full reload, if one is due: six dimensions, then both facts, key checks, one publish."""
    return refresh.refresh_full(spark, _src(spark, source_dir), _store(spark, warehouse_dir), load_date, force,
                                source_id=source_id(spark, source_dir))


def scheduled_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                      load_dates: tuple[dt.date, ...] = SCHEDULED_DATES) -> DataFrame:
    """Run the gated reload on successive dates against one lasting warehouse, and log what each run did."""
    return refresh.scheduled_refresh(spark, _src(spark, source_dir), _store(spark, warehouse_dir), list(load_dates),
                                     source_id=source_id(spark, source_dir))


def refresh_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                  load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Rebuild the facts of a warehouse whose dimensions were stored by a full refresh."""
    return refresh.refresh_facts(spark, _src(spark, source_dir), _loaded_store(spark, source_dir, warehouse_dir), load_date)


def refresh_dimensions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                       load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Refresh the dimensions of a stored warehouse, keeping their surrogate keys."""
    return refresh.refresh_dimensions(spark, _src(spark, source_dir), _loaded_store(spark, source_dir, warehouse_dir), load_date)


def source_id(spark: SparkSession, source_dir: str) -> str:
    """What a restart compares, so that it never mixes tables of older and newer sources."""
    return f"{source_dir} {folder_signature(spark, source_dir)}"


def refresh_restart(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                    load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Finish a stopped full reload (or run one), ending with the tables of an uninterrupted run."""
    return refresh.refresh_restart(spark, _src(spark, source_dir), _store(spark, warehouse_dir), load_date,
                                   source_id=source_id(spark, source_dir))


def freshness_check(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Whether a warehouse (by default a freshly loaded one) needs a reload: stored verdict and newer source dates."""
    return refresh.freshness_check(spark, _loaded_store(spark, source_dir, warehouse_dir), _src(spark, source_dir, "servicio").servicio)


def append_dimension_rows(spark: SparkSession, source_dir: str, table_name: str = "dim_estado", warehouse_dir: str | None = None,
                          load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Append freshly built rows of one dimension to a stored warehouse's table, by column name, without deduplication."""
    return refresh.append_dimension_rows(spark, _src(spark, source_dir), _loaded_store(spark, source_dir, warehouse_dir), table_name, load_date)


def extend_calendar(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, load_date: dt.date = DEFAULT_LOAD_DATE,
                    new_end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Extend a stored calendar to the end of 2026 and load the services and incidents that had no calendar day before."""
    return refresh.extend_calendar(spark, _src(spark, source_dir), _loaded_store(spark, source_dir, warehouse_dir), new_end, load_date,
                                   _src(spark, source_dir, "holidays").holidays)


def reload_months(spark: SparkSession, source_dir: str, warehouse_dir: str, months: list[int], load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Reload the given months (as 202506) of both facts after late arrivals; then all services with their status and incidents."""
    src, store = _src(spark, source_dir), _store(spark, warehouse_dir)
    refresh.reload_months(spark, src, store, months, load_date)
    return dashboard.stored_services(store.tables(), src.novedad)


def warehouse_cleanup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Free the space of table copies that repeated or stopped loads of this process left in a warehouse."""
    return refresh.clean_up(spark, _store(spark, warehouse_dir))


# -- warehouse audits ------------------------------------------------------------------------

def latest_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest load date of the service fact and the calendar date of its last row."""
    wh = _wh(spark, source_dir)
    return refresh.latest_load(wh["hecho_servicios"], wh["dim_fecha"])


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every warehouse table."""
    return audit.table_row_counts(_wh(spark, source_dir))


def fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every column of both facts (exact quartiles)."""
    return audit.fact_profile(_wh(spark, source_dir))


def key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary and foreign key violations of the warehouse (all zero for a correct build)."""
    return audit.key_integrity(_wh(spark, source_dir))


# -- reports ------------------------------------------------------------------------------------

def _report(fn):
    def job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
        return fn(WarehouseStore(spark, warehouse_dir).tables() if warehouse_dir else _wh(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


services_by_month = _report(reports.services_by_month)
services_by_weekday = _report(reports.services_by_weekday)
peak_hours = _report(reports.peak_hours)
peak_time_bands = _report(reports.peak_time_bands)
services_by_client_month = _report(reports.services_by_client_month)
top_couriers = _report(reports.top_couriers)
top_sites_per_client = _report(reports.top_sites_per_client)
avg_delivery_time = _report(reports.avg_delivery_time)
phase_bottleneck = _report(reports.phase_bottleneck)
top_incident_types = _report(reports.top_incident_types)
seasonal_demand = _report(reports.seasonal_demand)
incidents_by_client_courier = _report(reports.incidents_by_client_courier)
package_load = _report(reports.package_load)
courier_scorecard = _report(reports.courier_scorecard)
incident_rate_by_client_month = _report(reports.incident_rate_by_client_month)
phase_trend_by_month = _report(reports.phase_trend_by_month)
demand_by_weekday_hour = _report(reports.demand_by_weekday_hour)
demand_by_city = _report(reports.demand_by_city)
vehicle_type_phase_times = _report(reports.vehicle_type_phase_times)
incidents_by_time_band = _report(reports.incidents_by_time_band)
test_row_share = _report(reports.test_row_share)
holiday_vs_workday_demand = _report(reports.holiday_vs_workday_demand)
month_over_month_growth = _report(reports.month_over_month_growth)
courier_rolling_7day = _report(reports.courier_rolling_7day)
duration_percentiles = _report(reports.duration_percentiles)
client_courier_share = _report(reports.client_courier_share)
services_by_status = _report(reports.services_by_status)
approx_duration_percentiles = _report(reports.approx_duration_percentiles)
approx_distinct_couriers_per_client = _report(reports.approx_distinct_couriers_per_client)


# -- streaming ------------------------------------------------------------------------------------

def _table_glob(source_dir: str, table: str) -> str:
    """A glob naming exactly one table file, as file streams need a folder or a pattern."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"


def stream_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status history and maintain the current status of every service."""
    base = new_work_path(spark, "stream-current-status")
    streaming.run_current_status(spark, _table_glob(source_dir, "estado_servicio"), _src(spark, source_dir).estado,
                         f"{base}/out", f"{base}/checkpoint")
    return streaming.current_status_table(spark, f"{base}/out")


def stream_overdue_phases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status history and raise alerts for phases that run longer than agreed with the client."""
    src = _src(spark, source_dir, "servicio", "usuario", "sede", "estado", "sla_limits")
    base = new_work_path(spark, "stream-overdue-phases")
    streaming.run_overdue_phases(spark, _table_glob(source_dir, "estado_servicio"), src.estado, f"{base}/out", f"{base}/checkpoint")
    return streaming.overdue_phases_table(spark, f"{base}/out", delays.service_limits(src))


def stream_incident_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream incidents and maintain counts per UTC hour and incident type."""
    base = new_work_path(spark, "stream-incident-counts")
    streaming.run_incident_counts(spark, _table_glob(source_dir, "novedad"), f"{base}/out", f"{base}/checkpoint")
    return streaming.incident_counts_table(spark, f"{base}/out")


def stream_service_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream services into a validated table, quarantining rows without a usable request time."""
    base = new_work_path(spark, "stream-service-ingest")
    streaming.run_service_ingest(spark, _table_glob(source_dir, "servicio"), f"{base}/accepted", f"{base}/quarantine",
                         f"{base}/checkpoint")
    return streaming.accepted_services_table(spark, f"{base}/accepted")


def stream_incident_burst_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream incidents and keep the seven lowest ids per service and UTC day."""
    base = new_work_path(spark, "stream-burst-cap")
    streaming.run_burst_cap(spark, _table_glob(source_dir, "novedad"), f"{base}/out", f"{base}/checkpoint")
    return streaming.burst_cap_table(spark, f"{base}/out")


# -- prediction and forecasting ------------------------------------------------------------------

def delivery_time_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted total time of recent services from a model trained on earlier ones."""
    return forecast.delivery_time_prediction(_wh(spark, source_dir))


def demand_forecast_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily service demand per client for the four weeks after the last request date."""
    return forecast.demand_forecast_daily(_wh(spark, source_dir))


def demand_forecast_backtest(spark: SparkSession, source_dir: str, origin: dt.date = dt.date(2025, 11, 30)) -> DataFrame:
    """The daily demand forecast of four weeks that it hasn't seen, beside a weekday average and what happened."""
    return forecast.demand_forecast_backtest(_wh(spark, source_dir), origin)
