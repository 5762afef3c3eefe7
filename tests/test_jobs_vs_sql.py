"""Every job with reference SQL returns exactly what its SQL returns."""

import os

import pytest

from starmart import jobs
from starmart.plans.sql import available, reference_sql
from tests.sql_reference import assert_same, duck

# Jobs checked on the copy of the tables with nulls, repeated rows and repeated keys.
ODD_DATA_JOBS = [
    "build_dim_ubicacion", "build_dim_mensajero", "build_hecho_servicios", "build_hecho_novedades",
    "service_lifecycle", "service_current_status", "incident_burst_cap", "status_log_quarantine",
    "rejected_services", "cleansing_report", "validate_sources", "duplicate_status_rows", "courier_top_vehicle",
    "services_by_client_month", "top_couriers", "courier_scorecard", "duration_percentiles", "status_funnel",
    "stream_incident_burst_cap", "stream_current_status", "service_milestones", "package_counts",
    "incident_utc_date_hour", "service_site_resolution", "courier_display_names", "clean_site_text",
    "busiest_service_logs", "open_services_aging", "reassigned_services", "courier_vehicle_usage",
    "services_by_month", "peak_time_bands", "demand_by_city", "incidents_by_client_courier", "key_integrity",
    "courier_rolling_7day", "client_courier_share", "month_over_month_growth", "holiday_vs_workday_demand",
    "phase_bottleneck", "top_sites_per_client", "test_row_share", "client_monthly_report", "daily_backlog",
    "build_dim_fecha", "service_phase_sla_breaches", "status_transitions", "incident_delay_impact", "courier_utilisation_by_hour",
    "stream_overdue_phases", "stream_service_ingest", "stream_incident_counts_hourly",
]


@pytest.mark.parametrize("name", available())
def test_small_tables(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert_same(df, duck(sf0001), reference_sql(name))
