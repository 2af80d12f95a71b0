"""Alerts, rollups, movement, registry and ingest-health jobs match their
DuckDB statements."""

from __future__ import annotations

import pytest

from fleetpulse.operators import (alerts, areas, charts, device_reports, investigation, motion, quality, registry, rollups,
                                  upkeep)
from fleetpulse.plans import analytics as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.vehicle_metrics_hourly, motion.VEHICLE_METRICS_HOURLY_SQL, False),
    (jobs.segment_distance, motion.SEGMENT_DISTANCE_SQL, False),
    (jobs.fuel_consumption, motion.FUEL_CONSUMPTION_SQL, False),
    (jobs.refuel_events, motion.REFUEL_EVENTS_SQL, False),
    (jobs.interpolate_positions, motion.INTERPOLATE_POSITIONS_SQL, False),
    (jobs.location_clusters, motion.LOCATION_CLUSTERS_SQL, False),
    (jobs.vehicle_trips, motion.VEHICLE_TRIPS_SQL, False),
    (jobs.odometer_anomalies, motion.ODOMETER_ANOMALIES_SQL, False),
    (jobs.maintenance_schedule, motion.MAINTENANCE_SCHEDULE_SQL, False),
    (jobs.generate_alerts, alerts.GENERATE_ALERTS_SQL, False),
    (jobs.find_alerts, alerts.FIND_ALERTS_SQL, True),
    (jobs.resolve_alerts, alerts.RESOLVE_ALERTS_SQL, False),
    (jobs.alert_trend, alerts.ALERT_TREND_SQL, False),
    (jobs.alert_resolution_times, alerts.ALERT_RESOLUTION_TIMES_SQL, False),
    (jobs.daily_fleet_summary, rollups.DAILY_FLEET_SUMMARY_SQL, False),
    (jobs.fleet_overview, rollups.FLEET_OVERVIEW_SQL, False),
    (jobs.vehicle_daily_report, rollups.VEHICLE_DAILY_REPORT_SQL, False),
    (jobs.with_vehicle_attributes, registry.WITH_VEHICLE_ATTRIBUTES_SQL, False),
    (jobs.temperature_residuals, registry.TEMPERATURE_RESIDUALS_SQL, False),
    (jobs.registry_coverage, registry.REGISTRY_COVERAGE_SQL, False),
    (jobs.fleet_status_board, registry.FLEET_STATUS_BOARD_SQL, False),
    (jobs.speeding_by_type, registry.SPEEDING_BY_TYPE_SQL, False),
    (jobs.battery_anomalies, registry.BATTERY_ANOMALIES_SQL, False),
    (jobs.rush_hour_profile, registry.RUSH_HOUR_PROFILE_SQL, False),
    (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL, False),
    (jobs.ingest_quality_report, quality.INGEST_QUALITY_REPORT_SQL, False),
    (jobs.ingest_lag, quality.INGEST_LAG_SQL, False),
    (jobs.alert_episodes, alerts.ALERT_EPISODES_SQL, False),
    (jobs.geofence_dwell, areas.GEOFENCE_DWELL_SQL, False),
    (jobs.device_alert_context, device_reports.DEVICE_ALERT_CONTEXT_SQL, False),
    (jobs.fault_code_history, device_reports.FAULT_CODE_HISTORY_SQL, False),
    (jobs.investigate_alerts, investigation.INVESTIGATE_ALERTS_SQL, False),
    (jobs.excess_fuel_report, upkeep.EXCESS_FUEL_SQL, False),
    (jobs.service_forecast, upkeep.SERVICE_FORECAST_SQL, False),
    (jobs.chart_series, charts.CHART_SERIES_SQL, False),
    (jobs.payload_field_report, device_reports.PAYLOAD_FIELD_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql, ordered):
    source = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, source), source, sql, ordered=ordered)
