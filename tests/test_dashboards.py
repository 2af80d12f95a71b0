"""Dashboard and newest-N panels match their DuckDB statements."""

from __future__ import annotations

import pytest

from fleetpulse.operators import dashboards as panels
from fleetpulse.operators import recent
from fleetpulse.plans import dashboards as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.vehicle_count_by_type, panels.VEHICLE_COUNT_BY_TYPE_SQL, False),
    (jobs.live_status, panels.LIVE_STATUS_SQL, True),
    (jobs.speed_by_type, panels.SPEED_BY_TYPE_SQL, False),
    (jobs.speed_series, panels.SPEED_SERIES_SQL, True),
    (jobs.speed_histogram, panels.SPEED_HISTOGRAM_SQL, False),
    (jobs.temperature_by_vehicle, panels.TEMPERATURE_BY_VEHICLE_SQL, False),
    (jobs.high_temperature_count, panels.HIGH_TEMPERATURE_COUNT_SQL, False),
    (jobs.temperature_series, panels.TEMPERATURE_SERIES_SQL, True),
    (jobs.fuel_gauge, panels.FUEL_GAUGE_SQL, False),
    (jobs.low_fuel_vehicle_count, panels.LOW_FUEL_VEHICLE_COUNT_SQL, False),
    (jobs.fuel_series, panels.FUEL_SERIES_SQL, True),
    (jobs.efficiency_score, panels.EFFICIENCY_SCORE_SQL, False),
    (jobs.active_vehicles, panels.ACTIVE_VEHICLES_SQL, False),
    (jobs.total_distance, panels.TOTAL_DISTANCE_SQL, False),
    (jobs.recent_locations, panels.RECENT_LOCATIONS_SQL, False),
    (jobs.gps_track, panels.GPS_TRACK_SQL, True),
    (jobs.critical_alerts, panels.CRITICAL_ALERTS_SQL, True),
    (jobs.alert_counts, panels.ALERT_COUNTS_SQL, False),
    (jobs.hourly_fleet_summary, panels.HOURLY_FLEET_SUMMARY_SQL, True),
    (jobs.peak_hours, panels.PEAK_HOURS_SQL, True),
    (jobs.latest_status, recent.LATEST_STATUS_SQL, False),
    (jobs.hot_readings, recent.HOT_READINGS_SQL, False),
    (jobs.low_fuel_readings, recent.LOW_FUEL_READINGS_SQL, False),
    (jobs.speed_comparison, recent.SPEED_COMPARISON_SQL, False),
    (jobs.recent_speeding, recent.RECENT_SPEEDING_SQL, False),
    (jobs.temperature_trend, recent.TEMPERATURE_TREND_SQL, False),
    (jobs.recent_overheating, recent.RECENT_OVERHEATING_SQL, False),
    (jobs.latest_fuel, recent.LATEST_FUEL_SQL, False),
    (jobs.fuel_trend, recent.FUEL_TREND_SQL, False),
    (jobs.latest_locations, recent.LATEST_LOCATIONS_SQL, False),
    (jobs.recent_route, recent.RECENT_ROUTE_SQL, True),
    (jobs.recent_speed_stats, recent.RECENT_SPEED_STATS_SQL, False),
    (jobs.speed_temperature_correlation, recent.SPEED_TEMPERATURE_CORRELATION_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql, ordered):
    source = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, source), source, sql, ordered=ordered)
