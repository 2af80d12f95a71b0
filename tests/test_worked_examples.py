"""One small fleet whose reports were worked out by hand.

A truck and a van are registered; the truck and an unregistered car report. The
truck runs hot at 8, is low on fuel at 9 (an operator closes that alert), and its
odometer falls once; the car speeds at noon.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from fleetpulse.operators import alerts, motion, registry, rollups
from fleetpulse.sources.tables import REGISTRY_SCHEMA, RESOLUTIONS_SCHEMA
from tests.test_boundaries import readings_df


def at(hour: int) -> datetime:
    return datetime(2026, 3, 2, hour)


READINGS = [
    dict(vehicle_id="T", vehicle_type=" Truck ", event_time=at(8), speed=95, engine_temp=112, fuel_level=50, odometer=9950, battery_voltage=11.9),
    dict(vehicle_id="T", vehicle_type="truck", event_time=at(9), speed=85, engine_temp=90, fuel_level=9, odometer=9900, battery_voltage=12),
    dict(vehicle_id="T", vehicle_type="truck", event_time=at(12), speed=40, fuel_level=30, odometer=9990, battery_voltage=14.5),
    dict(vehicle_id="C", vehicle_type="car", event_time=at(12), speed=121, engine_temp=85, fuel_level=60, odometer=100)]
VEHICLES = [
    dict(vehicle_id="T", vehicle_type="truck", fuel_consumption_rate=0.2, base_engine_temp=80.0, max_speed=100.0, route=[], registered_at=at(0)),
    dict(vehicle_id="S", vehicle_type="van", fuel_consumption_rate=0.1, base_engine_temp=70.0, max_speed=90.0, route=[], registered_at=at(0))]
ACTIONS = [dict(resolution_id=1, vehicle_id="T", alert_type="low fuel ", resolved_at=at(10))]

EXPECTED = {
    "speeding_by_type": [("T", "truck", at(8), 95.0, 90.0, 5.0), ("C", "car", at(12), 121.0, 115.0, 6.0)],
    "battery_anomalies": [("T", at(8), 11.9, "low"), ("T", at(12), 14.5, "high")],
    "rush_hour_profile": [("truck", 90.0, 40.0, 2.25), ("car", None, 121.0, None)],
    "with_vehicle_attributes": [
        ("T", at(8), "truck", 95.0, 112.0, 50.0, 0.2, 80.0, 100.0), ("T", at(9), "truck", 85.0, 90.0, 9.0, 0.2, 80.0, 100.0),
        ("T", at(12), "truck", 40.0, None, 30.0, 0.2, 80.0, 100.0), ("C", at(12), "car", 121.0, 85.0, 60.0, None, None, None)],
    "temperature_residuals": [("T", at(8), 112.0, 99.0, 13.0, True), ("T", at(9), 90.0, 97.0, -7.0, True)],
    "registry_coverage": [("C", "unregistered", 1, at(12)), ("S", "silent", 0, None)],
    "fleet_status_board": [("T", "truck", at(12), None, None, 40.0, 1, True), ("S", "van", None, None, None, None, 0, None)],
    "maintenance_schedule": [("C", 100, 10000, 9900, False), ("T", 9990, 10000, 10, True)],
    "odometer_anomalies": [("T", at(9), 9950, 9900, -50, 1.0, "backwards")],
    "daily_fleet_summary": [(date(2026, 3, 2), 2, 2, 3, 85.25, 37.25)],
    "alert_trend": [(at(8), "High Temperature", "CRITICAL", 1), (at(9), "Low Fuel", "CRITICAL", 1), (at(12), "Excessive Speed", "WARNING", 1)],
    "find_alerts": [("T", "Low Fuel", "CRITICAL", at(9)), ("T", "High Temperature", "CRITICAL", at(8))],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, name):
    log = readings_df(spark, READINGS)
    vehicles, actions = spark.createDataFrame(VEHICLES, REGISTRY_SCHEMA), spark.createDataFrame(ACTIONS, RESOLUTIONS_SCHEMA)
    raised = alerts.generate_alerts(log)
    found = {
        "speeding_by_type": lambda: registry.speeding_by_type(log),
        "battery_anomalies": lambda: registry.battery_anomalies(log),
        "rush_hour_profile": lambda: registry.rush_hour_profile(log),
        "with_vehicle_attributes": lambda: registry.with_vehicle_attributes(log, vehicles),
        "temperature_residuals": lambda: registry.temperature_residuals(log, vehicles),
        "registry_coverage": lambda: registry.registry_coverage(log, vehicles),
        "fleet_status_board": lambda: registry.fleet_status_board(log, vehicles, actions),
        "maintenance_schedule": lambda: motion.maintenance_schedule(log),
        "odometer_anomalies": lambda: motion.odometer_anomalies(log),
        "daily_fleet_summary": lambda: rollups.daily_fleet_summary(log, vehicles),
        "alert_trend": lambda: alerts.alert_trend(raised),
        "find_alerts": lambda: alerts.find_alerts(raised, severity="CRITICAL"),
    }[name]().collect()
    rows = [tuple(r) for r in found]
    assert rows == EXPECTED[name] if name == "find_alerts" else sorted(rows, key=str) == sorted(EXPECTED[name], key=str)
