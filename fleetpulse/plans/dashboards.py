"""Dashboard panel jobs over a folder of tables.

``options`` are those of the panel, such as ``now``, ``lookback``, ``start``,
``end`` and thresholds; panels of chosen vehicles also take ``vehicles``, and
those of a single one ``vehicle``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import dashboards as panels
from fleetpulse.operators import recent
from fleetpulse.operators.selection import busiest_vehicle
from fleetpulse.plans.common import readings, registered_vehicles
from fleetpulse.sources.tables import read_readings


def _chosen(panel, spark: SparkSession, source_dir: str, vehicles=None, **options) -> DataFrame:
    """Run a panel for ``vehicles``, by default the registered ones, selected
    once on the landed log (the panel then sees only chosen vehicles)."""
    if vehicles is None:
        vehicles = registered_vehicles(spark, source_dir)
    return panel(readings(spark, source_dir, vehicles), None, **options)


def _single(panel, spark: SparkSession, source_dir: str, vehicle: str | None = None, **options) -> DataFrame:
    """Run a panel for one vehicle, by default the one with the most landed
    rows. Only its rows are deduplicated."""
    if vehicle is None:
        vehicle = busiest_vehicle(read_readings(spark, source_dir))
    return panel(readings(spark, source_dir, vehicle), None, **options)


def vehicle_count_by_type(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.vehicle_count_by_type(readings(spark, source_dir), **options)


def live_status(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.live_status(readings(spark, source_dir), **options)


def speed_by_type(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.speed_by_type(readings(spark, source_dir), **options)


def speed_series(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.speed_series(readings(spark, source_dir), **options)


def speed_histogram(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.speed_histogram(readings(spark, source_dir), **options)


def temperature_by_vehicle(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.temperature_by_vehicle(readings(spark, source_dir), **options)


def high_temperature_count(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.high_temperature_count(readings(spark, source_dir), **options)


def temperature_series(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(panels.temperature_series, spark, source_dir, **options)


def fuel_gauge(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.fuel_gauge(readings(spark, source_dir), **options)


def low_fuel_vehicle_count(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.low_fuel_vehicle_count(readings(spark, source_dir), **options)


def fuel_series(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.fuel_series(readings(spark, source_dir), **options)


def efficiency_score(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.efficiency_score(readings(spark, source_dir), **options)


def active_vehicles(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.active_vehicles(readings(spark, source_dir), **options)


def total_distance(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.total_distance(readings(spark, source_dir), **options)


def recent_locations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.recent_locations(readings(spark, source_dir), **options)


def gps_track(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _single(panels.gps_track, spark, source_dir, **options)


def critical_alerts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.critical_alerts(readings(spark, source_dir), **options)


def alert_counts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.alert_counts(readings(spark, source_dir), **options)


def hourly_fleet_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.hourly_fleet_summary(readings(spark, source_dir), **options)


def peak_hours(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return panels.peak_hours(readings(spark, source_dir), **options)


def latest_status(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.latest_status, spark, source_dir, **options)


def hot_readings(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.hot_readings, spark, source_dir, **options)


def low_fuel_readings(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.low_fuel_readings, spark, source_dir, **options)


def speed_comparison(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.speed_comparison, spark, source_dir, **options)


def recent_speeding(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.recent_speeding, spark, source_dir, **options)


def temperature_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.temperature_trend, spark, source_dir, **options)


def recent_overheating(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.recent_overheating, spark, source_dir, **options)


def latest_fuel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.latest_fuel, spark, source_dir, **options)


def fuel_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.fuel_trend, spark, source_dir, **options)


def latest_locations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.latest_locations, spark, source_dir, **options)


def recent_route(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _single(recent.recent_route, spark, source_dir, **options)


def recent_speed_stats(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.recent_speed_stats, spark, source_dir, **options)


def speed_temperature_correlation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return _chosen(recent.speed_temperature_correlation, spark, source_dir, **options)
