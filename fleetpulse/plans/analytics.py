"""Jobs for alerts, rollups, movement, registry and ingest-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import (alerts, areas, charts, device_reports, investigation, motion, places, quality, registry,
                                  rollups, temperature, tracks, upkeep)
from fleetpulse.plans.common import readings, readings_in_sequence
from fleetpulse.session import materialize, rewritten, ship_package, use_utc, work_dir
from fleetpulse.sources.store import write_alerts
from fleetpulse.sources.tables import (read_areas, read_device_messages, read_readings, read_registry,
                                       read_resolutions)


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, source_dir)


def vehicle_metrics_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.vehicle_metrics_hourly(readings_in_sequence(spark, source_dir))


def segment_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.segment_distance(readings_in_sequence(spark, source_dir))


def fuel_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.fuel_consumption(readings_in_sequence(spark, source_dir))


def refuel_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.refuel_events(readings_in_sequence(spark, source_dir))


def interpolate_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.interpolate_positions(readings_in_sequence(spark, source_dir))


def vehicle_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.vehicle_trips(readings_in_sequence(spark, source_dir))


def odometer_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.odometer_anomalies(readings_in_sequence(spark, source_dir))


def location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.location_clusters(readings(spark, source_dir))


def maintenance_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return motion.maintenance_schedule(readings(spark, source_dir))


def generate_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.generate_alerts(readings(spark, source_dir))


def find_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.find_alerts(alerts.generate_alerts(readings(spark, source_dir)))


def resolve_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    raised = alerts.generate_alerts(readings(spark, source_dir))
    return alerts.resolve_alerts(raised, read_resolutions(spark, source_dir))


def alert_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.alert_trend(alerts.generate_alerts(readings(spark, source_dir)))


def alert_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.alert_resolution_times(resolve_alerts(spark, source_dir))


def daily_fleet_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.daily_fleet_summary(readings(spark, source_dir), read_registry(spark, source_dir))


def fleet_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.fleet_overview(readings(spark, source_dir))


def vehicle_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readings feed two sequence passes and the daily aggregate, so they
    are deduplicated once and checkpointed."""
    cols = ["vehicle_id", "event_time", "speed", "engine_temp", "fuel_level"]
    return rollups.vehicle_daily_report(materialize(readings(spark, source_dir).select(*cols)))


def with_vehicle_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.with_vehicle_attributes(readings(spark, source_dir),
                                            read_registry(spark, source_dir))


def temperature_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.temperature_residuals(readings(spark, source_dir),
                                          read_registry(spark, source_dir))


def registry_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.registry_coverage(readings(spark, source_dir), read_registry(spark, source_dir))


def fleet_status_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest report, open alerts and service status all read the readings,
    so they are deduplicated once and checkpointed."""
    cols = ["vehicle_id", "event_time", "latitude", "longitude", "speed", "engine_temp",
            "fuel_level", "odometer"]
    return registry.fleet_status_board(materialize(readings(spark, source_dir).select(*cols)),
                                       read_registry(spark, source_dir),
                                       read_resolutions(spark, source_dir))


def route_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.route_adherence(readings(spark, source_dir), read_registry(spark, source_dir))


def speeding_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.speeding_by_type(readings(spark, source_dir))


def battery_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.battery_anomalies(readings(spark, source_dir))


def rush_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.rush_hour_profile(readings(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrival_report(_log(spark, source_dir))


def ingest_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ingest_quality_report(_log(spark, source_dir))


def ingest_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ingest_lag(_log(spark, source_dir))


def approx_active_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_active_vehicles(_log(spark, source_dir))


def alert_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return alerts.alert_episodes(readings(spark, source_dir))


def geofence_dwell(spark: SparkSession, source_dir: str) -> DataFrame:
    return areas.geofence_dwell(readings(spark, source_dir), read_areas(spark, source_dir))


def device_alert_context(spark: SparkSession, source_dir: str) -> DataFrame:
    raised = device_reports.device_alerts(read_device_messages(spark, source_dir))
    return device_reports.device_alert_context(raised, readings(spark, source_dir))


def fault_code_history(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return device_reports.fault_code_history(read_device_messages(spark, source_dir))


def payload_field_report(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return device_reports.payload_field_report(read_device_messages(spark, source_dir))


def predict_engine_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn each vehicle's normal engine temperature, store the model, and
    predict the later readings from it."""
    path, rows = work_dir(spark, "temperature-model"), readings(spark, source_dir)
    temperature.learn_temperatures(rows).write.parquet(path)
    return temperature.predict_temperatures(rows, spark.read.parquet(path))


def excess_fuel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.excess_fuel_report(readings_in_sequence(spark, source_dir), read_registry(spark, source_dir))


def engine_temperature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.engine_temperature_drift(readings_in_sequence(spark, source_dir), read_registry(spark, source_dir))


def service_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    ship_package(spark)
    return upkeep.service_forecast(readings_in_sequence(spark, source_dir))


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_series(readings(spark, source_dir))


def rolling_active_vehicles(spark: SparkSession, source_dir: str, window_hours: int = 24) -> DataFrame:
    """Store each hour's sketch of its vehicles, and count over any range of hours from these alone."""
    path = work_dir(spark, "vehicle-sketches")
    quality.hourly_vehicle_sketches(_log(spark, source_dir)).write.parquet(path)
    return quality.rolling_active_vehicles(spark.read.parquet(path), window_hours)


def investigate_alerts(spark: SparkSession, source_dir: str, lead="10 minutes", **selection) -> DataFrame:
    """Store the alerts laid out for lookup, then look some up by ``vehicle_id``,
    ``alert_type``, ``severity``, ``start`` and ``end`` (all, by default) with
    what their vehicles did before. Both steps read the readings, so they are
    deduplicated once and stored."""
    cols = ["vehicle_id", "event_time", "speed", "engine_temp", "fuel_level"]
    path, rows = work_dir(spark, "alerts-by-type"), rewritten(readings(spark, source_dir).select(*cols), "current-readings")
    write_alerts(alerts.generate_alerts(rows), path)
    return investigation.with_lead_up(investigation.find_stored_alerts(spark, path, **selection), rows, lead)


def simplify_tracks(spark: SparkSession, source_dir: str, tolerance: float = 0.001) -> DataFrame:
    ship_package(spark)
    return tracks.simplify_tracks(readings_in_sequence(spark, source_dir), tolerance)


def standing_places(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.standing_places(readings(spark, source_dir))
