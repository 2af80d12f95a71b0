"""Operators that combine readings with the vehicle registry, and per-type
rules (speed limits, battery band, rush hours).

The registry grows with the fleet, so joins against it carry no broadcast
hint: adaptive execution broadcasts it when its measured size is small enough
and uses a shuffle join otherwise. Readings are aggregated to one row per
vehicle before any join whose other side is also per vehicle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.operators.alerts import ALERTS_SQL, generate_alerts, resolve_alerts
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.motion import maintenance_schedule
from fleetpulse.operators.selection import newest

_WITH = f"WITH readings AS ({CURRENT_READINGS_SQL})\n"
_TS = "timezone('UTC', event_time)"


def with_vehicle_attributes(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with the registry's type, fuel rate, base temperature and top
    speed; unregistered vehicles keep their own normalised type."""
    attrs = registry.select("vehicle_id", F.col("vehicle_type").alias("_reg_type"),
                            "fuel_consumption_rate", "base_engine_temp", "max_speed")
    joined = readings.join(attrs, on="vehicle_id", how="left")
    return joined.select(
        "vehicle_id", F.col("event_time").alias("timestamp"),
        F.coalesce(F.col("_reg_type"), rules.normalized_type()).alias("vehicle_type"),
        "speed", "engine_temp", "fuel_level", "fuel_consumption_rate", "base_engine_temp",
        "max_speed")


WITH_VEHICLE_ATTRIBUTES_SQL = _WITH + f"""
SELECT r.vehicle_id, timezone('UTC', r.event_time) AS timestamp,
       coalesce(g.vehicle_type, lower(trim(r.vehicle_type))) AS vehicle_type,
       r.speed, r.engine_temp, r.fuel_level, g.fuel_consumption_rate, g.base_engine_temp, g.max_speed
FROM readings r LEFT JOIN vehicle_registry g ON g.vehicle_id = r.vehicle_id"""


def temperature_residuals(readings: DataFrame, registry: DataFrame, low: float = -5.0,
                          high: float = 10.0) -> DataFrame:
    """Observed minus expected engine temperature (base + 20 x speed / top
    speed) for registered vehicles, flagged outside [low, high]."""
    attrs = registry.select("vehicle_id", "base_engine_temp", "max_speed")
    rows = (readings.where(F.col("speed").isNotNull() & F.col("engine_temp").isNotNull())
            .join(attrs, on="vehicle_id", how="inner"))
    expected = F.col("base_engine_temp") + F.try_divide(F.lit(20.0) * F.col("speed"), F.col("max_speed"))
    residual = F.col("engine_temp") - F.col("expected_temp")
    return (rows.select("vehicle_id", F.col("event_time").alias("timestamp"), "engine_temp",
                        expected.alias("expected_temp"))
            .withColumn("residual", residual)
            .withColumn("out_of_band", (F.col("residual") < low) | (F.col("residual") > high)))


TEMPERATURE_RESIDUALS_SQL = _WITH + """
SELECT vehicle_id, timestamp, engine_temp, expected_temp, engine_temp - expected_temp AS residual,
       (engine_temp - expected_temp < -5 OR engine_temp - expected_temp > 10) AS out_of_band
FROM (SELECT r.vehicle_id, timezone('UTC', r.event_time) AS timestamp, r.engine_temp,
             g.base_engine_temp + 20.0 * r.speed / g.max_speed AS expected_temp
      FROM readings r JOIN vehicle_registry g ON g.vehicle_id = r.vehicle_id
      WHERE r.speed IS NOT NULL AND r.engine_temp IS NOT NULL)"""


def registry_coverage(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Vehicles reporting without a registry entry ('unregistered') and
    registered vehicles that never report ('silent')."""
    reporting = (readings.groupBy("vehicle_id")
                 .agg(F.count("*").alias("readings"), F.max("event_time").alias("last_seen"),
                      F.lit(True).alias("_reports")))
    registered = registry.select("vehicle_id", F.lit(True).alias("_registered")).distinct()
    both = reporting.join(registered, on="vehicle_id", how="full_outer")
    status = F.when(F.col("_registered").isNull(), "unregistered").when(F.col("_reports").isNull(), "silent")
    return (both.where(F.col("_registered").isNull() | F.col("_reports").isNull())
            .select("vehicle_id", status.alias("status"),
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "last_seen"))


REGISTRY_COVERAGE_SQL = _WITH + """, reporting AS (
  SELECT vehicle_id, count(*) AS readings, max(event_time) AS last_seen FROM readings GROUP BY 1)
SELECT vehicle_id, 'unregistered' AS status, readings, timezone('UTC', last_seen) AS last_seen
FROM reporting WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_registry)
UNION ALL
SELECT vehicle_id, 'silent', 0, NULL FROM vehicle_registry
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM reporting)"""


def fleet_status_board(readings: DataFrame, registry: DataFrame, resolutions: DataFrame,
                       interval_km: int = 10000, warn_km: int = 1000) -> DataFrame:
    """One row per registry entry: last report and position, open alerts and
    whether service is due."""
    latest = newest(readings.select("vehicle_id", "event_time", "latitude", "longitude", "speed"), 1)
    latest = latest.select("vehicle_id", F.col("event_time").alias("last_seen"),
                           "latitude", "longitude", "speed")
    alerts = generate_alerts(readings.select("vehicle_id", "event_time", "engine_temp",
                                             "fuel_level", "speed"))
    open_alerts = (resolve_alerts(alerts, resolutions).where(~F.col("resolved"))
                   .groupBy("vehicle_id").agg(F.count("*").alias("open_alerts")))
    service = maintenance_schedule(readings, interval_km, warn_km).select(
        "vehicle_id", F.col("due_soon").alias("service_due"))
    board = (registry.select("vehicle_id", "vehicle_type")
             .join(latest, on="vehicle_id", how="left")
             .join(open_alerts, on="vehicle_id", how="left")
             .join(service, on="vehicle_id", how="left"))
    return board.select("vehicle_id", "vehicle_type", "last_seen", "latitude", "longitude", "speed",
                        F.coalesce("open_alerts", F.lit(0)).cast("long").alias("open_alerts"),
                        "service_due")


def speeding_by_type(readings: DataFrame, limits: Mapping[str, float] | None = None,
                     default_limit: float = rules.DEFAULT_SPEED_LIMIT) -> DataFrame:
    """Readings strictly above their normalised type's speed limit."""
    typed = readings.select("vehicle_id", rules.normalized_type().alias("vehicle_type"),
                            "event_time", "speed")
    limit = rules.type_speed_limit(F.col("vehicle_type"), limits, default_limit)
    return (typed.withColumn("speed_limit", limit)
            .where(F.col("speed") > F.col("speed_limit"))
            .select("vehicle_id", "vehicle_type", F.col("event_time").alias("timestamp"), "speed",
                    "speed_limit", (F.col("speed") - F.col("speed_limit")).alias("excess_kmh")))


SPEEDING_BY_TYPE_SQL = _WITH + """
SELECT vehicle_id, vehicle_type, timestamp, speed, speed_limit, speed - speed_limit AS excess_kmh
FROM (SELECT vehicle_id, lower(trim(vehicle_type)) AS vehicle_type,
             timezone('UTC', event_time) AS timestamp, speed,
             CASE lower(trim(vehicle_type)) WHEN 'truck' THEN 90.0 WHEN 'van' THEN 100.0
               WHEN 'bus' THEN 70.0 WHEN 'motorcycle' THEN 125.0 WHEN 'car' THEN 115.0
               ELSE 120.0 END AS speed_limit
      FROM readings)
WHERE speed > speed_limit"""


def battery_anomalies(readings: DataFrame, low: float = rules.BATTERY_LOW,
                      high: float = rules.BATTERY_HIGH) -> DataFrame:
    """Readings with battery voltage strictly outside [low, high]."""
    state = rules.battery_state("battery_voltage", low, high)
    return (readings.select("vehicle_id", F.col("event_time").alias("timestamp"), "battery_voltage",
                            state.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


BATTERY_ANOMALIES_SQL = _WITH + f"""
SELECT vehicle_id, {_TS} AS timestamp, battery_voltage,
       CASE WHEN battery_voltage < 12.0 THEN 'low' ELSE 'high' END AS anomaly
FROM readings WHERE battery_voltage < 12.0 OR battery_voltage > 14.4"""


def rush_hour_profile(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean speed per normalised type in rush and off-peak local hours, and
    their ratio."""
    rush = rules.is_rush_hour("event_time", tz)
    profile = (readings.groupBy(rules.normalized_type().alias("vehicle_type"))
               .agg(F.avg(F.when(rush, F.col("speed"))).alias("rush_avg_speed"),
                    F.avg(F.when(~rush, F.col("speed"))).alias("offpeak_avg_speed")))
    ratio = F.when(F.col("offpeak_avg_speed") != 0,
                   F.col("rush_avg_speed") / F.col("offpeak_avg_speed"))
    return profile.withColumn("speed_ratio", ratio)


RUSH_HOUR_PROFILE_SQL = _WITH + f"""
SELECT vehicle_type, rush_avg_speed, offpeak_avg_speed,
       CASE WHEN offpeak_avg_speed <> 0 THEN rush_avg_speed / offpeak_avg_speed END AS speed_ratio
FROM (SELECT lower(trim(vehicle_type)) AS vehicle_type,
             avg(CASE WHEN hour({_TS}) IN (7, 8, 9, 17, 18, 19) THEN speed END) AS rush_avg_speed,
             avg(CASE WHEN hour({_TS}) NOT IN (7, 8, 9, 17, 18, 19) THEN speed END)
               AS offpeak_avg_speed
      FROM readings GROUP BY 1)"""


FLEET_STATUS_BOARD_SQL = ALERTS_SQL + """, latest AS (
  SELECT vehicle_id, event_time, latitude, longitude, speed FROM readings
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC) = 1),
odo AS (
  SELECT vehicle_id, odometer FROM readings WHERE odometer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC) = 1),
open_alerts AS (
  SELECT a.vehicle_id, count(*) AS n FROM alerts a
  WHERE NOT EXISTS (SELECT 1 FROM alert_resolutions r
                    WHERE r.vehicle_id = a.vehicle_id
                      AND lower(trim(r.alert_type)) = lower(a.alert_type)
                      AND r.resolved_at >= a.event_time)
  GROUP BY 1)
SELECT g.vehicle_id, g.vehicle_type, timezone('UTC', l.event_time) AS last_seen,
       l.latitude, l.longitude, l.speed, coalesce(o.n, 0) AS open_alerts,
       CASE WHEN d.odometer IS NOT NULL
            THEN (floor(d.odometer / 10000) + 1) * 10000 - d.odometer <= 1000 END AS service_due
FROM vehicle_registry g LEFT JOIN latest l USING (vehicle_id)
LEFT JOIN open_alerts o USING (vehicle_id) LEFT JOIN odo d USING (vehicle_id)"""


# Kilometres per degree of latitude on the mean Earth sphere.
_KM_PER_DEGREE = 6371.0088 * 3.141592653589793 / 180.0


def route_deviation(readings: DataFrame, registry: DataFrame, corridor_km: float = 1.0) -> DataFrame:
    """Per usable fix of a vehicle with a planned route: the distance in km to
    the route's polyline (nearest point on any leg between consecutive
    waypoints; a one-waypoint route is a point) and whether it lies within
    ``corridor_km``. Positions are projected onto a local flat plane around
    the fix, which is exact enough at corridor scale. The legs are walked
    with higher-order array functions, so no pairs of fixes and waypoints are
    formed."""
    routes = registry.select("vehicle_id", "route").where(F.size("route") > 0)
    fixes = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    joined = fixes.select("vehicle_id", "event_time", "latitude", "longitude").join(
        routes, on="vehicle_id", how="inner")
    k = repr(_KM_PER_DEGREE)
    points = (f"transform(route, p -> named_struct("
              f"'x', (p.lon - longitude) * {k} * cos(radians(latitude)), "
              f"'y', (p.lat - latitude) * {k}))")
    leg = ("(a, b) -> sqrt(pow(a.x + greatest(0D, least(1D, coalesce(try_divide("
           "-(a.x * (b.x - a.x) + a.y * (b.y - a.y)), "
           "pow(b.x - a.x, 2) + pow(b.y - a.y, 2)), 0D))) * (b.x - a.x), 2) + "
           "pow(a.y + greatest(0D, least(1D, coalesce(try_divide("
           "-(a.x * (b.x - a.x) + a.y * (b.y - a.y)), "
           "pow(b.x - a.x, 2) + pow(b.y - a.y, 2)), 0D))) * (b.y - a.y), 2))")
    distance = F.expr(
        f"CASE WHEN size(route) = 1 THEN sqrt(pow({points}[0].x, 2) + pow({points}[0].y, 2)) "
        f"ELSE array_min(zip_with(slice({points}, 1, size(route) - 1), "
        f"slice({points}, 2, size(route) - 1), {leg})) END")
    return (joined.select("vehicle_id", F.col("event_time").alias("timestamp"), "latitude",
                          "longitude", distance.alias("deviation_km"))
            .withColumn("on_route", F.col("deviation_km") <= F.lit(float(corridor_km))))


def route_adherence(readings: DataFrame, registry: DataFrame, corridor_km: float = 1.0) -> DataFrame:
    """Per vehicle with a planned route and UTC date: usable fixes, fixes
    within the corridor, their share, and the mean and largest distance from
    the route in km."""
    deviation = route_deviation(readings, registry, corridor_km)
    daily = (deviation.groupBy("vehicle_id", F.to_date("timestamp").alias("report_date"))
             .agg(F.count("*").alias("fixes"),
                  F.count_if("on_route").cast("long").alias("on_route_fixes"),
                  F.avg("deviation_km").alias("mean_deviation_km"),
                  F.max("deviation_km").alias("max_deviation_km")))
    return daily.select("vehicle_id", "report_date", "fixes", "on_route_fixes",
                        (F.col("on_route_fixes") / F.col("fixes")).alias("on_route_share"),
                        "mean_deviation_km", "max_deviation_km")
