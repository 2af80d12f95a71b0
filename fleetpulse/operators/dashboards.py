"""Dashboard panels over the telemetry table.

Each function takes the deduplicated readings (see ``dedup.current_readings``)
and returns the panel's rows. Lookbacks are strict and open-ended
(``event_time > now - lookback``); ranges are strict at both ends. Time and
vehicle filters run on key columns, so they reach the Parquet scan; measure
filters run after deduplication.

Beside each panel is a DuckDB statement of the same result over the landed
log with the default parameters, used to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.time import (DEFAULT_NOW, DEFAULT_RANGE_END, DEFAULT_RANGE_START,
                                       strictly_between, within_last)
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.selection import keep_vehicles

_WITH = f"WITH readings AS ({CURRENT_READINGS_SQL})\n"
_LAST_5M = "event_time > TIMESTAMPTZ '2026-03-04 23:55:00+00'"
_LAST_10M = "event_time > TIMESTAMPTZ '2026-03-04 23:50:00+00'"
_LAST_1H = "event_time > TIMESTAMPTZ '2026-03-04 23:00:00+00'"
_LAST_24H = "event_time > TIMESTAMPTZ '2026-03-04 00:00:00+00'"
_RANGE = ("event_time > TIMESTAMPTZ '2026-03-03 06:00:00+00' "
          "AND event_time < TIMESTAMPTZ '2026-03-03 12:00:00+00'")
_TS = "timezone('UTC', event_time)"


def vehicle_count_by_type(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """Distinct vehicles per normalised type among last-hour readings."""
    return (readings.where(within_last("event_time", now, lookback))
            .groupBy(rules.normalized_type().alias("vehicle_type"))
            .agg(F.count_distinct("vehicle_id").alias("vehicle_count")))


VEHICLE_COUNT_BY_TYPE_SQL = _WITH + f"""
SELECT lower(trim(vehicle_type)) AS vehicle_type, count(DISTINCT vehicle_id) AS vehicle_count
FROM readings WHERE {_LAST_1H} GROUP BY 1"""


def live_status(readings: DataFrame, now=DEFAULT_NOW, lookback="5 minutes", n: int = 50) -> DataFrame:
    """The ``n`` newest readings of the fleet in the lookback, newest first."""
    return (readings.where(within_last("event_time", now, lookback))
            .select("vehicle_id", "vehicle_type", "speed", "engine_temp", "fuel_level",
                    F.col("event_time").alias("timestamp"))
            .orderBy(F.desc("timestamp"), F.asc("vehicle_id")).limit(n))


LIVE_STATUS_SQL = _WITH + f"""
SELECT vehicle_id, vehicle_type, speed, engine_temp, fuel_level, {_TS} AS timestamp
FROM readings WHERE {_LAST_5M} ORDER BY event_time DESC, vehicle_id LIMIT 50"""


def speed_by_type(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """Mean, highest and lowest speed per normalised type over the lookback."""
    return (readings.where(within_last("event_time", now, lookback))
            .groupBy(rules.normalized_type().alias("vehicle_type"))
            .agg(F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
                 F.min("speed").alias("min_speed")))


SPEED_BY_TYPE_SQL = _WITH + f"""
SELECT lower(trim(vehicle_type)) AS vehicle_type, avg(speed) AS avg_speed,
       max(speed) AS max_speed, min(speed) AS min_speed
FROM readings WHERE {_LAST_1H} GROUP BY 1"""


def _series(readings: DataFrame, measure: str, start, end, vehicles=None) -> DataFrame:
    rows = keep_vehicles(readings.where(strictly_between("event_time", start, end)), vehicles)
    return (rows.select(F.col("event_time").alias("timestamp"), "vehicle_id", measure)
            .orderBy("timestamp", "vehicle_id"))


def speed_series(readings: DataFrame, start=DEFAULT_RANGE_START, end=DEFAULT_RANGE_END) -> DataFrame:
    """Speed of every reading in the range, oldest first."""
    return _series(readings, "speed", start, end)


SPEED_SERIES_SQL = _WITH + f"""
SELECT {_TS} AS timestamp, vehicle_id, speed FROM readings WHERE {_RANGE}
ORDER BY event_time, vehicle_id"""


def speed_histogram(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """Readings per speed band; empty bands are absent, NULL speed is 90+."""
    return (readings.where(within_last("event_time", now, lookback))
            .groupBy(rules.speed_band().alias("speed_range")).count())


SPEED_HISTOGRAM_SQL = _WITH + f"""
SELECT CASE WHEN speed < 30 THEN '0-30 km/h' WHEN speed < 60 THEN '30-60 km/h'
            WHEN speed < 90 THEN '60-90 km/h' ELSE '90+ km/h' END AS speed_range,
       count(*) AS count
FROM readings WHERE {_LAST_1H} GROUP BY 1"""


def temperature_by_vehicle(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """Mean and highest engine temperature per vehicle over the lookback."""
    return (readings.where(within_last("event_time", now, lookback))
            .groupBy("vehicle_id")
            .agg(F.avg("engine_temp").alias("avg_temp"), F.max("engine_temp").alias("max_temp")))


TEMPERATURE_BY_VEHICLE_SQL = _WITH + f"""
SELECT vehicle_id, avg(engine_temp) AS avg_temp, max(engine_temp) AS max_temp
FROM readings WHERE {_LAST_1H} GROUP BY 1"""


def high_temperature_count(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour",
                           threshold: float = rules.PANEL_TEMP) -> DataFrame:
    """One row: readings above ``threshold`` degrees in the lookback."""
    return (readings.where(within_last("event_time", now, lookback))
            .agg(F.count_if(F.col("engine_temp") > threshold).cast("long").alias("high_temp_alerts")))


HIGH_TEMPERATURE_COUNT_SQL = _WITH + f"""
SELECT count(*) FILTER (WHERE engine_temp > 100) AS high_temp_alerts
FROM readings WHERE {_LAST_1H}"""


def temperature_series(readings: DataFrame, vehicles, start=DEFAULT_RANGE_START,
                       end=DEFAULT_RANGE_END) -> DataFrame:
    """Engine temperature of the chosen vehicles over the range, oldest first.
    ``vehicles`` may be None when ``readings`` are already restricted."""
    return _series(readings, "engine_temp", start, end, vehicles)


TEMPERATURE_SERIES_SQL = _WITH + f"""
SELECT {_TS} AS timestamp, vehicle_id, engine_temp FROM readings
WHERE {_RANGE} AND vehicle_id IN (SELECT vehicle_id FROM vehicle_registry)
ORDER BY event_time, vehicle_id"""


def fuel_gauge(readings: DataFrame, now=DEFAULT_NOW, lookback="5 minutes") -> DataFrame:
    """Fuel level of every reading in the lookback."""
    return (readings.where(within_last("event_time", now, lookback))
            .select("vehicle_id", "fuel_level", F.col("event_time").alias("timestamp")))


FUEL_GAUGE_SQL = _WITH + f"""
SELECT vehicle_id, fuel_level, {_TS} AS timestamp FROM readings WHERE {_LAST_5M}"""


def low_fuel_vehicle_count(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour",
                           threshold: float = rules.PANEL_FUEL) -> DataFrame:
    """One row: distinct vehicles with a reading below ``threshold`` percent."""
    low = F.when(F.col("fuel_level") < threshold, F.col("vehicle_id"))
    return (readings.where(within_last("event_time", now, lookback))
            .agg(F.count_distinct(low).alias("low_fuel_vehicles")))


LOW_FUEL_VEHICLE_COUNT_SQL = _WITH + f"""
SELECT count(DISTINCT vehicle_id) FILTER (WHERE fuel_level < 20) AS low_fuel_vehicles
FROM readings WHERE {_LAST_1H}"""


def fuel_series(readings: DataFrame, start=DEFAULT_RANGE_START, end=DEFAULT_RANGE_END) -> DataFrame:
    """Fuel level (not a rate) of every reading in the range, oldest first."""
    return _series(readings, "fuel_level", start, end)


FUEL_SERIES_SQL = _WITH + f"""
SELECT {_TS} AS timestamp, vehicle_id, fuel_level FROM readings WHERE {_RANGE}
ORDER BY event_time, vehicle_id"""


def efficiency_expression(points: str = "_points", rows: str = "_rows"):
    """Mean score rounded half up to two decimals, in exact integer arithmetic
    over the points total and the reading count; NULL without readings."""
    return F.when(F.col(rows) > 0,
                  F.expr(f"CAST((200 * {points} + {rows}) DIV (2 * {rows}) AS DOUBLE) / 100"))


def efficiency_score(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """One row: mean per-reading score (100 or 70), two decimals."""
    totals = (readings.where(within_last("event_time", now, lookback))
              .agg(F.sum(rules.efficiency_points().cast("long")).alias("_points"),
                   F.count("*").alias("_rows")))
    return totals.select(efficiency_expression().alias("efficiency_score"))


EFFICIENCY_SCORE_SQL = _WITH + f"""
SELECT CAST((200 * sum(CASE WHEN speed BETWEEN 40 AND 80 AND engine_temp < 95
                             AND fuel_level > 20 THEN 100 ELSE 70 END) + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS efficiency_score
FROM readings WHERE {_LAST_1H}"""


def active_vehicles(readings: DataFrame, now=DEFAULT_NOW, lookback="10 minutes") -> DataFrame:
    """One row: distinct vehicles that reported in the lookback."""
    return (readings.where(within_last("event_time", now, lookback))
            .agg(F.count_distinct("vehicle_id").alias("active_vehicles")))


ACTIVE_VEHICLES_SQL = _WITH + f"""
SELECT count(DISTINCT vehicle_id) AS active_vehicles FROM readings WHERE {_LAST_10M}"""


def total_distance(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour",
                   hours_per_reading: float = 0.016667) -> DataFrame:
    """One row: sum of speed times ``hours_per_reading``; NULL without speeds."""
    return (readings.where(within_last("event_time", now, lookback))
            .agg((F.sum("speed") * F.lit(hours_per_reading)).alias("total_km_last_hour")))


TOTAL_DISTANCE_SQL = _WITH + f"""
SELECT sum(speed) * 0.016667 AS total_km_last_hour FROM readings WHERE {_LAST_1H}"""


def recent_locations(readings: DataFrame, now=DEFAULT_NOW, lookback="5 minutes") -> DataFrame:
    """Position and speed of every reading in the lookback."""
    return (readings.where(within_last("event_time", now, lookback))
            .select("vehicle_id", "latitude", "longitude", "speed",
                    F.col("event_time").alias("timestamp")))


RECENT_LOCATIONS_SQL = _WITH + f"""
SELECT vehicle_id, latitude, longitude, speed, {_TS} AS timestamp
FROM readings WHERE {_LAST_5M}"""


def gps_track(readings: DataFrame, vehicle, start=DEFAULT_RANGE_START,
              end=DEFAULT_RANGE_END) -> DataFrame:
    """One vehicle's positions and speed over the range, oldest first.
    ``vehicle`` is an id or a one-row selection DataFrame."""
    rows = keep_vehicles(readings.where(strictly_between("event_time", start, end)), vehicle)
    return (rows.select("latitude", "longitude", "speed", F.col("event_time").alias("timestamp"))
            .orderBy("timestamp"))


BUSIEST_VEHICLE_SQL = """(SELECT vehicle_id FROM vehicle_readings GROUP BY vehicle_id
     ORDER BY count(*) DESC, vehicle_id LIMIT 1)"""

GPS_TRACK_SQL = _WITH + f"""
SELECT latitude, longitude, speed, {_TS} AS timestamp FROM readings
WHERE {_RANGE} AND vehicle_id = {BUSIEST_VEHICLE_SQL}
ORDER BY event_time"""


def critical_alerts(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """Readings past the panel thresholds, labelled by the most urgent alert
    condition ('OK' when they meet none), newest first."""
    selected = ((F.col("engine_temp") > rules.PANEL_TEMP) | (F.col("fuel_level") < rules.PANEL_FUEL)
                | (F.col("speed") > rules.PANEL_SPEED))
    label = rules.first_alert_label(prefixed=True).otherwise("OK")
    return (readings.where(within_last("event_time", now, lookback)).where(selected)
            .select("vehicle_id", label.alias("alert_type"), "engine_temp", "fuel_level", "speed",
                    F.col("event_time").alias("timestamp"))
            .orderBy(F.desc("timestamp"), F.asc("vehicle_id")))


CRITICAL_ALERTS_SQL = _WITH + f"""
SELECT vehicle_id,
       CASE WHEN engine_temp > 110 THEN 'CRITICAL: High Temperature'
            WHEN fuel_level < 10 THEN 'CRITICAL: Low Fuel'
            WHEN speed > 120 THEN 'WARNING: Excessive Speed' ELSE 'OK' END AS alert_type,
       engine_temp, fuel_level, speed, {_TS} AS timestamp
FROM readings
WHERE {_LAST_1H} AND (engine_temp > 100 OR fuel_level < 20 OR speed > 100)
ORDER BY event_time DESC, vehicle_id"""


def alert_counts(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    """Readings per most urgent alert condition; each reading counts once."""
    label = rules.first_alert_label()
    return (readings.where(within_last("event_time", now, lookback))
            .select(label.alias("alert_type")).where(F.col("alert_type").isNotNull())
            .groupBy("alert_type").agg(F.count("*").alias("alert_count")))


ALERT_COUNTS_SQL = _WITH + f"""
SELECT alert_type, count(*) AS alert_count FROM (
  SELECT CASE WHEN engine_temp > 110 THEN 'High Temperature' WHEN fuel_level < 10 THEN 'Low Fuel'
              WHEN speed > 120 THEN 'Excessive Speed' END AS alert_type
  FROM readings WHERE {_LAST_1H}) WHERE alert_type IS NOT NULL GROUP BY 1"""


def hourly_fleet_summary(readings: DataFrame, now=DEFAULT_NOW, lookback="24 hours") -> DataFrame:
    """Readings and mean measures per UTC clock hour, by ascending hour."""
    return (readings.where(within_last("event_time", now, lookback))
            .groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count("*").alias("total_records"), F.avg("speed").alias("avg_speed"),
                 F.avg("engine_temp").alias("avg_temp"), F.avg("fuel_level").alias("avg_fuel"))
            .orderBy("hour"))


HOURLY_FLEET_SUMMARY_SQL = _WITH + f"""
SELECT date_trunc('hour', {_TS}) AS hour, count(*) AS total_records, avg(speed) AS avg_speed,
       avg(engine_temp) AS avg_temp, avg(fuel_level) AS avg_fuel
FROM readings WHERE {_LAST_24H} GROUP BY 1 ORDER BY 1"""


def peak_hours(readings: DataFrame, now=DEFAULT_NOW, lookback="24 hours") -> DataFrame:
    """Readings and mean speed per UTC hour of day, by ascending hour."""
    return (readings.where(within_last("event_time", now, lookback))
            .groupBy(F.hour("event_time").alias("hour_of_day"))
            .agg(F.count("*").alias("activity_count"), F.avg("speed").alias("avg_speed"))
            .orderBy("hour_of_day"))


PEAK_HOURS_SQL = _WITH + f"""
SELECT CAST(hour({_TS}) AS INTEGER) AS hour_of_day, count(*) AS activity_count,
       avg(speed) AS avg_speed
FROM readings WHERE {_LAST_24H} GROUP BY 1 ORDER BY 1"""
