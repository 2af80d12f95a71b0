"""Newest-N and latest-value panels for chosen vehicles.

"Latest" means the greatest event time, never the latest landed: a reading
that arrives late cannot replace a newer one. Limits apply per vehicle (see
``selection.newest``). Some panels filter before limiting (an old hot reading
is still found) and some limit before filtering (only the newest readings are
inspected); the two orders are kept distinct.

The DuckDB statements check the panels with the registry as the selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.selection import keep_vehicles, newest

_CHOSEN = "vehicle_id IN (SELECT vehicle_id FROM vehicle_registry)"
_TS = "timezone('UTC', event_time)"


def _newest_sql(n: int, where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return f"""WITH readings AS ({CURRENT_READINGS_SQL}),
newest AS (SELECT * FROM readings WHERE {_CHOSEN}{extra}
           QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC) <= {n})
"""


def _latest(readings: DataFrame, vehicles, columns) -> DataFrame:
    return (newest(readings, 1, vehicles)
            .select("vehicle_id", *columns))


def latest_status(readings: DataFrame, vehicles) -> DataFrame:
    """Per chosen vehicle: speed, temperature, fuel and time of its newest reading."""
    return _latest(readings, vehicles, ["speed", "engine_temp", "fuel_level",
                                        F.col("event_time").alias("timestamp")])


LATEST_STATUS_SQL = _newest_sql(1) + f"""
SELECT vehicle_id, speed, engine_temp, fuel_level, {_TS} AS timestamp FROM newest"""


def hot_readings(readings: DataFrame, vehicles, n: int = 10, threshold: float = 100.0) -> DataFrame:
    """Per chosen vehicle, its ``n`` newest readings above ``threshold`` degrees."""
    hot = readings.where(F.col("engine_temp") > threshold)
    return (newest(hot, n, vehicles)
            .select("vehicle_id", "engine_temp", F.col("event_time").alias("timestamp")))


HOT_READINGS_SQL = _newest_sql(10, "engine_temp > 100") + f"""
SELECT vehicle_id, engine_temp, {_TS} AS timestamp FROM newest"""


def low_fuel_readings(readings: DataFrame, vehicles, n: int = 10, threshold: float = 20.0) -> DataFrame:
    """Per chosen vehicle, its ``n`` newest readings below ``threshold`` percent."""
    low = readings.where(F.col("fuel_level") < threshold)
    return (newest(low, n, vehicles)
            .select("vehicle_id", "fuel_level", F.col("event_time").alias("timestamp")))


LOW_FUEL_READINGS_SQL = _newest_sql(10, "fuel_level < 20") + f"""
SELECT vehicle_id, fuel_level, {_TS} AS timestamp FROM newest"""


def _history(readings: DataFrame, vehicles, n: int, measure: str) -> DataFrame:
    return (newest(readings, n, vehicles)
            .select(F.col("event_time").alias("timestamp"), measure, "vehicle_id"))


def speed_comparison(readings: DataFrame, vehicles, n: int = 100) -> DataFrame:
    """Each chosen vehicle's ``n`` newest speeds."""
    return _history(readings, vehicles, n, "speed")


SPEED_COMPARISON_SQL = _newest_sql(100) + f"""
SELECT {_TS} AS timestamp, speed, vehicle_id FROM newest"""


def recent_speeding(readings: DataFrame, vehicles, n: int = 20, threshold: float = 100.0) -> DataFrame:
    """Readings above ``threshold`` km/h among each vehicle's ``n`` newest."""
    return (newest(readings, n, vehicles).where(F.col("speed") > threshold)
            .select("vehicle_id", "speed", F.col("event_time").alias("timestamp")))


RECENT_SPEEDING_SQL = _newest_sql(20) + f"""
SELECT vehicle_id, speed, {_TS} AS timestamp FROM newest WHERE speed > 100"""


def temperature_trend(readings: DataFrame, vehicles, n: int = 100) -> DataFrame:
    """Each chosen vehicle's ``n`` newest engine temperatures."""
    return _history(readings, vehicles, n, "engine_temp")


TEMPERATURE_TREND_SQL = _newest_sql(100) + f"""
SELECT {_TS} AS timestamp, engine_temp, vehicle_id FROM newest"""


def recent_overheating(readings: DataFrame, vehicles, n: int = 30, threshold: float = 110.0) -> DataFrame:
    """Readings above ``threshold`` degrees among each vehicle's ``n`` newest."""
    return (newest(readings, n, vehicles).where(F.col("engine_temp") > threshold)
            .select("vehicle_id", "engine_temp", F.col("event_time").alias("timestamp")))


RECENT_OVERHEATING_SQL = _newest_sql(30) + f"""
SELECT vehicle_id, engine_temp, {_TS} AS timestamp FROM newest WHERE engine_temp > 110"""


def latest_fuel(readings: DataFrame, vehicles) -> DataFrame:
    """Per chosen vehicle: fuel level and time of its newest reading."""
    return _latest(readings, vehicles, ["fuel_level", F.col("event_time").alias("timestamp")])


LATEST_FUEL_SQL = _newest_sql(1) + f"""
SELECT vehicle_id, fuel_level, {_TS} AS timestamp FROM newest"""


def fuel_trend(readings: DataFrame, vehicles, n: int = 100) -> DataFrame:
    """Each chosen vehicle's ``n`` newest fuel levels."""
    return _history(readings, vehicles, n, "fuel_level")


FUEL_TREND_SQL = _newest_sql(100) + f"""
SELECT {_TS} AS timestamp, fuel_level, vehicle_id FROM newest"""


def latest_locations(readings: DataFrame, vehicles) -> DataFrame:
    """Per chosen vehicle: position and speed of its newest reading, taken
    together from that one reading."""
    return _latest(readings, vehicles, ["latitude", "longitude", "speed"])


LATEST_LOCATIONS_SQL = _newest_sql(1) + """
SELECT vehicle_id, latitude, longitude, speed FROM newest"""


def recent_route(readings: DataFrame, vehicle, n: int = 50) -> DataFrame:
    """One vehicle's ``n`` newest fixes, newest first."""
    chosen = keep_vehicles(readings, vehicle)
    return (chosen.select(F.col("event_time").alias("timestamp"), "latitude", "longitude", "speed")
            .orderBy(F.desc("timestamp")).limit(n))


RECENT_ROUTE_SQL = f"""WITH readings AS ({CURRENT_READINGS_SQL})
SELECT {_TS} AS timestamp, latitude, longitude, speed FROM readings
WHERE vehicle_id = (SELECT vehicle_id FROM vehicle_readings GROUP BY vehicle_id
                    ORDER BY count(*) DESC, vehicle_id LIMIT 1)
ORDER BY event_time DESC LIMIT 50"""


def recent_speed_stats(readings: DataFrame, vehicles, n: int = 100) -> DataFrame:
    """Mean, highest and lowest speed over each chosen vehicle's ``n`` newest readings."""
    return (newest(readings, n, vehicles).groupBy("vehicle_id")
            .agg(F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
                 F.min("speed").alias("min_speed")))


RECENT_SPEED_STATS_SQL = _newest_sql(100) + f"""
SELECT vehicle_id, avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed
FROM newest GROUP BY vehicle_id"""


def pearson(x: str, y: str) -> Column:
    """Pearson coefficient, clamped to [-1, 1]; NULL for fewer than two pairs
    or a constant variable."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def speed_temperature_correlation(readings: DataFrame, vehicles, n: int = 50) -> DataFrame:
    """One row: Pearson correlation of speed and engine temperature over the
    chosen vehicles' ``n`` newest readings, pooled."""
    pairs = (newest(readings, n, vehicles)
             .where(F.col("speed").isNotNull() & F.col("engine_temp").isNotNull()))
    return pairs.agg(pearson("speed", "engine_temp").alias("correlation"))


SPEED_TEMPERATURE_CORRELATION_SQL = _newest_sql(50) + """
SELECT CASE WHEN min(speed) < max(speed) AND min(engine_temp) < max(engine_temp)
            THEN greatest(-1.0, least(1.0, corr(speed, engine_temp))) END AS correlation
FROM newest WHERE speed IS NOT NULL AND engine_temp IS NOT NULL"""
