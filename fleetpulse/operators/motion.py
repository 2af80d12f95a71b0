"""Movement and consumption along each vehicle's sequence of readings.

A *segment* joins two consecutive readings of one vehicle by event time. Its
distance is the earlier reading's speed times the elapsed hours (or the
great-circle distance between the two fixes); a segment longer than
``max_gap`` is a break in reporting and counts as 0 km. Segments are dated by
their later reading. Pairing uses ``sequence.with_previous``, which never puts
all of one vehicle's readings into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.geo import has_fix, haversine_km, micro_degrees
from fleetpulse.functions.time import (bucket_index_start, bucket_start, micros_between, to_micros)
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.selection import newest
from fleetpulse.operators.sequence import merge_runs, select_sliced, with_previous

_WITH = f"WITH readings AS ({CURRENT_READINGS_SQL})\n"
_TS = "timezone('UTC', event_time)"
_HOUR_US = 3_600_000_000


def gap_micros() -> Column:
    return micros_between(F.col("event_time"), F.col("prev_event_time"))


def within_gap(max_gap) -> Column:
    """A previous reading exists and lies at most ``max_gap`` before."""
    return F.col("prev_event_time").isNotNull() & (gap_micros() <= F.lit(to_micros(max_gap)))


def speed_km(max_gap="1 hour") -> Column:
    """Earlier speed times elapsed hours; 0 without a previous reading, with a
    NULL earlier speed or across a gap longer than ``max_gap``."""
    km = F.col("prev_speed") * (gap_micros() / F.lit(float(_HOUR_US)))
    return F.when(within_gap(max_gap) & F.col("prev_speed").isNotNull(), km).otherwise(F.lit(0.0))


def fuel_drop(max_gap="1 hour") -> Column:
    """Fuel used over a segment (drops only) in percentage points; NULL for a
    segment with an unknown level or too long."""
    drop = F.col("prev_fuel_level") - F.col("fuel_level")
    return F.when(within_gap(max_gap) & drop.isNotNull(), F.greatest(drop, F.lit(0.0)))


def gps_km(max_gap="1 hour") -> Column:
    """Great-circle km between the two fixes; 0 when either is missing."""
    km = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                      F.col("latitude"), F.col("longitude"))
    ok = (within_gap(max_gap) & has_fix(F.col("prev_latitude"), F.col("prev_longitude"))
          & has_fix(F.col("latitude"), F.col("longitude")))
    return F.when(ok, km).otherwise(F.lit(0.0))


def segment_distance(readings: DataFrame, method: str = "speed", max_gap="1 hour",
                     split="1 hour") -> DataFrame:
    """Per reading, km travelled since the vehicle's previous reading; never
    negative (a negative speed reading counts as standing still)."""
    if method == "speed":
        seq = with_previous(select_sliced(readings, "vehicle_id", "event_time", "speed"), ["speed"],
                            split=split)
        km = F.greatest(speed_km(max_gap), F.lit(0.0))
    elif method == "gps":
        seq = with_previous(select_sliced(readings, "vehicle_id", "event_time", "latitude", "longitude"),
                            ["latitude", "longitude"], split=split)
        km = gps_km(max_gap)
    else:
        raise ValueError(f"unknown method {method!r}")
    return seq.select("vehicle_id", F.col("event_time").alias("timestamp"), km.alias("distance_km"))


_SEGMENTS_SQL = _WITH + """, seg AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(speed) OVER w AS prev_speed,
         lag(fuel_level) OVER w AS prev_fuel,
         epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap_us
  FROM readings WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time))
"""
_SEGMENT_KM_SQL = """CASE WHEN prev_time IS NULL OR gap_us > 3600000000 OR prev_speed IS NULL
     THEN 0.0 ELSE prev_speed * (gap_us / 3600000000.0) END"""
_DROP_SQL = """CASE WHEN prev_time IS NOT NULL AND gap_us <= 3600000000 AND prev_fuel IS NOT NULL
     AND fuel_level IS NOT NULL THEN greatest(prev_fuel - fuel_level, 0.0) END"""
DISTANCE_SUM_SQL = f"sum({_SEGMENT_KM_SQL})"
FUEL_USED_SUM_SQL = f"coalesce(sum({_DROP_SQL}), 0.0)"

SEGMENT_DISTANCE_SQL = _SEGMENTS_SQL + f"""
SELECT vehicle_id, {_TS} AS timestamp, greatest({_SEGMENT_KM_SQL}, 0.0) AS distance_km FROM seg"""


def fuel_consumption(readings: DataFrame, bucket="1 day", max_gap="1 hour",
                     split="1 hour") -> DataFrame:
    """Fuel used (drops only, refuels ignored) and km per vehicle and bucket,
    over segments no longer than ``max_gap``; and fuel per 100 km."""
    seq = with_previous(select_sliced(readings, "vehicle_id", "event_time", "speed", "fuel_level"),
                        ["speed", "fuel_level"], split=split)
    segments = seq.where(within_gap(max_gap)).select(
        "vehicle_id", bucket_start("event_time", bucket).alias("bucket_start"),
        fuel_drop(max_gap).alias("_drop"), speed_km(max_gap).alias("_km"))
    totals = (segments.groupBy("vehicle_id", "bucket_start")
              .agg(F.coalesce(F.sum("_drop"), F.lit(0.0)).alias("fuel_used"),
                   F.sum("_km").alias("distance_km")))
    per_100 = F.when(F.col("distance_km") != 0,
                     F.col("fuel_used") / F.col("distance_km") * F.lit(100.0))
    return totals.select("vehicle_id", "bucket_start", "fuel_used", "distance_km",
                         per_100.alias("fuel_per_100km"))


FUEL_CONSUMPTION_SQL = _SEGMENTS_SQL + f"""
SELECT vehicle_id, bucket_start, fuel_used, distance_km,
       CASE WHEN distance_km <> 0 THEN fuel_used / distance_km * 100.0 END AS fuel_per_100km
FROM (SELECT vehicle_id, date_trunc('day', {_TS}) AS bucket_start,
             {FUEL_USED_SUM_SQL} AS fuel_used, {DISTANCE_SUM_SQL} AS distance_km
      FROM seg WHERE prev_time IS NOT NULL AND gap_us <= 3600000000 GROUP BY 1, 2)"""


def refuel_events(readings: DataFrame, min_rise: float = 20.0, split="1 hour") -> DataFrame:
    """Rises of at least ``min_rise`` points between consecutive readings with
    a known fuel level."""
    known = select_sliced(
        readings.where(F.col("fuel_level").isNotNull()), "vehicle_id", "event_time", "fuel_level")
    seq = with_previous(known, ["fuel_level"], split=split)
    rise = F.col("fuel_level") - F.col("prev_fuel_level")
    return (seq.where(rise >= F.lit(float(min_rise)))
            .select("vehicle_id", F.col("event_time").alias("timestamp"),
                    F.col("prev_fuel_level").alias("fuel_before"),
                    F.col("fuel_level").alias("fuel_after"), rise.alias("rise")))


REFUEL_EVENTS_SQL = _WITH + f"""
SELECT vehicle_id, timestamp, fuel_before, fuel_after, rise FROM (
  SELECT vehicle_id, {_TS} AS timestamp, lag(fuel_level) OVER w AS fuel_before,
         fuel_level AS fuel_after, fuel_level - lag(fuel_level) OVER w AS rise
  FROM readings WHERE fuel_level IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time))
WHERE rise >= 20"""


def interpolate_positions(readings: DataFrame, step="1 minute", max_gap="1 hour",
                          split="1 hour") -> DataFrame:
    """Each track resampled to the epoch-aligned ``step`` grid: for consecutive
    fixes a, b no more than ``max_gap`` apart, every grid time a <= g < b gets
    the position linearly between them."""
    fixes = select_sliced(
        readings.where(has_fix(F.col("latitude"), F.col("longitude"))), "vehicle_id", "event_time", "latitude", "longitude")
    seq = with_previous(fixes, ["latitude", "longitude"], split=split).where(within_gap(max_gap))
    step_us = to_micros(step)
    a_us = F.unix_micros("prev_event_time")
    b_us = F.unix_micros("event_time")
    first = F.expr(f"-(floor(-unix_micros(prev_event_time) / {step_us}))").cast("long")
    last = (F.expr(f"-(floor(-unix_micros(event_time) / {step_us}))").cast("long") - F.lit(1))
    grid = F.when(first <= last, F.sequence(first, last, F.lit(1).cast("long"))).otherwise(
        F.array().cast("array<long>"))
    points = seq.select("vehicle_id", "prev_event_time", "event_time", "prev_latitude",
                        "prev_longitude", "latitude", "longitude",
                        F.explode(grid).alias("_g"))
    g_us = F.col("_g") * F.lit(step_us)
    frac = (g_us - a_us) / (b_us - a_us)
    return points.select(
        "vehicle_id", F.timestamp_micros(g_us).alias("grid_time"),
        (F.col("prev_latitude") + (F.col("latitude") - F.col("prev_latitude")) * frac).alias("latitude"),
        (F.col("prev_longitude") + (F.col("longitude") - F.col("prev_longitude")) * frac).alias("longitude"))


INTERPOLATE_POSITIONS_SQL = _WITH + """, fixes AS (
  SELECT vehicle_id, event_time, latitude, longitude FROM readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)),
seg AS (
  SELECT vehicle_id, epoch_us(lag(event_time) OVER w) AS a, epoch_us(event_time) AS b,
         lag(latitude) OVER w AS alat, lag(longitude) OVER w AS alon,
         latitude AS blat, longitude AS blon
  FROM fixes WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)),
grid AS (
  SELECT *, unnest(generate_series(CAST(ceil(a / 60000000.0) AS BIGINT),
                                   CAST(ceil(b / 60000000.0) AS BIGINT) - 1)) AS g
  FROM seg WHERE a IS NOT NULL AND b - a <= 3600000000)
SELECT vehicle_id, make_timestamp(g * 60000000) AS grid_time,
       alat + (blat - alat) * ((g * 60000000 - a) / (b - a)) AS latitude,
       alon + (blon - alon) * ((g * 60000000 - a) / (b - a)) AS longitude
FROM grid"""


def location_clusters(readings: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Latest usable position of each vehicle, grouped into grid cells of
    ``cell_deg`` degrees (computed on whole micro-degrees)."""
    fixes = readings.where(has_fix(F.col("latitude"), F.col("longitude")))
    latest = newest(fixes.select("vehicle_id", "event_time", "latitude", "longitude"), 1)
    cell = int(round(cell_deg * 1_000_000))

    def cell_of(column: str) -> Column:
        return F.floor(micro_degrees(F.col(column)) / F.lit(cell)).cast("long")

    return (latest.groupBy(cell_of("latitude").alias("cell_lat"), cell_of("longitude").alias("cell_lon"))
            .agg(F.count("*").alias("vehicle_count"), F.avg("latitude").alias("center_lat"),
                 F.avg("longitude").alias("center_lon")))


LOCATION_CLUSTERS_SQL = _WITH + f""", latest AS (
  SELECT * FROM readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC) = 1)
SELECT CAST(floor(CAST(round(latitude * 1000000) AS BIGINT) / 10000) AS BIGINT) AS cell_lat,
       CAST(floor(CAST(round(longitude * 1000000) AS BIGINT) / 10000) AS BIGINT) AS cell_lon,
       count(*) AS vehicle_count, avg(latitude) AS center_lat,
       avg(longitude) AS center_lon
FROM latest GROUP BY 1, 2"""


def maintenance_schedule(readings: DataFrame, interval_km: int = 10000,
                         warn_km: int = 1000) -> DataFrame:
    """Latest odometer per vehicle, the next multiple of ``interval_km`` above
    it, km left, and whether that is at most ``warn_km``."""
    known = readings.where(F.col("odometer").isNotNull()).select("vehicle_id", "event_time", "odometer")
    latest = newest(known, 1)
    odo = F.col("odometer").cast("long")
    next_mark = odo - F.pmod(odo, F.lit(int(interval_km))) + F.lit(int(interval_km))
    return latest.select(
        "vehicle_id", F.col("odometer").alias("latest_odometer"),
        next_mark.alias("next_service_km"), (next_mark - odo).alias("km_left"),
        ((next_mark - odo) <= F.lit(int(warn_km))).alias("due_soon"))


MAINTENANCE_SCHEDULE_SQL = _WITH + """, latest AS (
  SELECT * FROM readings WHERE odometer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC) = 1)
SELECT vehicle_id, odometer AS latest_odometer,
       CAST((floor(odometer / 10000) + 1) * 10000 AS BIGINT) AS next_service_km,
       CAST((floor(odometer / 10000) + 1) * 10000 - odometer AS BIGINT) AS km_left,
       (floor(odometer / 10000) + 1) * 10000 - odometer <= 1000 AS due_soon
FROM latest"""


def vehicle_metrics_hourly(readings: DataFrame, max_gap="1 hour") -> DataFrame:
    """Hourly per-vehicle statistics with the distance of segments ending in
    the hour (a negative speed counts as standing still)."""
    cols = ["vehicle_id", "event_time", "speed", "engine_temp", "fuel_level"]
    seq = with_previous(select_sliced(readings, *cols), ["speed"], split="1 hour")
    return (seq.groupBy("vehicle_id", "_slice")
            .agg(F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
                 F.min("speed").alias("min_speed"), F.avg("engine_temp").alias("avg_engine_temp"),
                 F.max("engine_temp").alias("max_engine_temp"),
                 F.avg("fuel_level").alias("avg_fuel_level"),
                 F.min("fuel_level").alias("min_fuel_level"),
                 F.sum(F.greatest(speed_km(max_gap), F.lit(0.0))).alias("distance_traveled"),
                 F.count("*").alias("total_records"))
            .select("vehicle_id", bucket_index_start(F.col("_slice"), "1 hour").alias("hour"),
                    "avg_speed", "max_speed", "min_speed", "avg_engine_temp", "max_engine_temp",
                    "avg_fuel_level", "min_fuel_level", "distance_traveled", "total_records"))


VEHICLE_METRICS_HOURLY_SQL = _SEGMENTS_SQL + f"""
SELECT vehicle_id, date_trunc('hour', {_TS}) AS hour, avg(speed) AS avg_speed,
       max(speed) AS max_speed, min(speed) AS min_speed, avg(engine_temp) AS avg_engine_temp,
       max(engine_temp) AS max_engine_temp, avg(fuel_level) AS avg_fuel_level,
       min(fuel_level) AS min_fuel_level, sum(greatest({_SEGMENT_KM_SQL}, 0.0)) AS distance_traveled,
       count(*) AS total_records
FROM seg GROUP BY 1, 2"""


def vehicle_trips(readings: DataFrame, max_gap="1 hour", split="1 hour") -> DataFrame:
    """Trips: a vehicle's readings split wherever reporting pauses for longer
    than ``max_gap``. One row per trip with its first and last reading time,
    readings, km and fuel used (segments inside the trip), top and mean speed."""
    cols = ["vehicle_id", "event_time", "speed", "fuel_level"]
    seq = with_previous(select_sliced(readings, *cols), ["speed", "fuel_level"], split=split)
    trips = merge_runs(
        seq, starts=~within_gap(max_gap),
        pieces=[F.max("event_time").alias("_last"), F.count("*").alias("_n"),
                F.sum(speed_km(max_gap)).alias("_km"), F.sum(fuel_drop(max_gap)).alias("_drop"),
                F.max("speed").alias("_max"), F.sum("speed").alias("_sum"), F.count("speed").alias("_cnt")],
        totals=[F.max("_last").alias("trip_end"), F.sum("_n").alias("readings"),
                F.sum("_km").alias("distance_km"),
                F.coalesce(F.sum("_drop"), F.lit(0.0)).alias("fuel_used"),
                F.max("_max").alias("max_speed"), (F.sum("_sum") / F.sum("_cnt")).alias("avg_speed")])
    return trips.select("vehicle_id", F.col("run_start").alias("trip_start"), "trip_end", "readings",
                        "distance_km", "fuel_used", "max_speed", "avg_speed")


VEHICLE_TRIPS_SQL = _SEGMENTS_SQL + f""", flagged AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR gap_us > 3600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip_no
  FROM seg)
SELECT vehicle_id, timezone('UTC', min(event_time)) AS trip_start,
       timezone('UTC', max(event_time)) AS trip_end, count(*) AS readings,
       {DISTANCE_SUM_SQL} AS distance_km, {FUEL_USED_SUM_SQL} AS fuel_used,
       max(speed) AS max_speed, avg(speed) AS avg_speed
FROM flagged GROUP BY vehicle_id, trip_no"""


def odometer_anomalies(readings: DataFrame, max_speed_kmh: float = 200.0, tolerance_km: float = 1.0,
                       split="1 hour") -> DataFrame:
    """Odometer readings that run backwards or advance further than
    ``max_speed_kmh`` allows over the time since the vehicle's previous
    reading with an odometer (plus ``tolerance_km`` for whole-km rounding)."""
    known = select_sliced(readings.where(F.col("odometer").isNotNull()), "vehicle_id", "event_time", "odometer")
    seq = with_previous(known, ["odometer"], split=split)
    delta = (F.col("odometer") - F.col("prev_odometer")).cast("long")
    hours = gap_micros() / F.lit(float(_HOUR_US))
    allowed = F.lit(float(max_speed_kmh)) * hours + F.lit(float(tolerance_km))
    kind = F.when(delta < 0, "backwards").when(delta > allowed, "jump")
    return (seq.where(F.col("prev_odometer").isNotNull())
            .select("vehicle_id", F.col("event_time").alias("timestamp"),
                    F.col("prev_odometer").alias("previous_odometer"), "odometer",
                    delta.alias("delta_km"), hours.alias("elapsed_hours"), kind.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


ODOMETER_ANOMALIES_SQL = _WITH + f"""
SELECT vehicle_id, timestamp, previous_odometer, odometer, delta_km, elapsed_hours, anomaly FROM (
  SELECT vehicle_id, {_TS} AS timestamp, previous_odometer, odometer,
         CAST(odometer - previous_odometer AS BIGINT) AS delta_km, hours AS elapsed_hours,
         CASE WHEN odometer - previous_odometer < 0 THEN 'backwards'
              WHEN odometer - previous_odometer > 200.0 * hours + 1.0 THEN 'jump' END AS anomaly
  FROM (SELECT vehicle_id, event_time, odometer, lag(odometer) OVER w AS previous_odometer,
               (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3600000000.0 AS hours
        FROM readings WHERE odometer IS NOT NULL
        WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time))
  WHERE previous_odometer IS NOT NULL)
WHERE anomaly IS NOT NULL"""
