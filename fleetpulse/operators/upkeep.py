"""Wear and service: excess fuel, engines that slowly run hotter, and service dates.

All three follow a vehicle through its whole history, but none puts the readings
of one vehicle into one task: they are reduced within each hour first, and only
one row per hour crosses hour boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.motion import fuel_drop, gap_micros, within_gap
from fleetpulse.operators.sequence import SLICE_COLUMN, merge_runs, select_sliced, with_previous
from fleetpulse.session import materialize

_WITH = f"WITH readings AS ({CURRENT_READINGS_SQL})\n"
DAY_US = 86_400_000_000
#: Slopes that one step of the service forecast holds in memory.
SLOPES = 2_000_000


def excess_fuel_report(readings: DataFrame, registry: DataFrame, max_gap="1 hour") -> DataFrame:
    """Fuel used by each registered vehicle beside what its consumption rate
    (percent of tank per km) predicts for the distance driven.

    Only segments with known fuel levels at both ends and a known speed count,
    so that fuel and distance cover the same stretches of time."""
    seq = with_previous(select_sliced(readings, "vehicle_id", "event_time", "speed", "fuel_level"), ["speed", "fuel_level"])
    used = fuel_drop(max_gap)
    km = F.greatest("prev_speed", F.lit(0.0)) * gap_micros() / F.lit(3_600_000_000.0)
    totals = (seq.where(within_gap(max_gap) & used.isNotNull() & F.col("prev_speed").isNotNull())
              .groupBy("vehicle_id").agg(F.sum(km).alias("distance_km"), F.sum(used).alias("fuel_used")))
    expected = F.col("distance_km") * F.col("fuel_consumption_rate")
    return (totals.join(registry.select("vehicle_id", "vehicle_type", "fuel_consumption_rate"), "vehicle_id")
            .select("vehicle_id", "vehicle_type", "distance_km", "fuel_used", expected.alias("expected_fuel"),
                    (F.col("fuel_used") - expected).alias("excess_fuel")))


EXCESS_FUEL_SQL = _WITH + """, seg AS (
  SELECT vehicle_id, lag(speed) OVER w AS speed, lag(fuel_level) OVER w - fuel_level AS used,
         epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS us
  FROM readings WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)),
total AS (
  SELECT vehicle_id, sum(greatest(speed, 0) * us / 3600000000.0) AS distance_km, sum(greatest(used, 0)) AS fuel_used
  FROM seg WHERE us <= 3600000000 AND speed IS NOT NULL AND used IS NOT NULL GROUP BY vehicle_id)
SELECT vehicle_id, g.vehicle_type, distance_km, fuel_used, distance_km * fuel_consumption_rate AS expected_fuel,
       fuel_used - distance_km * fuel_consumption_rate AS excess_fuel
FROM total JOIN vehicle_registry g USING (vehicle_id)"""


def engine_temperature_drift(readings: DataFrame, registry: DataFrame, slack: float = 1.0, threshold: float = 60.0,
                             noise: float = 2.5) -> DataFrame:
    """Stretches in which an engine ran hotter than its speed explains for so
    long that the excess, less ``slack`` per reading, added up to ``threshold``.

    The score of a reading is the larger of 0 and the last score plus the
    excess less the slack. With P the running sum within an hour, and s the
    score that the hour began with, it is the larger of s + P and P less the
    least P so far. An hour thus passes on two numbers, and the score at its
    end follows from running sums and maxima over the vehicle's hours.

    ``readings`` come from ``sliced_readings``.
    """
    attributes = registry.where("max_speed > 0").select("vehicle_id", "base_engine_temp", "max_speed")
    normal = F.col("base_engine_temp") + 20 * F.col("speed") / F.col("max_speed") + noise
    used = (readings.where(F.col("speed").isNotNull() & F.col("engine_temp").isNotNull()).join(attributes, "vehicle_id")
            .select("vehicle_id", SLICE_COLUMN, "event_time", (F.col("engine_temp") - normal - slack).alias("_excess")))
    in_hour = Window.partitionBy("vehicle_id", SLICE_COLUMN).orderBy("event_time")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    summed = (used.withColumn("_sum", F.sum("_excess").over(in_hour.rowsBetween(*so_far)))
              .withColumn("_above", F.col("_sum") - F.min("_sum").over(in_hour.rowsBetween(*so_far))).drop("_excess"))
    summed = materialize(summed)

    hours = Window.partitionBy("vehicle_id").orderBy(SLICE_COLUMN)
    at_end = (summed.groupBy("vehicle_id", SLICE_COLUMN)
              .agg(F.max_by("_sum", "event_time").alias("_sum"), F.max_by("_above", "event_time").alias("_above"))
              .withColumn("_total", F.sum("_sum").over(hours.rowsBetween(*so_far)))
              .withColumn("_ends", F.col("_total") + F.greatest(F.lit(0.0), F.max(F.col("_above") - F.col("_total")).over(hours.rowsBetween(*so_far)))))
    begins = at_end.select("vehicle_id", SLICE_COLUMN, F.coalesce(F.lag("_ends").over(hours), F.lit(0.0)).alias("_begins"))

    scored = (summed.join(begins, ["vehicle_id", SLICE_COLUMN])
              .withColumn("_score", F.greatest(F.col("_begins") + F.col("_sum"), F.col("_above")))
              .withColumn("_before", F.coalesce(F.lag("_score").over(in_hour), "_begins")))
    over = F.when(F.col("_score") > threshold, F.col("event_time"))
    drifts = merge_runs(scored.where("_score > 0"), F.col("_before") <= 0,
                        pieces=[F.min(over).alias("_detected"), F.max("event_time").alias("_ended"), F.max("_score").alias("_peak")],
                        totals=[F.min("_detected").alias("detected_at"), F.max("_ended").alias("ended_at"), F.max("_peak").alias("peak_score")])
    return (drifts.where(F.col("peak_score") > threshold)
            .select("vehicle_id", F.col("run_start").alias("started_at"), "detected_at", "ended_at", "peak_score"))


def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """The exact median of the slopes between all pairs of points, for rising ``x``.

    Memory stays bounded: slopes are made a block at a time, and only those
    near the middle, as a sample of pairs shows it, are kept.
    """
    n = len(x)
    pairs = n * (n - 1) // 2
    step = max(1, SLOPES // n)

    def blocks():
        for start in range(0, n - 1, step):
            rows, columns = np.arange(start, min(start + step, n - 1))[:, None], np.arange(start + 1, n)[None, :]
            later = columns > rows
            yield ((y[columns] - y[rows]) / np.where(later, x[columns] - x[rows], 1))[later]

    low, high, margin = -np.inf, np.inf, 0.002
    if pairs > SLOPES:
        first, second = np.random.default_rng(0).integers(0, n, (2, SLOPES // 4))
        kept = first != second
        sample = (y[second] - y[first])[kept] / (x[second] - x[first])[kept]
    while True:
        if pairs > SLOPES:
            low, high = np.quantile(sample, [max(0, 0.5 - margin), min(1, 0.5 + margin)]) if margin < 0.5 else (-np.inf, np.inf)
        below, middle = 0, []
        for slopes in blocks():
            below += int((slopes < low).sum())
            middle.append(slopes[(slopes >= low) & (slopes <= high)])
        middle = np.concatenate(middle)
        ranks = (pairs - 1) // 2 - below, pairs // 2 - below
        if ranks[0] >= 0 and ranks[1] < len(middle):
            middle = np.partition(middle, ranks)
            return float((middle[ranks[0]] + middle[ranks[1]]) / 2)
        margin *= 8


def _fits(points: pa.Array) -> pa.Array:
    """Daily rate, and odometer at the last point, of each vehicle's list of points."""
    rates, fitted = [], []
    for vehicle in points:
        days = vehicle.values.field("event_time").cast(pa.int64()).to_numpy() / DAY_US
        km = vehicle.values.field("odometer").to_numpy().astype(float)
        rates.append(median_slope(days, km))
        fitted.append(float(np.median(km + rates[-1] * (days[-1] - days))))
    return pa.StructArray.from_arrays([pa.array(rates, pa.float64()), pa.array(fitted, pa.float64())], ["rate", "km"])


def service_forecast(readings: DataFrame, interval_km: int = 10_000) -> DataFrame:
    """When each vehicle reaches its next service mark, at its usual daily distance.

    The rate is the median slope between all pairs of a vehicle's hourly
    odometer readings, and the current odometer the median of what all of them
    predict, so single faulty readings change neither much. ``days_left``
    counts from ``measured_at``, the last reading; it is null for vehicles that
    don't move forward.

    ``readings`` come from ``sliced_readings``. A task holds one odometer value
    per hour of a vehicle's history.
    """
    point = F.struct("event_time", "odometer")
    hourly = (readings.where(F.col("odometer").isNotNull()).groupBy("vehicle_id", SLICE_COLUMN)
              .agg(F.max("event_time").alias("event_time"), F.max_by("odometer", "event_time").alias("odometer")))
    points = hourly.groupBy("vehicle_id").agg(F.sort_array(F.collect_list(point)).alias("points")).where(F.size("points") > 1)
    fit = F.arrow_udf(_fits, "struct<rate: double, km: double>")
    fitted = points.select("vehicle_id", F.element_at("points", -1)["event_time"].alias("measured_at"),
                           fit(F.transform("points", lambda p: F.struct(F.unix_micros(p["event_time"]).alias("event_time"), p["odometer"].alias("odometer")))).alias("fit"))
    rows = fitted.select("vehicle_id", "measured_at", F.col("fit.rate").alias("km_per_day"), F.round("fit.km", 3).alias("fitted_km"))
    mark = ((F.floor(F.col("fitted_km") / interval_km) + 1) * interval_km).cast("long")
    return (rows.withColumn("next_service_km", mark)
            .withColumn("days_left", F.when(F.col("km_per_day") > 0, (F.col("next_service_km") - F.col("fitted_km")) / F.col("km_per_day"))))


SERVICE_FORECAST_SQL = _WITH + """, points AS (
  SELECT vehicle_id, event_time, epoch_us(event_time) / 86400000000.0 AS day, odometer FROM readings WHERE odometer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, epoch_us(event_time) // 3600000000 ORDER BY event_time DESC) = 1),
rates AS (
  SELECT vehicle_id, max(b.event_time) AS measured_at, median((b.odometer - a.odometer) / (b.day - a.day)) AS km_per_day
  FROM points a JOIN points b USING (vehicle_id) WHERE a.day < b.day GROUP BY vehicle_id),
fits AS (
  SELECT vehicle_id, measured_at, km_per_day,
         round(median(odometer + km_per_day * (epoch_us(measured_at) / 86400000000.0 - day)), 3) AS fitted_km
  FROM rates JOIN points USING (vehicle_id) GROUP BY ALL)
SELECT vehicle_id, timezone('UTC', measured_at) AS measured_at, km_per_day, fitted_km,
       CAST((floor(fitted_km / 10000) + 1) * 10000 AS BIGINT) AS next_service_km,
       CASE WHEN km_per_day > 0 THEN ((floor(fitted_km / 10000) + 1) * 10000 - fitted_km) / km_per_day END AS days_left
FROM fits"""
