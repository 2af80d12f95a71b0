"""Histories reduced to what a chart can show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.time import as_instant, strictly_between, to_micros
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL

MEASURES = ("speed", "engine_temp", "fuel_level")


def chart_series(readings: DataFrame, start="2026-03-02", end="2026-03-05", width: int = 1000,
                 measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """The first, last, lowest and highest reading of each vehicle and measure
    in each of ``width`` columns between ``start`` and ``end``.

    A line through them covers the same pixels as one through all readings, as
    a column of pixels shows no more than where the line enters, leaves and
    turns. Readings are reduced before they are shuffled."""
    start, end = as_instant(start), as_instant(end)
    since_start = F.unix_micros("event_time") - F.unix_micros(F.lit(start))
    column = F.floor(since_start * F.lit(width) / F.lit(to_micros(end - start)))
    series = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    values = (readings.where(strictly_between("event_time", start, end))
              .select("vehicle_id", F.col("event_time").alias("timestamp"), column.alias("_column"), F.inline(series)).where(F.col("value").isNotNull()))
    by_time = F.struct("timestamp", "value")
    kept = values.groupBy("vehicle_id", "measure", "_column").agg(
        F.min(by_time).alias("_first"), F.max(by_time).alias("_last"), F.min(F.struct("value", "timestamp")).alias("_low"),
        F.min(F.struct((-F.col("value")).alias("value"), "timestamp")).alias("_high"))
    reading = lambda c, value: F.struct(F.col(f"{c}.timestamp").alias("timestamp"), value.alias("value"))
    four = F.array_distinct(F.array("_first", "_last", reading("_low", F.col("_low.value")), reading("_high", -F.col("_high.value"))))
    return kept.select("vehicle_id", "measure", F.inline(four))


CHART_SERIES_SQL = f"""WITH readings AS ({CURRENT_READINGS_SQL}), series AS (
  SELECT vehicle_id, event_time, unnest([{{'m': 'speed', 'v': speed}}, {{'m': 'engine_temp', 'v': engine_temp}},
                                         {{'m': 'fuel_level', 'v': fuel_level}}]) AS s,
         (epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) * 1000 // 259200000000 AS col
  FROM readings WHERE event_time > TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-05 00:00:00+00'),
known AS (SELECT vehicle_id, s.m AS measure, event_time, s.v AS value, col FROM series WHERE s.v IS NOT NULL)
SELECT vehicle_id, measure, timezone('UTC', event_time) AS timestamp, value FROM known
WINDOW w AS (PARTITION BY vehicle_id, measure, col)
QUALIFY event_time = min(event_time) OVER w OR event_time = max(event_time) OVER w
     OR row_number() OVER (PARTITION BY vehicle_id, measure, col ORDER BY value, event_time) = 1
     OR row_number() OVER (PARTITION BY vehicle_id, measure, col ORDER BY value DESC, event_time) = 1"""
