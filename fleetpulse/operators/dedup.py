"""Key semantics of the telemetry table: one row per (vehicle_id, event_time).

The landed log repeats readings: replayed batches copy whole rows with the same
``ingest_seq``, producer retries land a reading again under a new sequence, and
corrections resend a reading later with amended values. The table keeps, for
each key, the row stored last -- the one with the highest ``ingest_seq`` -- so
loading the same data again gives the same table.

Deduplication is a ``row_number`` window over the key. Catalyst pushes filters
on the key columns (vehicle and time ranges) below it into the Parquet scan and
prunes unused columns through it, so a dashboard over the last hour reads only
the row groups and columns it needs. Filters on measures must run after it, or a
superseded reading would come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READING_KEY = ("vehicle_id", "event_time")

# The telemetry table in DuckDB SQL over the landed log, for result checks.
CURRENT_READINGS_SQL = """
    SELECT * FROM vehicle_readings
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time
                               ORDER BY ingest_seq DESC) = 1"""


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the first row by ``order`` (give descending columns
    for "last wins")."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*key).orderBy(*order_cols)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def current_readings(log: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """The telemetry table over a landed log: per (vehicle_id, event_time) the
    row with the greatest ``order``. Exact replays tie and are the same row."""
    return keep_last(log, READING_KEY, [F.desc(order)])


def first_landed(log: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Per (vehicle_id, event_time) the first landed row (lowest ``order``)."""
    return keep_last(log, READING_KEY, [F.asc(order)])


def distinct_landed(log: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """Remove exact replays: one row per landing sequence number."""
    return keep_last(log, [seq], [F.col(seq)])
