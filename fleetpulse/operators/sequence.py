"""Previous reading of the same vehicle, without one task per vehicle.

Distance, fuel use, refuels and track interpolation all pair each reading with
the vehicle's previous reading by event time. A plain ``lag`` over a window
partitioned by vehicle puts every reading of a vehicle into one task, and one
vehicle may carry a third of all rows. Instead the window is partitioned by
vehicle *and* a time slice (default one hour):

1. ``lag`` inside each (vehicle, slice) gives the previous reading for every
   row except the first of its slice; the same window flags the first and the
   last row of each slice.
2. Only those slice edges -- at most two rows per vehicle and slice -- go
   through a second window partitioned by vehicle alone and ordered by slice
   and time. There the row before a slice's first row is the last row of the
   previous non-empty slice, however far back it lies.
3. The first rows with their carried predecessor are put back with the other
   rows (a union, not a join).

Both branches keep every input column, so Spark runs the shuffle that feeds
the slice window once and reuses it. Rows per task are bounded by one
vehicle's readings in one slice, plus two rows per slice in step 2.

``sliced_readings`` deduplicates the landed log in the same partitions and
order, so a movement report shuffles the log once for both steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import bucket_index
from fleetpulse.operators.dedup import keep_last

SLICE_COLUMN = "_slice"


def sliced_readings(log: DataFrame) -> DataFrame:
    """The telemetry table over a landed log, dealt out by vehicle and hour,
    with the hour in ``_slice``."""
    sliced = log.withColumn(SLICE_COLUMN, bucket_index("event_time", "1 hour"))
    return keep_last(sliced.repartition("vehicle_id", SLICE_COLUMN), ["vehicle_id", SLICE_COLUMN, "event_time"],
                     [F.desc("ingest_seq")])


def select_sliced(readings: DataFrame, *columns: str) -> DataFrame:
    """These columns, and the slice of readings that have one."""
    return readings.select(*columns, *[c for c in readings.columns if c == SLICE_COLUMN])


def with_previous(df: DataFrame, columns: Sequence[str], key: str | Sequence[str] = "vehicle_id",
                  order: str = "event_time", split="1 hour",
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each of ``columns``: the values
    of the previous row of the same ``key`` by ``order`` (NULL for the first).

    ``order`` must be unique within a key and never NULL. The result keeps the
    slice index in ``_slice`` (the epoch-aligned ``split`` bucket of ``order``);
    rows from ``sliced_readings`` keep the one they have.
    """
    key = [key] if isinstance(key, str) else list(key)
    carried = [order, *columns]
    sliced = df if SLICE_COLUMN in df.columns else df.withColumn(SLICE_COLUMN, bucket_index(order, split))
    base = sliced.columns

    w = Window.partitionBy(*key, SLICE_COLUMN).orderBy(order)
    flagged = sliced.select(
        *base,
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carried])

    inside = flagged.where(~F.col("_first")).select(*base, *[f"{prefix}{c}" for c in carried])

    w_edges = Window.partitionBy(*key).orderBy(SLICE_COLUMN, order)
    edges = flagged.where(F.col("_first") | F.col("_last")).select(
        *base, "_first", *[F.lag(c).over(w_edges).alias(f"{prefix}{c}") for c in carried])
    firsts = edges.where(F.col("_first")).select(*base, *[f"{prefix}{c}" for c in carried])

    return inside.unionByName(firsts)


def merge_runs(rows: DataFrame, starts: Column, pieces: Sequence[Column], totals: Sequence[Column],
               key: Sequence[str] = ("vehicle_id",), order: str = "event_time") -> DataFrame:
    """One row per run of consecutive rows of a ``key``, with ``run_start``, the
    ``order`` of the row that opened it (``starts`` holds there).

    ``rows`` carry the slice of ``with_previous``. Each slice is reduced to
    ``pieces``, one row per run, and only these cross slice edges, where
    ``totals`` adds them up; so no task holds all rows of one key."""
    so_far = (Window.unboundedPreceding, Window.currentRow)
    w = Window.partitionBy(*key, SLICE_COLUMN).orderBy(order).rowsBetween(*so_far)
    opened = F.last(F.when(starts, F.col(order)), ignorenulls=True).over(w)
    per_slice = (rows.withColumn("run_start", opened)
                 .groupBy(*key, SLICE_COLUMN, "run_start").agg(*pieces))
    w_key = (Window.partitionBy(*key).orderBy(SLICE_COLUMN, F.asc_nulls_first("run_start"))
             .rowsBetween(*so_far))
    return (per_slice.withColumn("run_start", F.last("run_start", ignorenulls=True).over(w_key))
            .groupBy(*key, "run_start").agg(*totals))
