"""Stored tables on plain Parquet: keyed tables, layouts for lookup, archives.

A load appends its rows to the table's folder, and readers keep one row per key,
the one stored last; so a load costs only its own rows, and loading the same
rows again changes nothing. Incremental jobs note how far they have merged their
input in a small table beside it, after the rows are written: a job that stops
in between merges the same input again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetpulse.functions.time import as_instant
from fleetpulse.operators.dedup import keep_last


def upsert(table: str, rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Append ``rows`` to ``table`` and return it, where per ``key`` the first
    row by ``order`` counts (give descending columns for "last write wins")."""
    rows.write.mode("append").parquet(table)
    return keep_last(rows.sparkSession.read.schema(rows.schema).parquet(table), key, order)


def note_merged(spark: SparkSession, path: str, **through: int) -> None:
    """Note the highest ids that a job has merged."""
    spark.createDataFrame([tuple(through.values())], ", ".join(f"{name} long" for name in through)).coalesce(1).write.mode("append").parquet(path)


def merged_through(spark: SparkSession, path: str, *names: str) -> tuple[int, ...] | None:
    """The highest ids noted at ``path``; None before the first merge."""
    try:
        noted = spark.read.schema(", ".join(f"{name} long" for name in names)).parquet(path)
    except AnalysisException:
        return None
    return tuple(noted.agg(*[F.max(name) for name in names]).first())


def write_compacted(df: DataFrame, path: str, time_col: str = "event_time",
                    date_col: str = "event_date", key_col: str = "vehicle_id") -> None:
    """Lay out readings for lookup by vehicle and time: one folder per UTC
    date, rows range-partitioned and sorted by vehicle then newest first, so
    Parquet row-group statistics skip other vehicles and times. Range
    partitioning includes the time, so one busy vehicle is split over several
    files instead of landing in one task. ``path`` must not exist yet."""
    laid_out = (df.repartitionByRange(F.col(date_col), F.col(key_col), F.desc(time_col))
                .sortWithinPartitions(date_col, key_col, F.desc(time_col)))
    laid_out.write.partitionBy(date_col).parquet(path)


def read_compacted(spark: SparkSession, path: str, start=None, end=None,
                   time_col: str = "event_time", date_col: str = "event_date") -> DataFrame:
    """Read a compacted table; a time range also bounds the date folders so
    that folders outside it are never listed or read."""
    df = spark.read.parquet(path)
    if start is not None:
        t = as_instant(start)
        df = df.where((F.col(date_col) >= F.lit(t.date())) & (F.col(time_col) > F.lit(t)))
    if end is not None:
        t = as_instant(end)
        df = df.where((F.col(date_col) <= F.lit(t.date())) & (F.col(time_col) < F.lit(t)))
    return df


def write_alerts(alerts: DataFrame, path: str, page_rows: int = 2000) -> None:
    """Lay out alerts for lookup by type, severity, vehicle and time: a folder
    per severity and type, and in it files that each hold a range of vehicles,
    oldest alerts first. Readers skip files and blocks without their vehicle,
    by range and Bloom filter, and within a block all but a few pages of
    ``page_rows`` alerts. ``path`` must not exist yet."""
    order = ["severity", "alert_type", "vehicle_id", "timestamp"]
    (alerts.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("severity", "alert_type")
     .option("parquet.bloom.filter.enabled#vehicle_id", "true").option("parquet.page.row.count.limit", page_rows).parquet(path))


def iso_micros_utc(col: Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def append_jsonl(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines, times as ISO-8601 UTC text with
    microseconds; null fields are left out."""
    out = df.select(*[iso_micros_utc(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                      for f in df.schema.fields])
    out.write.mode("append").option("compression", "gzip").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines archive back with a fixed schema (no inference)."""
    return (spark.read.schema(schema)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("mode", "FAILFAST")
            .json(path))
