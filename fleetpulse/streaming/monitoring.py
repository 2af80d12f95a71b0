"""Progress of an ingest as a table: what is stored, and how long batches take."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.streaming.common import batch_folder, with_trigger

RECORD_KEY = ("topic", "partition", "offset")


def start_monitored_store(records: DataFrame, table_path: str, progress_path: str, checkpoint_dir: str,
                          trigger: str | None = "10 seconds") -> StreamingQuery:
    """Store a record stream, and for each batch and stream partition the
    records, the range of offsets and the milliseconds that storing took."""
    def store(batch: DataFrame, batch_id: int) -> None:
        began, folder = time.monotonic(), batch_folder(table_path, batch_id)
        batch.write.parquet(folder)
        took = round((time.monotonic() - began) * 1000)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(folder)
        (stored.groupBy("topic", "partition")
         .agg(F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
         .withColumn("batch_ms", F.lit(took).cast("long")).write.parquet(batch_folder(progress_path, batch_id)))

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_stored_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored records; those that a repeated attempt wrote again count once."""
    return spark.read.parquet(table_path).drop("batch_id", "attempt").dropDuplicates(list(RECORD_KEY))


def consumer_lag(logged: DataFrame, stored: DataFrame, progress: DataFrame) -> DataFrame:
    """Per stream partition: records logged and still waiting to be stored, the
    newest offsets, since when the oldest one waits, and the slowest batch.

    Offsets may have gaps, so waiting records are counted, not derived from
    them. Only keys and times are shuffled."""
    both = (logged.select(*RECORD_KEY, "timestamp", F.lit(False).alias("stored"))
            .unionByName(stored.select(*RECORD_KEY, F.lit(None).cast("timestamp").alias("timestamp"), F.lit(True).alias("stored"))))
    records = both.groupBy(*RECORD_KEY).agg(F.min("timestamp").alias("timestamp"), F.max("stored").alias("stored"))
    waiting = ~F.col("stored")
    per_partition = records.where(F.col("timestamp").isNotNull()).groupBy("topic", "partition").agg(
        F.count("*").alias("logged_records"), F.count_if(waiting).alias("waiting_records"), F.max("offset").alias("newest_logged"),
        F.max(F.when(F.col("stored"), F.col("offset"))).alias("newest_stored"), F.min(F.when(waiting, F.col("timestamp"))).alias("waiting_since"))
    slowest = progress.groupBy("topic", "partition").agg(F.max("batch_ms").alias("slowest_batch_ms"))
    return per_partition.join(slowest, ["topic", "partition"], "left")


# All but the slowest batch, for an ingest that stalled at noon of 4 March, in DuckDB SQL.
CONSUMER_LAG_SQL = """WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", timestamp, timestamp >= TIMESTAMPTZ '2026-03-04 12:00:00+00' AS waits FROM telemetry_records)
SELECT topic, "partition", count(*) AS logged_records, count(*) FILTER (WHERE waits) AS waiting_records, max("offset") AS newest_logged,
       max("offset") FILTER (WHERE NOT waits) AS newest_stored, timezone('UTC', min(timestamp) FILTER (WHERE waits)) AS waiting_since
FROM r GROUP BY 1, 2"""
