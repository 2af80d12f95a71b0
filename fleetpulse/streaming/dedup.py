"""Deduplication of the readings stream that keeps the lowest-sequence copy.

Each micro-batch keeps the first copy of every reading and drops those that an
earlier batch has passed on within the delay, by landing time. Nothing is
dropped for landing late: a reading from a lagging partition passes like any
other, and only copies further apart than the delay may pass twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.time import as_timedelta
from fleetpulse.operators.dedup import READING_KEY, distinct_landed, first_landed
from fleetpulse.sources.streams import read_file_stream
from fleetpulse.sources.tables import READINGS_SCHEMA
from fleetpulse.streaming.common import batch_folder, with_trigger

COLUMNS = ("ingest_seq", "vehicle_id", "event_time", "speed", "engine_temp", "fuel_level", "log_time")


def start_deduplicate(readings: DataFrame, table_path: str, checkpoint_dir: str, delay="10 minutes",
                      trigger: str | None = "10 seconds") -> StreamingQuery:
    """Add the first copies of each micro-batch to the table at ``table_path``.

    Only readings passed on since ``delay`` before the batch's earliest landing
    time are looked up, so the work per batch does not grow with the table."""
    source = readings.select(*COLUMNS)
    # An empty first batch, so that there is always a table to look readings up in.
    source.sparkSession.createDataFrame([], source.schema).write.parquet(batch_folder(table_path, -1))

    def write(batch: DataFrame, batch_id: int) -> None:
        earliest = batch.agg(F.min("log_time")).first()[0]
        fresh = first_landed(batch)
        if earliest is not None:
            passed = (batch.sparkSession.read.parquet(table_path)
                      .where((F.col("batch_id") < batch_id) & (F.col("log_time") >= F.lit(earliest - as_timedelta(delay)))))
            fresh = fresh.join(passed.select(*READING_KEY), list(READING_KEY), "left_anti").select(*COLUMNS)
        fresh.write.parquet(batch_folder(table_path, batch_id))

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings passed on; those that a repeated attempt wrote again count once."""
    return distinct_landed(spark.read.parquet(table_path)).select(*COLUMNS)


def stream_deduplicated(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings passed on, as a stream for further queries. After a stop, a
    batch may arrive twice: count readings by key, not rows."""
    schema = T.StructType([field for name in COLUMNS for field in READINGS_SCHEMA if field.name == name])
    return read_file_stream(spark, table_path, schema, max_files_per_trigger)


# A single run over the whole landed log keeps the first-landed copy of every
# reading; in DuckDB SQL, for result checks.
FIRST_LANDED_READINGS_SQL = """
SELECT ingest_seq, vehicle_id, timezone('UTC', event_time) AS event_time, speed, engine_temp,
       fuel_level, timezone('UTC', log_time) AS log_time
FROM vehicle_readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY ingest_seq) = 1"""
