"""Hourly per-vehicle metrics with distance, kept up to date as readings land.

Each micro-batch is added to a log of its own, and the vehicle-hours that its
readings can change are computed anew from that log: open hours, late readings
and corrections all count, and no vehicle is bound to one task. The newest row
of each vehicle-hour is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.dedup import keep_last
from fleetpulse.operators.incremental import STORED_DATE, refresh_vehicle_hours
from fleetpulse.streaming.common import batch_folder, with_trigger

COLUMNS = ("ingest_seq", "vehicle_id", "event_time", "speed", "engine_temp", "fuel_level")


def start_hourly_metrics(readings: DataFrame, log_path: str, table_path: str, checkpoint_dir: str,
                         trigger: str | None = "10 seconds") -> StreamingQuery:
    """Maintain the table at ``table_path`` from the readings logged at ``log_path``."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, batch_folder(log_path, batch_id)
        dated = batch.withColumn(STORED_DATE, F.to_date("event_time"))
        dated.write.partitionBy(STORED_DATE).parquet(folder)
        log, new = (spark.read.schema(dated.schema).parquet(path) for path in (log_path, folder))
        changed = refresh_vehicle_hours(log, new)
        changed.write.parquet(batch_folder(table_path, batch_id))

    writer = readings.select(*COLUMNS).writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_hourly_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of every vehicle and hour."""
    rows = spark.read.parquet(table_path)
    return (keep_last(rows, ["vehicle_id", "hour"], [F.desc("batch_id"), F.asc("attempt")])
            .drop("batch_id", "attempt"))
