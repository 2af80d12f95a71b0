"""All stored tables of the fleet, kept up to date from raw device messages.

Every micro-batch quarantines what it rejects, adds its readings to a log, and
recomputes only what they can change: their vehicle-hours, their alerts and
their dates. Rows carry the number of their batch and the newest row of a key
counts, so late messages correct every table, and neither redelivered messages
nor a micro-batch repeated after a stop change any. A table that can't be
written fails the query, and with it the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.dedup import current_readings, keep_last
from fleetpulse.operators.incremental import STORED_DATE, refresh_alerts, refresh_vehicle_hours
from fleetpulse.operators.rollups import daily_fleet_summary
from fleetpulse.streaming.common import batch_folder, with_trigger
from fleetpulse.streaming.ingest import read_message_table, split_messages

KEYS = {"hourly_metrics": ["vehicle_id", "hour"], "alerts": ["alert_id"], "daily_summary": ["summary_date"]}


def _landed(spark: SparkSession, path: str) -> DataFrame:
    """Logged readings in the shape of the landed log: the message received
    last is the current copy of a reading."""
    return (spark.read.parquet(path).withColumnRenamed("timestamp", "event_time")
            .withColumn("ingest_seq", F.struct("received_at", "recv_seq")))


def start_fleet_tables(messages: DataFrame, registry: DataFrame, folder: str, checkpoint_dir: str,
                       trigger: str | None = "10 seconds") -> StreamingQuery:
    """Maintain the tables below ``folder`` from a stream of device messages."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _landed(spark, split_messages(batch, f"{folder}/quarantine", f"{folder}/telemetry", batch_id))
        log = _landed(spark, f"{folder}/telemetry")
        dates = [row[STORED_DATE] for row in new.select(STORED_DATE).distinct().collect()]
        same_dates = log.where(F.col(STORED_DATE).isin(dates))
        changed = {"hourly_metrics": refresh_vehicle_hours(log, new), "alerts": refresh_alerts(log, new),
                   "daily_summary": daily_fleet_summary(current_readings(same_dates), registry)}
        for name, rows in changed.items():
            rows.write.parquet(batch_folder(f"{folder}/{name}", batch_id))

    writer = messages.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_fleet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables ``telemetry``, ``hourly_metrics``, ``alerts`` and ``daily_summary``."""
    if name == "telemetry":
        return read_message_table(spark, f"{folder}/telemetry")
    rows = keep_last(spark.read.parquet(f"{folder}/{name}"), KEYS[name], [F.desc("batch_id"), F.asc("attempt")])
    if name == "alerts":
        rows = rows.where("raised").withColumn("resolved", F.lit(False)).drop("raised")
    return rows.drop("batch_id", "attempt")
