"""Streaming jobs run once over the available readings.

Each job streams the landed readings through its query until everything
available is processed (``availableNow``), then returns the table the query
maintains, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.time import instant
from fleetpulse.session import use_utc, work_dir
from fleetpulse.sources.streams import await_all, read_file_stream, stream_table
from fleetpulse.sources.tables import STREAM_RECORDS_SCHEMA, read_registry, read_stream_records
from fleetpulse.streaming import dedup, final_hours, hourly, live, monitoring


def _readings_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, source_dir, "vehicle_readings")


def stream_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest reading per vehicle, maintained as readings land; a late
    reading never replaces a newer one."""
    base = work_dir(spark, "latest-status")
    query = live.start_latest_status(_readings_stream(spark, source_dir), f"{base}/table",
                                     f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return live.read_latest_status(spark, f"{base}/table")


def stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts raised as readings land, late ones included: the table rules,
    the per-type speed limit and the battery band."""
    base = work_dir(spark, "live-alerts")
    query = live.start_alerts(_readings_stream(spark, source_dir), f"{base}/table",
                              f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return live.read_alerts(spark, f"{base}/table")


def stream_active_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reporting vehicles on sliding 10-minute windows every 5
    minutes, every landed row counted however late."""
    base = work_dir(spark, "active-vehicles")
    query = live.start_active_vehicles(_readings_stream(spark, source_dir), f"{base}/table",
                                       f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return live.read_active_vehicles(spark, f"{base}/table")


def stream_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readings stream with redelivered and resent copies dropped,
    keeping the lowest-sequence copy, however late a reading lands."""
    base = work_dir(spark, "dedup")
    query = dedup.start_deduplicate(_readings_stream(spark, source_dir), f"{base}/table",
                                    f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return dedup.read_deduplicated(spark, f"{base}/table")


def stream_hourly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly per-vehicle statistics with distance, maintained as readings
    land; equal to the batch hourly table over the same log."""
    base = work_dir(spark, "hourly-stream")
    query = hourly.start_hourly_metrics(_readings_stream(spark, source_dir), f"{base}/log", f"{base}/table",
                                        f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return hourly.read_hourly_metrics(spark, f"{base}/table")


def stream_top_speed_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings above their own vehicle's registered top speed."""
    base = work_dir(spark, "top-speed-alerts")
    query = live.start_top_speed_alerts(_readings_stream(spark, source_dir), lambda session: read_registry(session, source_dir),
                                        f"{base}/table", f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return live.read_top_speed_alerts(spark, f"{base}/table")


def publish_final_hours(spark: SparkSession, source_dir: str, delay="10 minutes") -> DataFrame:
    """Deduplicate the readings stream, and publish each vehicle's hours from it once they are complete."""
    base = work_dir(spark, "final-hours")
    first = dedup.start_deduplicate(_readings_stream(spark, source_dir), f"{base}/readings", f"{base}/checkpoint/readings", trigger=None)
    await_all(spark, [first])
    readings = dedup.stream_deduplicated(spark, f"{base}/readings")
    await_all(spark, [final_hours.start_final_hours(readings, f"{base}/hours", f"{base}/checkpoint/hours", delay, trigger=None)])
    return final_hours.read_final_hours(spark, f"{base}/hours")


def consumer_lag(spark: SparkSession, source_dir: str, stopped_at="2026-03-04 12:00:00") -> DataFrame:
    """Play the record log to an ingest that stalls at ``stopped_at`` (None: it
    doesn't), and report how far the stored records trail the log."""
    use_utc(spark)
    base, records = work_dir(spark, "record-store"), read_stream_records(spark, source_dir)
    in_time = F.lit(True) if stopped_at is None else F.col("timestamp") < instant(stopped_at)
    records.where(in_time).write.parquet(f"{base}/log")
    await_all(spark, [monitoring.start_monitored_store(read_file_stream(spark, f"{base}/log", STREAM_RECORDS_SCHEMA), f"{base}/table",
                                                       f"{base}/progress", f"{base}/checkpoint", trigger=None)])
    records.where(~in_time).write.mode("append").parquet(f"{base}/log")
    return monitoring.consumer_lag(spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(f"{base}/log"),
                                   monitoring.read_stored_records(spark, f"{base}/table"), spark.read.parquet(f"{base}/progress"))
