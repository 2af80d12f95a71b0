"""Ingest jobs: message validation and routing, loads into keyed tables,
archives and incremental table upkeep.

Jobs that write tables do so in a fresh folder below the session's
checkpoint root and return the table read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import records as rec
from fleetpulse.operators import routing
from fleetpulse.operators.dedup import current_readings, keep_last
from fleetpulse.operators.incremental import mark_resolved, refresh_alerts, refresh_vehicle_hours
from fleetpulse.operators.motion import vehicle_metrics_hourly
from fleetpulse.operators.sequence import sliced_readings
from fleetpulse.session import use_utc, work_dir
from fleetpulse.sources import store
from fleetpulse.sources.streams import await_all, stream_table
from fleetpulse.sources.tables import (READINGS_SCHEMA, read_device_messages, read_readings, read_registry,
                                       read_resolutions, read_stream_records)
from fleetpulse.streaming import fleet_tables
from fleetpulse.streaming import ingest as live_ingest

logger = logging.getLogger(__name__)


def validate_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every message and store it as received: rejected ones with their
    reason in the quarantine folder ``accepted=false``, the others beside it."""
    use_utc(spark)
    path = work_dir(spark, "judged-messages")
    judged = routing.judged_messages(read_device_messages(spark, source_dir))
    judged.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).select("recv_seq", "accepted", "reject_reason")


def bridge_route_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the bridge over the available messages, log its counts, and return
    what it published."""
    use_utc(spark)
    base = work_dir(spark, "bridge")
    query = live_ingest.start_bridge(stream_table(spark, source_dir, "device_messages"), f"{base}/streams",
                                     f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    logger.info("bridge: %s", live_ingest.bridge_totals(query))
    return spark.read.parquet(f"{base}/streams").select("recv_seq", "topic", "key", "message_type", "value")


def ingest_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return routing.ingest_throughput(read_device_messages(spark, source_dir))


def ingest_device_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the device messages once through validation into quarantine
    and the readings log, and return the keyed readings table."""
    use_utc(spark)
    base = work_dir(spark, "device-ingest")
    query = live_ingest.start_message_ingest(
        stream_table(spark, source_dir, "device_messages"), f"{base}/log", f"{base}/quarantine",
        f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return live_ingest.read_message_table(spark, f"{base}/log")


def recover_rejected_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the device messages, repair what can be repaired of those in
    quarantine, and return the readings that the telemetry table gains."""
    use_utc(spark)
    base = work_dir(spark, "recovery")
    await_all(spark, [live_ingest.start_message_ingest(
        stream_table(spark, source_dir, "device_messages"), f"{base}/log", f"{base}/quarantine", f"{base}/checkpoint", trigger=None)])
    live_ingest.repair_quarantined(spark, f"{base}/quarantine", f"{base}/repaired")
    return live_ingest.read_recovered(spark, f"{base}/repaired", f"{base}/log")


def load_telemetry_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole record backlog once into a keyed telemetry table."""
    use_utc(spark)
    table = work_dir(spark, "telemetry-table")
    return upsert_records(spark, table, read_stream_records(spark, source_dir))


def upsert_records(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Insert or overwrite the complete readings of ``records`` into the keyed
    telemetry table at ``table``; per key the record stored last wins, so
    loading the same records again, in any order, changes nothing. The numbers
    of loaded and skipped records are logged."""
    received, loaded = Observation(), Observation()
    count = F.count(F.lit(1)).alias("records")
    rows = rec.loaded_rows(records.observe(received, count)).observe(loaded, count)
    merged = store.upsert(table, rows, ["vehicle_id", "timestamp"], [F.desc(c) for c in rec.STORE_ORDER])
    done = loaded.get["records"]
    logger.info("load: %s", {"loaded": done, "skipped": received.get["records"] - done})
    return merged.select(*rec.STORED_KEYS)


def ingest_telemetry_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the continuous telemetry ingest over the available records and
    return the telemetry table it appended to."""
    use_utc(spark)
    base = work_dir(spark, "telemetry-stream")
    queries = live_ingest.start_telemetry_ingest(
        stream_table(spark, source_dir, "telemetry_records"), f"{base}/table", f"{base}/checkpoint",
        quarantine_path=f"{base}/quarantine", trigger=None, preview_rows=5)
    await_all(spark, queries)
    return live_ingest.read_telemetry_table(spark, f"{base}/table")


# The compacted table in DuckDB SQL.
COMPACTED_READINGS_SQL = """SELECT ingest_seq, vehicle_id, vehicle_type, timezone('UTC', event_time) AS event_time,
       latitude, longitude, speed, engine_temp, fuel_level, odometer, battery_voltage, kafka_partition,
       timezone('UTC', processed_at) AS processed_at, timezone('UTC', log_time) AS log_time,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM vehicle_readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY ingest_seq DESC) = 1"""

# The archive read back equals the landed log, in DuckDB SQL.
ARCHIVED_READINGS_SQL = """SELECT ingest_seq, vehicle_id, vehicle_type, timezone('UTC', event_time) AS event_time,
       latitude, longitude, speed, engine_temp, fuel_level, odometer, battery_voltage, kafka_partition,
       timezone('UTC', processed_at) AS processed_at, timezone('UTC', log_time) AS log_time
FROM vehicle_readings"""


def compact_telemetry_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the deduplicated readings laid out by date, vehicle and time."""
    use_utc(spark)
    path = work_dir(spark, "compacted-readings")
    table = current_readings(read_readings(spark, source_dir))
    store.write_compacted(table.withColumn("event_date", F.to_date("event_time")), path)
    return spark.read.parquet(path).select(*READINGS_SCHEMA.fieldNames(), "event_date")


def archive_readings_jsonl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every landed reading to a JSON Lines archive and read it back."""
    use_utc(spark)
    path = work_dir(spark, "readings-archive")
    store.append_jsonl(read_readings(spark, source_dir), path)
    return store.read_jsonl(spark, path, READINGS_SCHEMA)


def refresh_hourly_metrics(spark: SparkSession, source_dir: str, after_seq: int | None = None) -> DataFrame:
    """Build the hourly table from the readings landed up to ``after_seq``
    (nine tenths of them by default), then bring it up to date."""
    use_utc(spark)
    log = read_readings(spark, source_dir)
    if after_seq is None:
        after_seq = int((log.agg(F.max("ingest_seq")).first()[0] or 0) * 0.9)
    table = work_dir(spark, "hourly-metrics")
    update_hourly_table(spark, table, log.where(F.col("ingest_seq") <= after_seq))
    return update_hourly_table(spark, table, log)


def update_hourly_table(spark: SparkSession, table: str, log: DataFrame) -> DataFrame:
    """Merge into the hourly table what readings beyond the highest sequence
    merged so far change; without any, nothing is written. Each row carries the
    sequence it was computed from, and the newest row of a vehicle-hour counts."""
    done = store.merged_through(spark, f"{table}/merged", "readings")
    top = log.agg(F.max("ingest_seq")).first()[0] or 0
    if done is None or top > done[0]:
        changed = (vehicle_metrics_hourly(sliced_readings(log)) if done is None
                   else refresh_vehicle_hours(log, log.where(F.col("ingest_seq") > F.lit(done[0]))))
        changed.withColumn("through", F.lit(top).cast("long")).write.mode("append").parquet(f"{table}/data")
        store.note_merged(spark, f"{table}/merged", readings=top)
    return keep_last(spark.read.parquet(f"{table}/data"), ["vehicle_id", "hour"], [F.desc("through")]).drop("through")


def populate_fleet_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the device messages into the telemetry, hourly metrics, alerts
    and daily summary tables, and return the daily summary."""
    use_utc(spark)
    base = work_dir(spark, "fleet-tables")
    query = fleet_tables.start_fleet_tables(
        stream_table(spark, source_dir, "device_messages"), read_registry(spark, source_dir),
        f"{base}/tables", f"{base}/checkpoint", trigger=None)
    await_all(spark, [query])
    return fleet_tables.read_fleet_table(spark, f"{base}/tables", "daily_summary")


def refresh_alerts_table(spark: SparkSession, source_dir: str, after_seq: int | None = None,
                         after_resolution: int | None = None) -> DataFrame:
    """Build the alerts table from the readings landed up to ``after_seq`` and
    the operator actions up to ``after_resolution`` (nine tenths of each by
    default), then bring it up to date."""
    use_utc(spark)
    log, resolutions = read_readings(spark, source_dir), read_resolutions(spark, source_dir)
    if after_seq is None:
        after_seq = int((log.agg(F.max("ingest_seq")).first()[0] or 0) * 0.9)
    if after_resolution is None:
        after_resolution = int((resolutions.agg(F.max("resolution_id")).first()[0] or 0) * 0.9)
    table = work_dir(spark, "alerts")
    update_alerts(spark, table, log.where(F.col("ingest_seq") <= after_seq),
                  resolutions.where(F.col("resolution_id") <= after_resolution))
    return update_alerts(spark, table, log, resolutions)


def read_alerts_table(spark: SparkSession, table: str) -> DataFrame:
    """The alerts table, for lookup by vehicle, type and severity."""
    newest = keep_last(spark.read.parquet(f"{table}/data"), ["alert_id"], [F.desc("readings_through"), F.desc("actions_through")])
    return newest.where("raised").select("alert_id", "vehicle_id", "alert_type", "alert_message", "severity", "timestamp", "resolved")


def update_alerts(spark: SparkSession, table: str, log: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Merge into the alerts table what readings and operator actions beyond the
    highest ids merged so far change; without any, nothing is written. The ids
    are noted even if the actions close no alert."""
    done = store.merged_through(spark, f"{table}/merged", "readings", "actions")
    seq, action = done or (0, 0)
    last_seq = max(seq, log.agg(F.max("ingest_seq")).first()[0] or 0)
    last_action = max(action, resolutions.agg(F.max("resolution_id")).first()[0] or 0)

    def add(rows: DataFrame, readings_through: int) -> None:
        (rows.withColumn("readings_through", F.lit(readings_through).cast("long"))
         .withColumn("actions_through", F.lit(last_action).cast("long")).write.mode("append").parquet(f"{table}/data"))

    if done and last_action > action:
        # Stored alerts that a new action closes.
        fresh = resolutions.where(F.col("resolution_id") > action)
        closed = mark_resolved(read_alerts_table(spark, table).where(~F.col("resolved")), fresh).where("resolved")
        add(closed.withColumn("raised", F.lit(True)), seq)
    if not done or last_seq > seq:
        changed = refresh_alerts(log, log.where(F.col("ingest_seq") > seq) if done else log)
        add(mark_resolved(changed, resolutions), last_seq)
    if (last_seq, last_action) != done:
        store.note_merged(spark, f"{table}/merged", readings=last_seq, actions=last_action)
    return read_alerts_table(spark, table)
