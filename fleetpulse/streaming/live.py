"""Live views over the landed readings stream.

* latest status per vehicle, where a late reading never replaces a newer one;
* alerts raised as readings land, late ones included;
* distinct reporting vehicles on sliding windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import rules
from fleetpulse.functions.time import interval_text
from fleetpulse.operators.dedup import keep_last
from fleetpulse.streaming.common import batch_folder, batch_writer, with_trigger

#: A window's vehicles are counted in so many parts, each a state row of its own.
FLEET_PARTS = 64
STATUS_COLUMNS = ("latitude", "longitude", "speed", "engine_temp", "fuel_level")


def start_latest_status(readings: DataFrame, table_path: str, checkpoint_dir: str,
                        trigger: str | None = "10 seconds") -> StreamingQuery:
    """Per-vehicle state holding the reading with the greatest (event_time,
    ingest_seq); each micro-batch publishes the vehicles it changed."""
    version = F.struct("event_time", "ingest_seq")
    latest = (readings.groupBy("vehicle_id")
              .agg(F.max_by(F.struct("event_time", *STATUS_COLUMNS), version).alias("_row"),
                   F.max(version).alias("_version")))
    flat = latest.select("vehicle_id", F.col("_row.event_time").alias("timestamp"),
                         *[F.col(f"_row.{c}").alias(c) for c in STATUS_COLUMNS],
                         F.col("_version.ingest_seq").alias("_seq"))
    writer = (flat.writeStream.outputMode("update")
              .foreachBatch(batch_writer(table_path))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_latest_status(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest-status table: the newest published row of each vehicle."""
    updates = spark.read.parquet(table_path)
    latest = keep_last(updates, ["vehicle_id"], [F.desc("timestamp"), F.desc("_seq")])
    return latest.select("vehicle_id", "timestamp", *STATUS_COLUMNS)


def start_alerts(readings: DataFrame, table_path: str, checkpoint_dir: str,
                 trigger: str | None = "10 seconds", limits=None) -> StreamingQuery:
    """Check every landed reading, however late, against the live alert rules
    and append the alerts of each micro-batch. No watermark drops anything and
    no state is kept: repeats within a batch are removed as it is written, and
    because the alert id is deterministic the table view removes repeats
    across batches exactly."""
    conditions = rules.live_alert_rules(limits)
    raised = readings.select("vehicle_id", "event_time", "log_time",
                             F.inline(rules.matched_conditions(conditions)))
    alerts = raised.select(
        rules.alert_id(F.col("vehicle_id"), F.col("event_time"), F.col("alert_type")).alias("alert_id"),
        "vehicle_id", F.col("event_time").alias("timestamp"), "alert_type", "severity",
        "alert_message", "log_time")
    writer = (alerts.writeStream.outputMode("append")
              .foreachBatch(batch_writer(table_path, lambda b: b.dropDuplicates(["alert_id"])))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Alerts table: one row per (vehicle, event time, type)."""
    stored = spark.read.parquet(table_path)
    return (keep_last(stored, ["alert_id"], [F.asc("batch_id"), F.asc("log_time")])
            .select("vehicle_id", "timestamp", "alert_type", "severity"))


def start_top_speed_alerts(readings: DataFrame, read_registry: Callable[[SparkSession], DataFrame], table_path: str,
                           checkpoint_dir: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Append an alert for every landed reading above its vehicle's registered
    top speed. ``read_registry`` is called for each micro-batch, so a changed
    limit counts from the next one on; alerts already raised stay."""
    def check(batch: DataFrame, batch_id: int) -> None:
        limits = read_registry(batch.sparkSession).select("vehicle_id", "max_speed")
        over = batch.join(limits, "vehicle_id").where(F.col("speed") > F.col("max_speed"))
        over.write.parquet(batch_folder(table_path, batch_id))

    writer = (readings.select("vehicle_id", F.col("event_time").alias("timestamp"), "speed").where("speed is not null")
              .writeStream.foreachBatch(check).option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_top_speed_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """One alert per vehicle and reading time: the highest speed of the versions
    that raised it, with the limit it broke."""
    highest = F.struct("speed", (-F.col("batch_id")).alias("_earliest"))
    return (spark.read.parquet(table_path).groupBy("vehicle_id", "timestamp")
            .agg(F.max("speed").alias("speed"), F.max_by("max_speed", highest).alias("max_speed")))


def start_active_vehicles(readings: DataFrame, table_path: str, checkpoint_dir: str,
                          size="10 minutes", slide="5 minutes", trigger: str | None = "10 seconds",
                          late_limit=None) -> StreamingQuery:
    """Distinct reporting vehicles per sliding window, updated as rows land.
    Each window's vehicles are dealt over ``FLEET_PARTS`` parts by hash, so no
    state row holds the whole fleet; the counts are added up on read.
    Without ``late_limit`` every row counts however late (window state is
    kept); with it, windows older than the watermark are dropped from state."""
    src = readings if late_limit is None else readings.withWatermark("event_time", interval_text(late_limit))
    part = F.pmod(F.xxhash64("vehicle_id"), F.lit(FLEET_PARTS)).cast("int").alias("part")
    counts = (src.groupBy(F.window("event_time", interval_text(size), interval_text(slide)), part)
              .agg(F.size(F.collect_set("vehicle_id")).cast("long").alias("active_vehicles")))
    flat = counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "part", "active_vehicles")
    writer = (flat.writeStream.outputMode("update")
              .foreachBatch(batch_writer(table_path))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_active_vehicles(spark: SparkSession, table_path: str) -> DataFrame:
    """Window counts: the last published counts of each window's parts, added up."""
    updates = spark.read.parquet(table_path)
    return (keep_last(updates, ["window_start", "part"], [F.desc("batch_id"), F.asc("attempt")])
            .groupBy("window_start", "window_end").agg(F.sum("active_vehicles").alias("active_vehicles")))


# Final results of the live views in DuckDB SQL over the landed log.
LATEST_STATUS_SQL = """SELECT vehicle_id, timezone('UTC', event_time) AS timestamp, latitude, longitude,
       speed, engine_temp, fuel_level
FROM vehicle_readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, ingest_seq DESC) = 1"""

LIVE_ALERTS_SQL = """SELECT DISTINCT vehicle_id, timezone('UTC', event_time) AS timestamp, alert_type, severity
FROM (
  SELECT vehicle_id, event_time, 'High Temperature' AS alert_type, 'CRITICAL' AS severity
  FROM vehicle_readings WHERE engine_temp > 110
  UNION ALL
  SELECT vehicle_id, event_time, 'Low Fuel', 'CRITICAL' FROM vehicle_readings WHERE fuel_level < 10
  UNION ALL
  SELECT vehicle_id, event_time, 'Excessive Speed', 'WARNING' FROM vehicle_readings WHERE speed > 120
  UNION ALL
  SELECT vehicle_id, event_time, 'Type Speed Limit', 'WARNING' FROM vehicle_readings
  WHERE speed > CASE lower(trim(vehicle_type)) WHEN 'truck' THEN 90.0 WHEN 'van' THEN 100.0
                  WHEN 'bus' THEN 70.0 WHEN 'motorcycle' THEN 125.0 WHEN 'car' THEN 115.0
                  ELSE 120.0 END
  UNION ALL
  SELECT vehicle_id, event_time, 'Battery Voltage', 'WARNING' FROM vehicle_readings
  WHERE battery_voltage < 12.0 OR battery_voltage > 14.4)"""

ACTIVE_VEHICLES_WINDOWS_SQL = """WITH w AS (
  SELECT vehicle_id, unnest([CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT),
                             CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) - 1]) AS k
  FROM vehicle_readings)
SELECT make_timestamp(k * 300000000) AS window_start, make_timestamp(k * 300000000 + 600000000) AS window_end,
       count(DISTINCT vehicle_id) AS active_vehicles
FROM w GROUP BY k"""


TOP_SPEED_ALERTS_SQL = """SELECT vehicle_id, timezone('UTC', event_time) AS timestamp, max(speed) AS speed, any_value(max_speed) AS max_speed
FROM vehicle_readings JOIN vehicle_registry USING (vehicle_id) WHERE speed > max_speed GROUP BY vehicle_id, event_time"""
