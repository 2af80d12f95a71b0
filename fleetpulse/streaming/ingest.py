"""Continuous ingest: telemetry records into the telemetry table, and raw
device messages into quarantine plus a keyed readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators import records as rec
from fleetpulse.operators import routing
from fleetpulse.operators.dedup import keep_last
from fleetpulse.operators.incremental import STORED_DATE
from fleetpulse.sources.streams import kafka_sink_options
from fleetpulse.streaming.common import batch_folder, preview_writer, with_trigger


def start_telemetry_ingest(records: DataFrame, table_path: str, checkpoint_dir: str,
                           quarantine_path: str | None = None, trigger: str | None = "10 seconds",
                           preview_rows: int | None = 5, table_format: str = "parquet",
                           table_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Parse a stream of telemetry records and append typed readings to the
    table at ``table_path``; records whose value is not a JSON object go to
    ``quarantine_path``; optionally show ``preview_rows`` untruncated rows of
    each micro-batch on the console. One query and checkpoint per sink; run
    them with ``sources.streams.await_any`` so that every sink stops when one
    of them fails. ``table_format`` and ``table_options`` choose another sink
    for the table, such as a database connector, which may ignore the path."""
    queries = []
    parsed = rec.parse_stream_records(records)
    table = (parsed.writeStream.format(table_format).outputMode("append")
             .option("path", table_path).options(**(table_options or {}))
             .option("checkpointLocation", f"{checkpoint_dir}/table"))
    queries.append(with_trigger(table, trigger).start())
    if quarantine_path:
        bad = (rec.unparseable_records(records).writeStream.format("parquet").outputMode("append")
               .option("path", quarantine_path)
               .option("checkpointLocation", f"{checkpoint_dir}/quarantine"))
        queries.append(with_trigger(bad, trigger).start())
    if preview_rows:
        console = (parsed.writeStream.foreachBatch(preview_writer(preview_rows))
                   .option("checkpointLocation", f"{checkpoint_dir}/console"))
        queries.append(with_trigger(console, "5 seconds" if trigger else None).start())
    return queries


def read_telemetry_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The telemetry table written by the ingest (committed files only)."""
    return spark.read.parquet(table_path)


def split_messages(batch: DataFrame, quarantine_path: str, log_path: str, batch_id: int) -> str:
    """Write a micro-batch's rejected messages to quarantine and its readings
    to the log, a folder per date, and return the folder of the readings."""
    folder = batch_folder(log_path, batch_id)
    classified = routing.classify(batch).persist()
    try:
        routing.quarantine(classified).write.parquet(batch_folder(quarantine_path, batch_id))
        accepted = classified.where(F.col("reject_reason").isNull()
                                    & (F.col("_stream") == routing.TELEMETRY_STREAM))
        (accepted.select("recv_seq", "received_at", *routing.reading_columns(F.col("_doc")))
         .withColumn(STORED_DATE, F.to_date("timestamp")).write.partitionBy(STORED_DATE).parquet(folder))
    finally:
        classified.unpersist()
    return folder


def start_message_ingest(messages: DataFrame, log_path: str, quarantine_path: str,
                         checkpoint_dir: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Validate a stream of device messages: rejected messages are written to
    ``quarantine_path`` with their reason, accepted telemetry readings are
    appended to the readings log at ``log_path``. A micro-batch replayed after
    a restart writes the same rows again in a new folder; the table and
    quarantine readers keep one row per message, so nothing is lost or
    repeated."""
    writer = (messages.writeStream
              .foreachBatch(lambda df, bid: split_messages(df, quarantine_path, log_path, bid))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined messages with their reason, one row per message."""
    stored = spark.read.parquet(quarantine_path)
    return keep_last(stored, ["recv_seq"], [F.asc("batch_id")]).drop("batch_id", "attempt")


def repair_quarantined(spark: SparkSession, quarantine_path: str, repaired_path: str) -> None:
    """Store what can be read of quarantined telemetry messages."""
    routing.repaired_readings(read_quarantine(spark, quarantine_path)).write.parquet(repaired_path)


def read_beyond_repair(spark: SparkSession, quarantine_path: str, repaired_path: str) -> DataFrame:
    """The messages that stay in quarantine, with their reason."""
    return read_quarantine(spark, quarantine_path).join(spark.read.parquet(repaired_path), "recv_seq", "left_anti")


def read_recovered(spark: SparkSession, repaired_path: str, log_path: str) -> DataFrame:
    """Repaired readings, the latest received of each vehicle and time, where
    no accepted message gives one, whenever that came."""
    key = ["vehicle_id", "timestamp"]
    newest = keep_last(spark.read.parquet(repaired_path), key, [F.desc("received_at"), F.desc("recv_seq")])
    return (newest.join(spark.read.parquet(log_path).select(*key), key, "left_anti")
            .select(*key, *routing.MEASURES, "recv_seq"))


def read_repaired_table(spark: SparkSession, log_path: str, repaired_path: str) -> DataFrame:
    """The keyed readings table with the recovered readings added."""
    recovered = read_recovered(spark, repaired_path, log_path).drop("recv_seq")
    return read_message_table(spark, log_path).unionByName(recovered, allowMissingColumns=True)


def read_message_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed readings table over the log: one row per (vehicle_id,
    timestamp), the latest received message winning."""
    log = spark.read.parquet(log_path)
    table = keep_last(log, ["vehicle_id", "timestamp"], [F.desc("received_at"), F.desc("recv_seq")])
    return table.select("vehicle_id", "timestamp", "vehicle_type", "latitude", "longitude", "speed",
                        "engine_temp", "fuel_level", "odometer", "battery_voltage")


def start_bridge(messages: DataFrame, sink_path: str, checkpoint_dir: str,
                 trigger: str | None = "10 seconds", kafka_servers: str | None = None) -> StreamingQuery:
    """Route a message stream continuously. With ``kafka_servers`` each value
    is published to its topic keyed by vehicle; otherwise the routed records
    are written to ``sink_path`` in one folder per topic. Each progress report
    of the query counts the messages ``received`` and ``routed``."""
    received = messages.observe("received", F.count(F.lit(1)).alias("messages"))
    routed = (routing.bridge_route_messages(received)
              .observe("routed", F.count(F.lit(1)).alias("messages")))
    if kafka_servers:
        out = (routed.select("topic", F.col("key").cast("binary").alias("key"),
                             F.col("value").cast("binary").alias("value"))
               .writeStream.format("kafka").options(**kafka_sink_options(kafka_servers))
               .option("checkpointLocation", checkpoint_dir))
    else:
        out = (routed.writeStream.format("parquet").partitionBy("topic")
               .option("path", sink_path).option("checkpointLocation", checkpoint_dir))
    return with_trigger(out, trigger).start()


def bridge_totals(query: StreamingQuery) -> dict[str, int]:
    """Messages received, routed and dropped over the query's recent micro-batches."""
    seen = {"received": 0, "routed": 0}
    for progress in query.recentProgress:
        for name in seen:
            if name in progress.observedMetrics:
                seen[name] += progress.observedMetrics[name]["messages"]
    return {**seen, "dropped": seen["received"] - seen["routed"]}
