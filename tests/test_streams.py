"""Streaming jobs: batch-cut independence, restart from checkpoint, laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.dedup import current_readings
from fleetpulse.plans import streams as jobs
from fleetpulse.sources.streams import await_all, read_file_stream
from fleetpulse.sources.tables import READINGS_SCHEMA, read_readings
from fleetpulse.streaming import final_hours, live, monitoring
from tests.oracle import assert_same_rows

VIEWS = [
    (jobs.stream_latest_status, live.LATEST_STATUS_SQL),
    (jobs.stream_alerts, live.LIVE_ALERTS_SQL),
    (jobs.stream_top_speed_alerts, live.TOP_SPEED_ALERTS_SQL),
    (jobs.publish_final_hours, final_hours.FINAL_HOURS_SQL),
    (lambda spark, source: jobs.consumer_lag(spark, source).drop("slowest_batch_ms"), monitoring.CONSUMER_LAG_SQL),
    (jobs.stream_active_vehicles, live.ACTIVE_VEHICLES_WINDOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", VIEWS, ids=[v[0].__name__ for v in VIEWS])
def test_final_views_match_sql(spark, data_dir, folder, job, sql):
    source = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, source), source, sql)


def _split_log(spark, data_dir, folder, parts=4):
    """The landed log as ``parts`` files in landing order."""
    log = read_readings(spark, f"{data_dir}/sf0.01")
    (log.repartitionByRange(parts, "ingest_seq").sortWithinPartitions("ingest_seq")
     .write.parquet(folder))
    return sorted(p for p in __import__("os").listdir(folder) if p.endswith(".parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_status_survives_restart_and_batching(spark, data_dir, scratch):
    import shutil
    full = f"{scratch}/all"
    files = _split_log(spark, data_dir, full)
    feed = f"{scratch}/feed"
    __import__("os").makedirs(feed)
    for name in files[:2]:
        shutil.copy(f"{full}/{name}", feed)
    table, cp = f"{scratch}/table", f"{scratch}/cp"
    q = live.start_latest_status(read_file_stream(spark, feed, READINGS_SCHEMA, 1), table, cp, trigger=None)
    await_all(spark, [q])
    for name in files[2:]:
        shutil.copy(f"{full}/{name}", feed)
    q = live.start_latest_status(read_file_stream(spark, feed, READINGS_SCHEMA, 1), table, cp, trigger=None)
    await_all(spark, [q])
    assert q.lastProgress is not None
    assert_same_rows(live.read_latest_status(spark, table), f"{data_dir}/sf0.01", live.LATEST_STATUS_SQL)


def test_alerts_one_file_per_batch(spark, data_dir, scratch):
    full = f"{scratch}/all"
    _split_log(spark, data_dir, full)
    q = live.start_alerts(read_file_stream(spark, full, READINGS_SCHEMA, 1), f"{scratch}/t",
                          f"{scratch}/cp", trigger=None)
    await_all(spark, [q])
    assert_same_rows(live.read_alerts(spark, f"{scratch}/t"), f"{data_dir}/sf0.01", live.LIVE_ALERTS_SQL)


def _dedup_laws_hold(out, log):
    keys = log.select("vehicle_id", "event_time").distinct()
    assert out.select("vehicle_id", "event_time").distinct().count() == keys.count()
    spans = (log.groupBy("vehicle_id", "event_time")
             .agg(F.min("ingest_seq").alias("first_seq"),
                  (F.unix_micros(F.max("log_time")) - F.unix_micros(F.min("log_time"))).alias("span")))
    tight = spans.where(F.col("span") <= 10 * 60 * 1_000_000)
    copies = out.groupBy("vehicle_id", "event_time").agg(F.count("*").alias("n"),
                                                         F.min("ingest_seq").alias("seq"))
    checked = tight.join(copies, ["vehicle_id", "event_time"])
    assert checked.where((F.col("n") != 1) | (F.col("seq") != F.col("first_seq"))).count() == 0


def test_deduplicate_laws_across_batches(spark, data_dir, scratch):
    import time

    from fleetpulse.streaming.dedup import read_deduplicated, start_deduplicate
    log = read_readings(spark, f"{data_dir}/odd")
    top = log.agg(F.max("ingest_seq")).first()[0]
    for i in range(4):
        # landing order: one file per quarter of the sequence, written in turn
        part = log.where((F.col("ingest_seq") > top * i // 4) & (F.col("ingest_seq") <= top * (i + 1) // 4))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(1.1)
    q = start_deduplicate(read_file_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1),
                          f"{scratch}/out", f"{scratch}/cp", trigger=None)
    await_all(spark, [q])
    _dedup_laws_hold(read_deduplicated(spark, f"{scratch}/out"), log)


def test_deduplicate_laws(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    out = jobs.stream_deduplicate(spark, source)
    log = read_readings(spark, source)
    keys = log.select("vehicle_id", "event_time").distinct()
    assert out.select("vehicle_id", "event_time").distinct().count() == keys.count()
    spans = (log.groupBy("vehicle_id", "event_time")
             .agg(F.min("ingest_seq").alias("first_seq"),
                  (F.unix_micros(F.max("log_time")) - F.unix_micros(F.min("log_time"))).alias("span")))
    tight = spans.where(F.col("span") <= 10 * 60 * 1_000_000)
    copies = out.groupBy("vehicle_id", "event_time").agg(F.count("*").alias("n"),
                                                         F.min("ingest_seq").alias("seq"))
    checked = tight.join(copies, ["vehicle_id", "event_time"])
    assert checked.where((F.col("n") != 1) | (F.col("seq") != F.col("first_seq"))).count() == 0


def test_deduplicate_keeps_readings_that_land_late(spark, scratch):
    """One partition lags by half an hour; one reading is sent twice."""
    import time
    from datetime import datetime, timedelta

    from fleetpulse.streaming.dedup import COLUMNS, read_deduplicated, start_deduplicate
    start = datetime(2026, 3, 2, 12)
    landed = [(1, "A", 0, 40), (2, "A", 1, 41), (3, "B", 0, 10), (4, "A", 1, 42)]
    for seq, vehicle, minute, landing in landed:
        row = (seq, vehicle, start + timedelta(minutes=minute), 1.0, 2.0, 3.0, start + timedelta(minutes=landing))
        frame = spark.createDataFrame([row], "ingest_seq long, vehicle_id string, event_time timestamp, speed double,"
                                             " engine_temp double, fuel_level double, log_time timestamp")
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(1.1)
    q = start_deduplicate(read_file_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1).select(*COLUMNS),
                          f"{scratch}/out", f"{scratch}/cp", trigger=None)
    await_all(spark, [q])
    assert sorted(r.ingest_seq for r in read_deduplicated(spark, f"{scratch}/out").collect()) == [1, 2, 3]


def _rounded(df):
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_hourly_stream_equals_batch_table(spark, data_dir, scratch):
    """Fed in several batches, with late readings and corrections."""
    from fleetpulse.operators.motion import vehicle_metrics_hourly
    from fleetpulse.streaming.hourly import read_hourly_metrics, start_hourly_metrics
    _split_log(spark, data_dir, f"{scratch}/in")
    q = start_hourly_metrics(read_file_stream(spark, f"{scratch}/in", READINGS_SCHEMA, 1),
                             f"{scratch}/log", f"{scratch}/out", f"{scratch}/cp", trigger=None)
    await_all(spark, [q])
    batch = vehicle_metrics_hourly(current_readings(read_readings(spark, f"{data_dir}/sf0.01")))
    assert _rounded(read_hourly_metrics(spark, f"{scratch}/out").select(*batch.columns)) == _rounded(batch)


def test_telemetry_ingest_equals_whole_table(spark, data_dir):
    from fleetpulse.operators.records import PARSED_RECORDS_SQL
    from fleetpulse.plans.ingest import ingest_telemetry_stream
    source = f"{data_dir}/sf0.01"
    assert_same_rows(ingest_telemetry_stream(spark, source), source, PARSED_RECORDS_SQL)


def test_telemetry_preview_shows_some_rows_of_each_batch(spark, scratch, capsys):
    """Two files are two micro-batches, of 40 and 3 records made up for this test."""
    from fleetpulse.sources.tables import SCHEMAS
    from fleetpulse.streaming.ingest import start_telemetry_ingest
    schema = SCHEMAS["telemetry_records"]
    for partition, n in enumerate((40, 3)):
        (spark.range(n).selectExpr(f"{partition} AS partition", "id AS offset", "encode(concat('{\"vehicle_id\": \"A_VEHICLE_WITH_A_LONG_NAME_', id, '\"}'), 'UTF-8') AS value")
         .select(*[F.col(f.name) if f.name in ("partition", "offset", "value") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    queries = start_telemetry_ingest(read_file_stream(spark, f"{scratch}/in", schema, 1), f"{scratch}/table", f"{scratch}/cp", trigger=None, preview_rows=5)
    await_all(spark, queries)
    batches = capsys.readouterr().out.split("Batch: ")[1:]
    assert sorted(len(re.findall(r"A_VEHICLE_WITH_A_LONG_NAME_\d+ *\|", shown)) for shown in batches) == [3, 5]
    assert spark.read.parquet(f"{scratch}/table").count() == 43


def _split_messages(spark, data_dir, folder, parts=4):
    from fleetpulse.sources.tables import read_device_messages
    msgs = read_device_messages(spark, f"{data_dir}/sf0.01")
    (msgs.repartitionByRange(parts, "recv_seq").sortWithinPartitions("recv_seq")
     .write.parquet(folder))
    return sorted(p for p in __import__("os").listdir(folder) if p.endswith(".parquet"))


def test_message_ingest_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    import os
    import shutil

    from fleetpulse.operators.routing import INGEST_DEVICE_MESSAGES_SQL
    from fleetpulse.sources.tables import DEVICE_MESSAGES_SCHEMA
    from fleetpulse.streaming import ingest
    full = f"{scratch}/all"
    files = _split_messages(spark, data_dir, full)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    log, bad, cp = f"{scratch}/log", f"{scratch}/quarantine", f"{scratch}/cp"
    for chunk in (files[:1], files[1:3], files[3:]):
        for name in chunk:
            shutil.copy(f"{full}/{name}", feed)
        q = ingest.start_message_ingest(read_file_stream(spark, feed, DEVICE_MESSAGES_SCHEMA, 1),
                                        log, bad, cp, trigger=None)
        await_all(spark, [q])
    assert_same_rows(ingest.read_message_table(spark, log), f"{data_dir}/sf0.01",
                     INGEST_DEVICE_MESSAGES_SQL)
    quarantined = ingest.read_quarantine(spark, bad)
    from tests.oracle import duckdb_rows
    _cols, reasons = duckdb_rows(f"{data_dir}/sf0.01",
                                 "SELECT count(*) FROM (" + __import__("fleetpulse.operators.routing",
                                 fromlist=["x"]).VALIDATE_MESSAGES_SQL + ") WHERE NOT accepted")
    assert quarantined.count() == reasons[0][0]
    assert quarantined.where("reject_reason IS NULL").count() == 0


def test_one_failing_sink_stops_the_others(spark, data_dir, scratch):
    from fleetpulse.sources.streams import await_any
    _split_log(spark, data_dir, f"{scratch}/in", parts=2)
    source = read_file_stream(spark, f"{scratch}/in", READINGS_SCHEMA)

    def fail(batch, batch_id):
        raise RuntimeError("sink unavailable")

    healthy = (source.writeStream.format("noop").option("checkpointLocation", f"{scratch}/cp1")
               .trigger(processingTime="1 second").start())
    broken = (source.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch}/cp2")
              .trigger(processingTime="1 second").start())
    with pytest.raises(Exception):
        await_any(spark, [healthy, broken])
    assert not healthy.isActive and not broken.isActive


def _split_records(spark, data_dir, folder, parts=3):
    from fleetpulse.sources.tables import read_stream_records
    recs = read_stream_records(spark, f"{data_dir}/sf0.01")
    recs.repartitionByRange(parts, "partition", "offset").write.parquet(folder)
    return sorted(p for p in __import__("os").listdir(folder) if p.endswith(".parquet"))


def test_telemetry_ingest_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    import os
    import shutil

    from fleetpulse.operators.records import PARSED_RECORDS_SQL
    from fleetpulse.sources.tables import STREAM_RECORDS_SCHEMA
    from fleetpulse.streaming import ingest
    full = f"{scratch}/all"
    files = _split_records(spark, data_dir, full)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    for chunk in (files[:1], files[1:]):
        for name in chunk:
            shutil.copy(f"{full}/{name}", feed)
        queries = ingest.start_telemetry_ingest(
            read_file_stream(spark, feed, STREAM_RECORDS_SCHEMA, 1), f"{scratch}/table",
            f"{scratch}/cp", quarantine_path=f"{scratch}/bad", trigger=None, preview_rows=None)
        await_all(spark, queries)
    assert_same_rows(ingest.read_telemetry_table(spark, f"{scratch}/table"), f"{data_dir}/sf0.01",
                     PARSED_RECORDS_SQL)


def test_streaming_bridge_routes_like_batch(spark, data_dir, scratch):
    from fleetpulse.operators import routing
    from fleetpulse.sources.streams import stream_table
    from fleetpulse.sources.tables import read_device_messages
    from fleetpulse.streaming import ingest
    q = ingest.start_bridge(stream_table(spark, f"{data_dir}/sf0.01", "device_messages"),
                            f"{scratch}/routed", f"{scratch}/cp", trigger=None)
    await_all(spark, [q])
    streamed = spark.read.parquet(f"{scratch}/routed").select("recv_seq", "topic", "key", "message_type")
    batch = routing.bridge_route_messages(read_device_messages(spark, f"{data_dir}/sf0.01")).select(
        "recv_seq", "topic", "key", "message_type")
    assert _rows(streamed) == _rows(batch)


def test_window_counts_survive_batching(spark, data_dir, scratch):
    full = f"{scratch}/all"
    _split_log(spark, data_dir, full)
    q = live.start_active_vehicles(read_file_stream(spark, full, READINGS_SCHEMA, 1), f"{scratch}/t",
                                   f"{scratch}/cp", trigger=None)
    await_all(spark, [q])
    assert_same_rows(live.read_active_vehicles(spark, f"{scratch}/t"), f"{data_dir}/sf0.01",
                     live.ACTIVE_VEHICLES_WINDOWS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deduplicate_single_run_keeps_first_landed(spark, data_dir, folder):
    from fleetpulse.streaming.dedup import FIRST_LANDED_READINGS_SQL
    source = f"{data_dir}/{folder}"
    assert_same_rows(jobs.stream_deduplicate(spark, source), source, FIRST_LANDED_READINGS_SQL)
