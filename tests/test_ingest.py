"""Message validation, routing, loads, archive and incremental upkeep."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import incremental, records, routing
from fleetpulse.operators.alerts import ALERTS_TABLE_SQL
from fleetpulse.operators.motion import VEHICLE_METRICS_HOURLY_SQL
from fleetpulse.operators.rollups import MESSAGES_DAILY_SUMMARY_SQL
from fleetpulse.plans import ingest as jobs
from fleetpulse.sources import store
from fleetpulse.sources.streams import await_all, read_file_stream
from fleetpulse.sources.tables import DEVICE_MESSAGES_SCHEMA, read_device_messages, read_readings, read_stream_records
from fleetpulse.streaming import ingest as live_ingest
from tests.oracle import assert_same_rows

CASES = [
    (jobs.validate_messages, routing.VALIDATE_MESSAGES_SQL),
    (jobs.ingest_device_messages, routing.INGEST_DEVICE_MESSAGES_SQL),
    (jobs.recover_rejected_telemetry, routing.RECOVERED_TELEMETRY_SQL),
    (jobs.ingest_throughput, routing.INGEST_THROUGHPUT_SQL),
    (jobs.load_telemetry_upsert, records.LOAD_TELEMETRY_SQL),
    (jobs.ingest_telemetry_stream, records.PARSED_RECORDS_SQL),
    (jobs.compact_telemetry_table, jobs.COMPACTED_READINGS_SQL),
    (jobs.archive_readings_jsonl, jobs.ARCHIVED_READINGS_SQL),
    (jobs.refresh_hourly_metrics, VEHICLE_METRICS_HOURLY_SQL),
    (jobs.refresh_alerts_table, ALERTS_TABLE_SQL),
    (jobs.populate_fleet_tables, MESSAGES_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    source = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, source), source, sql)


def test_accepted_plus_rejected_is_received(spark, data_dir):
    out = jobs.ingest_throughput(spark, f"{data_dir}/sf0.01")
    assert out.where("accepted + rejected <> received").count() == 0
    last = out.orderBy(F.desc("bucket_start")).first()
    assert last["total_received"] == read_device_messages(spark, f"{data_dir}/sf0.01").count()


def test_bridge_routes_and_enriches(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    stamp = datetime(2026, 3, 5, 1, 2, 3, 456789, tzinfo=timezone.utc)
    messages = read_device_messages(spark, source)
    routed = routing.bridge_route_messages(messages, processed_at=stamp)
    assert_same_rows(routed.drop("value"), source, routing.BRIDGE_ROUTES_SQL)
    rows = routed.collect()
    kept = {row.recv_seq for row in rows}
    payloads = {r.recv_seq: (r.mqtt_topic, bytes(r.payload).decode("utf-8")) for r in messages.collect()
                if r.recv_seq in kept}
    for row in rows:
        topic, text = payloads[row.recv_seq]
        expected = json.loads(text)
        expected.update(mqtt_topic=topic, processed_at="2026-03-05T01:02:03.456789Z",
                        bridge_version="1.0.0", message_type=row.message_type)
        assert json.loads(row.value) == expected


ROUTING_EXAMPLES = [
    # (topic, payload, stream, key, message_type); payloads are made up for the test
    ("fleet/A/telemetry", '{"vehicle_id":"B"}', "vehicle-telemetry", "B", "telemetry"),
    ("fleet/A/alerts", "{}", "vehicle-alerts", "A", "alert"),
    ("fleet/A/diagnostics", '{"vehicle_id":null}', "vehicle-diagnostics", None, "diagnostic"),
    ("fleet//telemetry", "{}", "vehicle-telemetry", None, "telemetry"),
    ("fleet/telemetry_7/alerts", "{}", "vehicle-alerts", "telemetry_7", "telemetry"),
    ("fleet/A/telemetry/x", "{}", None, "A", "telemetry"),
    ("depot/A/status", "{}", None, "unknown", None),
    ("Fleet/A/Telemetry", "{}", None, "unknown", None),
]


def test_routing_rules(spark):
    rows = [(i, t, p.encode()) for i, (t, p, *_rest) in enumerate(ROUTING_EXAMPLES)]
    df = spark.createDataFrame(rows, "recv_seq long, mqtt_topic string, payload binary")
    out = routing.decode(df).select(
        "recv_seq", routing.route_topic(F.col("mqtt_topic")).alias("stream"),
        routing.message_key(F.col("_doc"), F.col("mqtt_topic")).alias("key"),
        routing.message_type(F.col("mqtt_topic")).alias("message_type")).orderBy("recv_seq").collect()
    for row, (_t, _p, stream, key, mtype) in zip(out, ROUTING_EXAMPLES):
        assert (row.stream, row.key, row.message_type) == (stream, key, mtype)


VALIDATION_EXAMPLES = [
    # made-up payloads, one per rule
    (b"\xff\xfe", "fleet/A/telemetry", "bad_encoding"),
    (b"{oops", "fleet/A/telemetry", "malformed_json"),
    (b"[1]", "fleet/A/telemetry", "malformed_json"),
    (b"{}", "fleet/A/gps", "unroutable"),
    (b'{"vehicle_id":"  "}', "fleet/A/telemetry", "missing_key"),
    (b'{"vehicle_id":7}', "fleet/A/telemetry", "missing_key"),
    (b'{"vehicle_id":"A","timestamp":"2026-03-02T00:00:03Z","latitude":1,"longitude":2,'
     b'"engine_temp":3,"fuel_level":4}', "fleet/A/telemetry", "missing_field"),
    (b'{"vehicle_id":"A","timestamp":"2026","latitude":1,"longitude":2,"speed":1,'
     b'"engine_temp":3,"fuel_level":4}', "fleet/A/telemetry", "bad_timestamp"),
    (b'{"vehicle_id":"A","timestamp":"2026-02-30T00:00:03Z","latitude":1,"longitude":2,"speed":1,'
     b'"engine_temp":3,"fuel_level":4}', "fleet/A/telemetry", "bad_timestamp"),
    (b'{"vehicle_id":"A","timestamp":"2026-03-02 00:00:03Z","latitude":1,"longitude":2,"speed":1,'
     b'"engine_temp":3,"fuel_level":4}', "fleet/A/telemetry", "bad_timestamp"),
    (b'{"vehicle_id":"A","timestamp":"2026-03-02T00:00:03.123+02:00","latitude":1,"longitude":2,'
     b'"speed":"fast","engine_temp":3,"fuel_level":4}', "fleet/A/telemetry", "bad_type"),
    (b'{"vehicle_id":"A","timestamp":"2026-03-02T00:00:03.123456Z","latitude":1,"longitude":2,'
     b'"speed":null,"engine_temp":3,"fuel_level":4}', "fleet/A/telemetry", None),
    (b'{"anything":1}', "fleet/A/alerts", None),
]


def test_validation_rules(spark):
    rows = [(i, t, p) for i, (p, t, _r) in enumerate(VALIDATION_EXAMPLES)]
    df = spark.createDataFrame(rows, "recv_seq long, mqtt_topic string, payload binary")
    out = routing.validate_messages(df).orderBy("recv_seq").collect()
    for row, (_p, _t, reason) in zip(out, VALIDATION_EXAMPLES):
        assert row.reject_reason == reason
        assert row.accepted == (reason is None)


def test_only_a_single_object_is_an_object(spark):
    """Made-up payloads around one valid object."""
    from pyspark.sql import functions as F

    from fleetpulse.functions.json import parse_object
    from fleetpulse.functions.time import parse_iso_instant
    from fleetpulse.session import use_utc
    use_utc(spark)
    good = ['{"a":1}', '\n\t {"a":1}\r\n', '{"a":2,"a":1}']
    bad = ['{"a":1}xyz', '{"a":1}{"a":1}', '{"a":1},{"a":1}', '{"a":1},null', '{"a":1}]', '[{"a":1}]', '{"a":', "1", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = [r[0] for r in rows.select(F.try_variant_get(parse_object(F.col("t")), "$.a", "int")).collect()]
    assert found == [1] * len(good) + [None] * len(bad)
    times = spark.createDataFrame([("2026-03-02T10:00:03Z",), ("2026-03-02T10:00:03Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_instant(F.col("t"))).collect()] == [False, True]


def test_device_time_is_utc_milliseconds(spark):
    payload = ('{"vehicle_id":"A","timestamp":"%s","latitude":1,"longitude":2,"speed":1,'
               '"engine_temp":3,"fuel_level":4,"odometer":12.0}')
    stamps = ["2026-03-02T10:00:03Z", "2026-03-02T10:00:03.123Z", "2026-03-02T10:00:03.123456Z",
              "2026-03-02T12:00:03.1239+02:00"]
    rows = [(i, "fleet/A/telemetry", (payload % s).encode(), datetime(2026, 3, 2, tzinfo=timezone.utc))
            for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "recv_seq long, mqtt_topic string, payload binary, received_at timestamp")
    got = routing.accepted_readings(df).orderBy("recv_seq").collect()
    assert [r.timestamp.isoformat() for r in got] == [
        "2026-03-02T10:00:03", "2026-03-02T10:00:03.123000", "2026-03-02T10:00:03.123000",
        "2026-03-02T10:00:03.123000"]
    assert all(r.odometer is None for r in got)
    table = routing.ingest_device_messages(df)
    assert table.count() == 2


def test_upsert_is_idempotent_and_order_free(spark, data_dir, scratch):
    recs = read_stream_records(spark, f"{data_dir}/sf0.01")
    once = jobs.upsert_records(spark, f"{scratch}/t1", recs)
    expected = sorted(map(tuple, once.collect()), key=repr)
    halves = recs.randomSplit([0.5, 0.5], seed=7)
    jobs.upsert_records(spark, f"{scratch}/t2", halves[1])
    jobs.upsert_records(spark, f"{scratch}/t2", halves[0])
    again = jobs.upsert_records(spark, f"{scratch}/t2", recs)
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_refresh_twice_changes_nothing(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    first = jobs.refresh_hourly_metrics(spark, source)
    rows = sorted(map(tuple, first.collect()), key=repr)
    table = first.inputFiles()[0].split("/data/")[0].replace("file:", "")
    again = jobs.update_hourly_table(spark, table, read_readings(spark, source))
    assert sorted(map(tuple, again.collect()), key=repr) == rows and again.inputFiles() == first.inputFiles()


def test_one_late_row_reads_few_dates(spark, scratch):
    """Readings of 30 days; one that lands 20 days late touches its date and, near midnight, the next."""
    days = spark.range(30 * 24).select(F.col("id").alias("ingest_seq"), F.lit("A").alias("vehicle_id"), F.lit(1.0).alias("speed"),
                                       F.expr("timestamp'2026-01-01' + make_dt_interval(0, id)").alias("event_time"))
    days.withColumn("event_date", F.to_date("event_time")).write.partitionBy("event_date").parquet(f"{scratch}/log")
    log, late = spark.read.parquet(f"{scratch}/log"), days.where("ingest_seq in (239, 719)")
    for stored in (log, days):
        near = incremental._near(stored, late, timedelta(hours=2))
        assert sorted(r[0].day for r in near.select(F.to_date("event_time")).distinct().collect()) == [10, 11, 30]
    near = incremental._near(log, late, timedelta(hours=2))
    near.collect()
    scan = near._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 3 and scan.metrics().apply("numOutputRows").value() == 72


def test_compacted_reads_prune_dates(spark, data_dir, capsys):
    out = jobs.compact_telemetry_table(spark, f"{data_dir}/sf0.01")
    path = out.inputFiles()[0].split("/event_date=")[0]
    ranged = store.read_compacted(spark, path, start="2026-03-03T06:00:00Z", end="2026-03-03T12:00:00Z")
    capsys.readouterr()
    ranged.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
    assert {r.event_date.isoformat() for r in ranged.select("event_date").distinct().collect()} == {"2026-03-03"}


def test_rejected_messages_are_quarantined(spark, data_dir):
    out = jobs.validate_messages(spark, f"{data_dir}/sf0.01")
    path = out.inputFiles()[0].split("/accepted=")[0]
    messages = read_device_messages(spark, f"{data_dir}/sf0.01")
    stored = spark.read.parquet(path)
    assert stored.where("NOT accepted AND reject_reason IS NULL OR accepted AND reject_reason IS NOT NULL").count() == 0
    assert stored.select(messages.columns).exceptAll(messages).count() == 0
    assert stored.count() == messages.count()


def test_counts_are_logged(spark, data_dir, caplog):
    source = f"{data_dir}/sf0.01"
    with caplog.at_level("INFO", logger="fleetpulse"):
        routed = jobs.bridge_route_messages(spark, source).count()
        jobs.load_telemetry_upsert(spark, source)
    received = read_device_messages(spark, source).count()
    loaded = records.loaded_rows(read_stream_records(spark, source)).count()
    skipped = read_stream_records(spark, source).count() - loaded
    assert [r.args for r in caplog.records if r.name.startswith("fleetpulse")] == [
        {"received": received, "routed": routed, "dropped": received - routed},
        {"loaded": loaded, "skipped": skipped}]


def test_repairs_leave_the_rest_in_quarantine(spark, scratch):
    """Made-up payloads: readable ones move to the table, the others keep their reason."""
    time, rest = '"timestamp":"2026-03-02T00:00:03.1239Z"', '"latitude":1,"longitude":2,"engine_temp":3,"fuel_level":4'
    payloads = [("A", f'{{"vehicle_id":"A",{time},"speed":50,{rest}}}'),                    # accepted
                ("A", f'{{"vehicle_id":"A",{time},"speed":"51",{rest}}}'),                  # its reading is there already
                ("B", f'{{{time},"speed":" -5.5e1 ",{rest}}}'), ("C", f'{{"vehicle_id":" ",{time},"speed":"+5"}}'),
                (" ", f'{{"vehicle_id":7,{time}}}'), ("D", f'{{"vehicle_id":"D","timestamp":"noon","speed":1}}'), ("E", "{")]
    rows = [(i, f"fleet/{v}/telemetry", p.encode(), 1, False, datetime(2026, 3, 2, tzinfo=timezone.utc)) for i, (v, p) in enumerate(payloads)]
    spark.createDataFrame(rows, DEVICE_MESSAGES_SCHEMA).write.parquet(f"{scratch}/in")
    paths = f"{scratch}/log", f"{scratch}/quarantine", f"{scratch}/repaired"
    await_all(spark, [live_ingest.start_message_ingest(read_file_stream(spark, f"{scratch}/in", DEVICE_MESSAGES_SCHEMA), *paths[:2], f"{scratch}/c", trigger=None)])
    live_ingest.repair_quarantined(spark, *paths[1:])
    table = live_ingest.read_repaired_table(spark, paths[0], paths[2]).orderBy("vehicle_id").collect()
    assert [(r["vehicle_id"], r["speed"], r["latitude"]) for r in table] == [("A", 50.0, 1.0), ("B", -55.0, 1.0), ("C", None, None)]
    left = live_ingest.read_beyond_repair(spark, *paths[1:]).orderBy("recv_seq").collect()
    assert [(r["recv_seq"], r["reject_reason"]) for r in left] == [(4, "missing_key"), (5, "missing_field"), (6, "malformed_json")]
