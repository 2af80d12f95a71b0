"""Published hours, changing limits and a stalled ingest, followed over restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetpulse.sources.streams import await_all, read_file_stream
from fleetpulse.sources.tables import READINGS_SCHEMA, STREAM_RECORDS_SCHEMA, read_stream_records
from fleetpulse.streaming import dedup, final_hours, live, monitoring

MIDNIGHT = datetime(2026, 3, 2)


def _land(spark, folder, rows):
    """Readings given as (sequence, vehicle, minute, speed); they land in the order of their sequence."""
    full = [{"ingest_seq": seq, "vehicle_id": v, "event_time": MIDNIGHT + timedelta(minutes=m), "speed": float(speed),
             "log_time": MIDNIGHT + timedelta(seconds=seq)} for seq, v, m, speed in rows]
    spark.createDataFrame(full, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_hours_are_final(spark, scratch):
    def publish():
        """Both queries, started anew, over what has landed since."""
        await_all(spark, [dedup.start_deduplicate(read_file_stream(spark, f"{scratch}/log", READINGS_SCHEMA), f"{scratch}/once",
                                                  f"{scratch}/c1", trigger=None)])
        await_all(spark, [final_hours.start_final_hours(dedup.stream_deduplicated(spark, f"{scratch}/once"), f"{scratch}/hours",
                                                        f"{scratch}/c2", trigger=None)])
        rows = final_hours.read_final_hours(spark, f"{scratch}/hours").collect()
        return sorted((r["vehicle_id"], r["hour"].hour, r["total_records"], r["avg_speed"]) for r in rows)

    _land(spark, f"{scratch}/log", [(1, "A", 10, 40), (2, "A", 20, 60), (3, "A", 10, 99), (4, "B", 59, 10)])
    assert publish() == []
    _land(spark, f"{scratch}/log", [(5, "A", 5, 80), (6, "A", 69, 50), (7, "A", 20, 1)])    # late, and a copy far behind
    assert publish() == []
    _land(spark, f"{scratch}/log", [(8, "B", 70, 20)])
    first = [("A", 0, 3, 60.0), ("B", 0, 1, 10.0)]
    assert publish() == first
    for minute in (130, 190, 250):
        _land(spark, f"{scratch}/log", [(minute, "B", minute, 30), (minute + 1, "A", 30, 1000)])    # too late for its hour
        rows = publish()
        assert rows[0] == first[0] and [r for r in rows if r[1] == 0] == first
    assert rows == [*first[:1], ("A", 1, 1, 50.0), first[1], ("B", 1, 1, 20.0), ("B", 2, 1, 30.0), ("B", 3, 1, 30.0)]


def test_a_changed_limit_counts_from_the_next_batch(spark, scratch):
    limits = {"A": 100.0, "B": 50.0}
    registry = lambda session: session.createDataFrame(list(limits.items()), "vehicle_id string, max_speed double")

    def check():
        await_all(spark, [live.start_top_speed_alerts(read_file_stream(spark, f"{scratch}/log", READINGS_SCHEMA), registry,
                                                      f"{scratch}/alerts", f"{scratch}/c", trigger=None)])
        return sorted((r["vehicle_id"], r["timestamp"].minute, r["speed"], r["max_speed"]) for r in live.read_top_speed_alerts(spark, f"{scratch}/alerts").collect())

    _land(spark, f"{scratch}/log", [(1, "A", 1, 101), (2, "A", 1, 120), (3, "A", 2, 100), (4, "B", 1, 50.5), (5, "C", 1, 500)])
    first = [("A", 1, 120.0, 100.0), ("B", 1, 50.5, 50.0)]
    assert check() == first
    limits["A"] = 80.0
    _land(spark, f"{scratch}/log", [(6, "A", 3, 90), (7, "A", 1, 95), (8, "B", 1, 40)])
    assert check() == [first[0], ("A", 3, 90.0, 80.0), first[1]]


def test_resuming_after_a_stall_clears_the_lag(spark, data_dir, scratch):
    records = read_stream_records(spark, f"{data_dir}/sf0.001")
    half = records.approxQuantile("offset", [0.5], 0.01)[0]

    def lag():
        log = spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(f"{scratch}/log")
        stored = monitoring.read_stored_records(spark, f"{scratch}/table")
        return stored.count(), monitoring.consumer_lag(log, stored, spark.read.parquet(f"{scratch}/progress")).collect()

    for part in (F.col("offset") < half, F.col("offset") >= half):
        records.where(part).write.mode("append").parquet(f"{scratch}/log")
        if spark.read.parquet(f"{scratch}/log").count() == records.count():
            stored, rows = lag()
            assert sum(r["waiting_records"] for r in rows) == records.count() - stored > 0
            assert all((r["waiting_since"] is None) == (r["waiting_records"] == 0) for r in rows)
        await_all(spark, [monitoring.start_monitored_store(read_file_stream(spark, f"{scratch}/log", STREAM_RECORDS_SCHEMA), f"{scratch}/table",
                                                           f"{scratch}/progress", f"{scratch}/c", trigger=None)])
    stored, rows = lag()
    assert stored == records.count() and all(r["waiting_records"] == 0 and r["slowest_batch_ms"] > 0 for r in rows)
