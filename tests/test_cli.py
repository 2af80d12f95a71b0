"""The command line finds every job and writes a result."""

from __future__ import annotations

from fleetpulse.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert len(names) == 96
    assert {"vehicle_daily_report", "ingest_device_messages", "stream_alerts", "vehicle_trips"} <= names


def test_run_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/peak"
    assert main(["run", "peak_hours", f"{data_dir}/sf0.01", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_parameters_reach_the_job(spark, data_dir, scratch):
    out = f"{scratch}/live"
    assert main(["run", "live_status", f"{data_dir}/sf0.01", "--out", out,
                 "--set", "now=2026-03-04T12:00:00Z", "--set", "lookback=2 minutes"]) == 0
    earliest = spark.read.parquet(out).agg({"timestamp": "min"}).first()[0]
    assert earliest.isoformat() >= "2026-03-04T11:58:00"


def test_ingest_from_a_folder(spark, data_dir, scratch):
    records = spark.read.parquet(f"{data_dir}/sf0.01/telemetry_records.parquet")
    records.write.parquet(f"{scratch}/records")
    assert main(["ingest", f"{scratch}/table", "--folder", f"{scratch}/records", "--once", "--format", "json",
                 "--checkpoint", f"{scratch}/checkpoint", "--quarantine", f"{scratch}/bad"]) == 0
    assert spark.read.json(f"{scratch}/table").count() + spark.read.parquet(f"{scratch}/bad").count() == records.count()
