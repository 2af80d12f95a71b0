"""Physical plans: filters reach the scan, unused columns are not read, and
no batch job runs Python per row."""

from __future__ import annotations

import re

import pytest

from fleetpulse.plans import analytics, dashboards, ingest


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lookback_reaches_the_scan(spark, data_dir, capsys):
    plan = plan_text(dashboards.live_status(spark, f"{data_dir}/sf0.01"), capsys)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "vehicle_readings" in line]
    assert scan and "GreaterThan(event_time," in scan[0]


def test_unused_columns_are_not_read(spark, data_dir, capsys):
    plan = plan_text(dashboards.vehicle_count_by_type(spark, f"{data_dir}/sf0.01"), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"ingest_seq", "vehicle_id", "vehicle_type", "event_time"}


def test_chosen_vehicles_are_selected_before_dedup(spark, data_dir, capsys):
    plan = plan_text(dashboards.latest_status(spark, f"{data_dir}/sf0.01"), capsys)
    join = plan.find("LeftSemi")
    dedup = plan.find("row_number()")
    assert join != -1 and dedup != -1 and join > dedup   # printed top-down: the join sits below


JOBS = [dashboards.hourly_fleet_summary, dashboards.latest_status, analytics.vehicle_metrics_hourly,
        analytics.resolve_alerts, analytics.vehicle_trips, analytics.fleet_overview,
        ingest.validate_messages, ingest.bridge_route_messages, ingest.ingest_throughput]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_per_row(spark, data_dir, capsys, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.01"), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [analytics.vehicle_metrics_hourly, analytics.segment_distance, analytics.refuel_events])
def test_deduplication_and_pairing_share_one_shuffle(spark, data_dir, capsys, job):
    """In each branch the log is dealt out once; only slice edges are dealt again, by vehicle alone."""
    plan = plan_text(job(spark, f"{data_dir}/sf0.01"), capsys)
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\), REPARTITION_BY_COL", plan)
    assert len(keys) == 2 and all("_slice" in k for k in keys)
    assert not re.search(r"hashpartitioning\([^)]*event_time", plan)


def test_pairing_reuses_its_shuffle(spark, data_dir, capsys):
    df = analytics.vehicle_metrics_hourly(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = plan_text(df, capsys)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1
