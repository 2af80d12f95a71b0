"""Stored fleet tables follow late, corrected and repeated input."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from fleetpulse.operators.alerts import generate_alerts
from fleetpulse.operators.motion import vehicle_metrics_hourly
from fleetpulse.operators.rollups import MESSAGES_DAILY_SUMMARY_SQL
from fleetpulse.operators.routing import ingest_device_messages
from fleetpulse.plans import ingest as jobs
from fleetpulse.sources.store import merged_through
from fleetpulse.sources.streams import await_all, read_file_stream
from fleetpulse.sources.tables import (DEVICE_MESSAGES_SCHEMA, RESOLUTIONS_SCHEMA, read_device_messages,
                                       read_registry)
from fleetpulse.streaming.fleet_tables import read_fleet_table, start_fleet_tables
from tests.oracle import assert_same_rows
from tests.test_boundaries import readings_df

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def _rows(df, *columns):
    def rounded(v):
        return f"{v:.9g}" if isinstance(v, float) else v
    return sorted((tuple(rounded(v) for v in row) for row in df.select(*columns).collect()), key=repr)


def test_tables_do_not_depend_on_batches(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    messages = read_device_messages(spark, source)
    # Dealt at random, so readings arrive out of order; a tenth is delivered twice.
    messages.union(messages.sample(0.1, seed=5)).repartition(3).write.parquet(f"{scratch}/feed")
    query = start_fleet_tables(read_file_stream(spark, f"{scratch}/feed", DEVICE_MESSAGES_SCHEMA, 1),
                               read_registry(spark, source), f"{scratch}/tables", f"{scratch}/checkpoint", trigger=None)
    await_all(spark, [query])
    tables = {name: read_fleet_table(spark, f"{scratch}/tables", name)
              for name in ("telemetry", "hourly_metrics", "alerts", "daily_summary")}
    readings = ingest_device_messages(messages)
    landed = readings.withColumnRenamed("timestamp", "event_time")
    assert _rows(tables["telemetry"], *readings.columns) == _rows(readings, *readings.columns)
    for name, expected in (("hourly_metrics", vehicle_metrics_hourly(landed)), ("alerts", generate_alerts(landed))):
        assert _rows(tables[name], *expected.columns) == _rows(expected, *expected.columns)
    assert_same_rows(tables["daily_summary"], source, MESSAGES_DAILY_SUMMARY_SQL)


def test_a_table_that_fails_stops_the_job(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    (open(f"{scratch}/alerts", "w")).close()    # a file where the alerts table should go
    query = start_fleet_tables(read_file_stream(spark, f"{source}/device_messages.parquet", DEVICE_MESSAGES_SCHEMA),
                               read_registry(spark, source), scratch, f"{scratch}/checkpoint", trigger=None)
    with pytest.raises(Exception):
        await_all(spark, [query])


def test_alerts_table_follows_corrections_and_resolutions(spark, scratch):
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": NOON, "engine_temp": 120, "fuel_level": 5},
                              {"vehicle_id": "W", "event_time": NOON, "speed": 130}])
    none = spark.createDataFrame([], RESOLUTIONS_SCHEMA)
    table = f"{scratch}/alerts"
    first = jobs.update_alerts(spark, table, log, none)
    assert _rows(first, "vehicle_id", "alert_type", "resolved") == [
        ("V", "High Temperature", False), ("V", "Low Fuel", False), ("W", "Excessive Speed", False)]
    # A correction takes the temperature back, and an operator closes the speed alert.
    log = log.unionByName(readings_df(spark, [{"ingest_seq": 3, "vehicle_id": "V", "event_time": NOON, "engine_temp": 90,
                                               "fuel_level": 4}]))
    actions = spark.createDataFrame([{"resolution_id": 1, "vehicle_id": "W", "alert_type": " excessive speed ",
                                      "resolved_at": NOON}], RESOLUTIONS_SCHEMA)
    expected = [("V", "Low Fuel", False), ("W", "Excessive Speed", True)]
    for _ in range(2):
        assert _rows(jobs.update_alerts(spark, table, log, actions), "vehicle_id", "alert_type", "resolved") == expected


def test_an_action_that_closes_nothing_is_noted(spark, scratch):
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": NOON, "engine_temp": 120}])
    action = spark.createDataFrame([{"resolution_id": 7, "vehicle_id": "X", "alert_type": "Low Fuel", "resolved_at": NOON}], RESOLUTIONS_SCHEMA)
    table = f"{scratch}/alerts"
    jobs.update_alerts(spark, table, log, action.limit(0))
    files = [sorted(jobs.update_alerts(spark, table, log, action).inputFiles()) for _ in range(2)]
    assert files[0] == files[1] and merged_through(spark, f"{table}/merged", "readings", "actions")[1] == 7
    assert spark.read.parquet(f"{table}/merged").count() == 2
