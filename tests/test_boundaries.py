"""Hand-built rows at each threshold and edge: NULLs, ties, empty input,
exact lookback bounds, late readings and per-vehicle limits.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators import alerts, dashboards, motion, recent, rollups
from fleetpulse.operators.dedup import current_readings
from fleetpulse.operators.selection import newest
from fleetpulse.sources.tables import READINGS_SCHEMA

NOW = datetime(2026, 3, 5, tzinfo=timezone.utc)


def readings_df(spark, rows):
    """Landed readings from dicts; unspecified columns are NULL."""
    doubles = {f.name for f in READINGS_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
    full = []
    for i, r in enumerate(rows):
        base = {"ingest_seq": i + 1, "kafka_partition": 0, "log_time": r.get("event_time"),
                "processed_at": r.get("event_time")}
        base.update(r)
        full.append(tuple(float(base[n]) if n in doubles and base.get(n) is not None else base.get(n)
                          for n in READINGS_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def at(minutes_before_now: float):
    return NOW - timedelta(minutes=minutes_before_now)


THRESHOLDS = [
    # temp, fuel, speed, speed band, score, panel label (None: not selected), first alert
    (90, 50, 29.99, "0-30 km/h", 70, None, None),
    (90, 50, 30, "30-60 km/h", 70, None, None),
    (94.99, 20.01, 40, "30-60 km/h", 100, None, None),
    (94.99, 20.01, 80, "60-90 km/h", 100, None, None),
    (95, 50, 60, "60-90 km/h", 70, None, None),
    (90, 20, 60, "60-90 km/h", 70, None, None),
    (100, 20, 100, "90+ km/h", 70, None, None),
    (100.01, 50, 90, "90+ km/h", 70, "OK", None),
    (110, 10, 120, "90+ km/h", 70, "OK", None),
    (110.01, 9, 121, "90+ km/h", 70, "CRITICAL: High Temperature", "High Temperature"),
    (90, 9.99, 121, "90+ km/h", 70, "CRITICAL: Low Fuel", "Low Fuel"),
    (90, 50, 120.01, "90+ km/h", 70, "WARNING: Excessive Speed", "Excessive Speed"),
    (None, 5, 50, "30-60 km/h", 70, "CRITICAL: Low Fuel", "Low Fuel"),
    (None, None, None, "90+ km/h", 70, None, None),
]


@pytest.fixture()
def threshold_readings(spark):
    rows = [{"vehicle_id": f"V{i:02d}", "event_time": at(10 + i), "engine_temp": t,
             "fuel_level": f, "speed": s} for i, (t, f, s, *_rest) in enumerate(THRESHOLDS)]
    return current_readings(readings_df(spark, rows))


def test_speed_bands(threshold_readings):
    got = dict(map(tuple, dashboards.speed_histogram(threshold_readings, now=NOW).collect()))
    expected = {}
    for *_x, band, _s, _l, _a in [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in THRESHOLDS]:
        expected[band] = expected.get(band, 0) + 1
    assert got == expected


def test_efficiency_score_is_exact_mean(threshold_readings):
    score = dashboards.efficiency_score(threshold_readings, now=NOW).first()[0]
    points = [r[4] for r in THRESHOLDS]
    assert score == round(sum(points) / len(points) + 1e-12, 2)
    assert 70 <= score <= 100


def test_critical_panel_labels(threshold_readings):
    got = {r.vehicle_id: r.alert_type for r in dashboards.critical_alerts(threshold_readings, now=NOW).collect()}
    expected = {f"V{i:02d}": r[5] for i, r in enumerate(THRESHOLDS) if r[5] is not None}
    assert got == expected


def test_alert_counts_count_each_reading_once(threshold_readings):
    got = dict(map(tuple, dashboards.alert_counts(threshold_readings, now=NOW).collect()))
    expected = {}
    for r in THRESHOLDS:
        if r[6]:
            expected[r[6]] = expected.get(r[6], 0) + 1
    assert got == expected


def test_one_alert_per_rule_and_stable_ids(threshold_readings):
    raised = alerts.generate_alerts(threshold_readings)
    by_vehicle = {}
    for r in raised.collect():
        by_vehicle.setdefault(r.vehicle_id, set()).add(r.alert_type)
    assert by_vehicle["V09"] == {"High Temperature", "Low Fuel", "Excessive Speed"}
    ids = [r.alert_id for r in raised.orderBy("alert_id").collect()]
    again = [r.alert_id for r in alerts.generate_alerts(threshold_readings).orderBy("alert_id").collect()]
    assert ids == again and len(set(ids)) == len(ids)


def test_empty_input(spark):
    empty = current_readings(readings_df(spark, []))
    assert dashboards.high_temperature_count(empty, now=NOW).collect()[0][0] == 0
    assert dashboards.low_fuel_vehicle_count(empty, now=NOW).collect()[0][0] == 0
    assert dashboards.active_vehicles(empty, now=NOW).collect()[0][0] == 0
    assert dashboards.efficiency_score(empty, now=NOW).collect()[0][0] is None
    assert dashboards.total_distance(empty, now=NOW).collect()[0][0] is None
    assert dashboards.speed_by_type(empty, now=NOW).count() == 0
    assert rollups.fleet_overview(empty, now=NOW).count() == 1


def test_lookback_bounds_and_future_rows(spark):
    rows = [{"vehicle_id": "A", "event_time": at(60), "speed": 1.0},      # exactly now - 1 hour
            {"vehicle_id": "B", "event_time": at(59.99), "speed": 1.0},
            {"vehicle_id": "C", "event_time": at(-5), "speed": 1.0}]      # clock ahead of now
    r = current_readings(readings_df(spark, rows))
    assert {x.vehicle_id for x in dashboards.temperature_by_vehicle(r, now=NOW).collect()} == {"B", "C"}


def test_range_is_strict(spark):
    start, end = at(120), at(60)
    rows = [{"vehicle_id": "A", "event_time": start, "speed": 1.0},
            {"vehicle_id": "A", "event_time": at(90), "speed": 2.0},
            {"vehicle_id": "A", "event_time": end, "speed": 3.0}]
    out = dashboards.speed_series(current_readings(readings_df(spark, rows)), start, end).collect()
    assert [x.speed for x in out] == [2.0]


def test_last_landed_copy_wins(spark):
    t = at(5)
    rows = [{"ingest_seq": 5, "vehicle_id": "A", "event_time": t, "speed": 10.0},
            {"ingest_seq": 9, "vehicle_id": "A", "event_time": t, "speed": 11.0},
            {"ingest_seq": 9, "vehicle_id": "A", "event_time": t, "speed": 11.0},
            {"ingest_seq": 7, "vehicle_id": "A", "event_time": t, "speed": 12.0}]
    out = current_readings(readings_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].speed == 11.0 and out[0].ingest_seq == 9


def test_newest_scopes(spark):
    rows = [{"vehicle_id": v, "event_time": at(m + (0 if v == "A" else 10))}
            for v in ("A", "B") for m in (1, 2, 3)]
    r = current_readings(readings_df(spark, rows))
    per = newest(r, 2, ["A", "B"]).groupBy("vehicle_id").count().collect()
    assert {x.vehicle_id: x["count"] for x in per} == {"A": 2, "B": 2}
    glob = newest(r, 2, ["A", "B"], scope="global").collect()
    assert [x.vehicle_id for x in glob] == ["A", "A"]
    assert glob[0].event_time > glob[1].event_time


def test_filter_then_limit_versus_limit_then_filter(spark):
    rows = [{"vehicle_id": "A", "event_time": at(100), "engine_temp": 120.0}]
    rows += [{"vehicle_id": "A", "event_time": at(m), "engine_temp": 80.0} for m in range(1, 40)]
    r = current_readings(readings_df(spark, rows))
    assert recent.hot_readings(r, ["A"], n=10).count() == 1
    assert recent.recent_overheating(r, ["A"], n=30).count() == 0


def test_latest_means_greatest_event_time(spark):
    rows = [{"vehicle_id": "A", "event_time": at(1), "speed": 50.0},
            {"vehicle_id": "A", "event_time": at(30), "speed": 99.0}]   # lands later, older reading
    r = current_readings(readings_df(spark, rows))
    out = recent.latest_status(r, ["A"]).collect()
    assert len(out) == 1 and out[0].speed == 50.0


def test_correlation_null_cases(spark):
    const = [{"vehicle_id": "A", "event_time": at(m), "speed": 50.0, "engine_temp": 80.0 + m}
             for m in range(5)]
    r = current_readings(readings_df(spark, const))
    assert recent.speed_temperature_correlation(r, ["A"]).first()[0] is None
    one = current_readings(readings_df(spark, const[:1]))
    assert recent.speed_temperature_correlation(one, ["A"]).first()[0] is None
    line = [{"vehicle_id": "A", "event_time": at(m), "speed": 10.0 * m, "engine_temp": 80.0 + m}
            for m in range(5)]
    value = recent.speed_temperature_correlation(current_readings(readings_df(spark, line)), ["A"]).first()[0]
    assert value == pytest.approx(1.0)


def test_fuel_used_and_refuel(spark):
    levels = [50.0, 40.0, 90.0, 85.0]
    rows = [{"vehicle_id": "A", "event_time": at(40 - 10 * i), "fuel_level": f, "speed": 0.0}
            for i, f in enumerate(levels)]
    r = current_readings(readings_df(spark, rows))
    used = motion.fuel_consumption(r).groupBy().agg(F.sum("fuel_used")).first()[0]
    assert used == pytest.approx(15.0)
    refuels = motion.refuel_events(r).collect()
    assert [(x.fuel_before, x.fuel_after, x.rise) for x in refuels] == [(40.0, 90.0, 50.0)]


def test_segment_crossing_an_hour(spark):
    t1 = datetime(2026, 3, 3, 10, 50, tzinfo=timezone.utc)
    rows = [{"vehicle_id": "A", "event_time": t1, "speed": 60.0},
            {"vehicle_id": "A", "event_time": t1 + timedelta(minutes=20), "speed": 30.0}]
    r = current_readings(readings_df(spark, rows))
    hourly = {x.hour.hour: x.distance_traveled for x in motion.vehicle_metrics_hourly(r).collect()}
    assert hourly == {10: 0.0, 11: pytest.approx(20.0)}


def test_long_gap_counts_no_distance(spark):
    t1 = datetime(2026, 3, 3, 10, 0, tzinfo=timezone.utc)
    rows = [{"vehicle_id": "A", "event_time": t1, "speed": 60.0},
            {"vehicle_id": "A", "event_time": t1 + timedelta(minutes=61), "speed": 30.0},
            {"vehicle_id": "A", "event_time": t1 + timedelta(minutes=121), "speed": 30.0}]
    r = current_readings(readings_df(spark, rows))
    got = [x.distance_km for x in motion.segment_distance(r).orderBy("timestamp").collect()]
    assert got == [0.0, 0.0, pytest.approx(30.0)]


def test_interpolation_reproduces_fixes(spark):
    t1 = datetime(2026, 3, 3, 10, 0, tzinfo=timezone.utc)
    rows = [{"vehicle_id": "A", "event_time": t1, "latitude": 47.0, "longitude": 8.0},
            {"vehicle_id": "A", "event_time": t1 + timedelta(minutes=4), "latitude": 47.4,
             "longitude": 8.8},
            {"vehicle_id": "A", "event_time": t1 + timedelta(minutes=5), "latitude": 0.0,
             "longitude": 0.0}]
    r = current_readings(readings_df(spark, rows))
    out = motion.interpolate_positions(r).orderBy("grid_time").collect()
    assert [x.grid_time.minute for x in out] == [0, 1, 2, 3]
    assert (out[0].latitude, out[0].longitude) == (47.0, 8.0)
    assert out[2].latitude == pytest.approx(47.2) and out[2].longitude == pytest.approx(8.4)


def test_very_large_speeds_count(spark):
    from datetime import datetime, timedelta
    rows = [("A", datetime(2026, 3, 2, 12) + timedelta(minutes=i), v, 50.0, 90.0) for i, v in enumerate([1e13, 10.0, 9e12, 9e12])]
    r = spark.createDataFrame(rows, "vehicle_id string, event_time timestamp, speed double, fuel_level double, engine_temp double")
    mean = (1e13 + 10 + 1.8e13) / 4
    assert motion.vehicle_metrics_hourly(r).first().avg_speed == pytest.approx(mean)
    trip = motion.vehicle_trips(r).first()
    assert trip.avg_speed == pytest.approx(mean) and trip.distance_km == pytest.approx((1e13 + 10 + 9e12) / 60)
