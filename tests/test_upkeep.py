"""Upkeep reports and fleet counts against plain loops."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from fleetpulse.operators import quality, upkeep
from fleetpulse.operators.dedup import current_readings
from fleetpulse.operators.sequence import sliced_readings
from fleetpulse.plans import analytics as jobs
from fleetpulse.sources.tables import read_readings, read_registry
from tests.oracle import duckdb_rows

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def looped_drifts(rows, registry, slack=1.0, threshold=60.0):
    """The score followed from reading to reading."""
    found, open_run = [], {}
    scores = defaultdict(float)
    for vehicle, at, speed, temp in sorted(rows, key=lambda r: (r[0], r[1])):
        if speed is None or temp is None or vehicle not in registry:
            continue
        base, top = registry[vehicle]
        score = max(0.0, scores[vehicle] + temp - (base + 20 * speed / top) - 2.5 - slack)
        scores[vehicle] = score
        if score > 0:
            run = open_run.setdefault(vehicle, {"start": at, "detected": None, "peak": 0.0})
            run["end"], run["peak"] = at, max(run["peak"], score)
            if score > threshold and run["detected"] is None:
                run["detected"] = at
        elif vehicle in open_run:
            found.append((vehicle, open_run.pop(vehicle)))
    found += open_run.items()
    return sorted((v, r["start"], r["detected"], r["end"], round(r["peak"], 6)) for v, r in found if r["detected"])


def as_rows(drifts):
    return sorted((r["vehicle_id"], r["started_at"], r["detected_at"], r["ended_at"], round(r["peak_score"], 6)) for r in drifts.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_following_the_score(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = current_readings(read_readings(spark, source)).select("vehicle_id", "event_time", "speed", "engine_temp").collect()
    registry = {r["vehicle_id"]: (r["base_engine_temp"], r["max_speed"]) for r in read_registry(spark, source).collect() if (r["max_speed"] or 0) > 0}
    assert as_rows(jobs.engine_temperature_drift(spark, source)) == looped_drifts([tuple(r) for r in rows], registry)


def test_planted_drift_is_found_although_no_reading_stands_out(spark):
    """Made for the test: one engine runs 4 degrees hotter from the second day on."""
    draw = np.random.default_rng(1)
    rows = []
    for vehicle, extra in (("A", 0.0), ("B", 4.0)):
        for i in range(600):
            speed = float(draw.uniform(0, 100))
            noise = float(draw.uniform(-5, 10)) + (extra if i >= 300 else 0)
            rows.append((i, vehicle, (START + timedelta(minutes=5 * i)).replace(tzinfo=None), speed, 80 + 20 * speed / 100 + noise))
    log = spark.createDataFrame(rows, "ingest_seq long, vehicle_id string, event_time timestamp, speed double, engine_temp double")
    registry = spark.createDataFrame([("A", 80.0, 100.0), ("B", 80.0, 100.0), ("C", 80.0, 0.0)], "vehicle_id string, base_engine_temp double, max_speed double")
    found = upkeep.engine_temperature_drift(sliced_readings(log), registry, slack=2.0, threshold=100.0)
    expected = looped_drifts([r[1:] for r in rows], {"A": (80.0, 100.0), "B": (80.0, 100.0)}, 2.0, 100.0)
    assert as_rows(found) == expected and {v for v, *_ in expected} == {"B"}


def test_median_slope_of_many_points_is_exact(monkeypatch):
    draw = np.random.default_rng(2)
    x, y = np.cumsum(draw.uniform(0.1, 1, 300)), np.cumsum(draw.normal(3, 40, 300))
    i, j = np.triu_indices(300, 1)
    expected = np.median((y[j] - y[i]) / (x[j] - x[i]))
    assert upkeep.median_slope(x, y) == expected
    monkeypatch.setattr(upkeep, "SLOPES", 4000)
    assert upkeep.median_slope(x, y) == expected
    assert upkeep.median_slope(x, np.zeros(300)) == 0


def test_forecast_survives_faulty_readings_and_hits_held_out_days(spark):
    """Made for the test: 200 km a day, with a fifth of the odometer values broken."""
    draw = np.random.default_rng(3)
    days = [(h, int(50_000 + 200 * h / 24)) for h in range(24 * 20)]
    broken = [(h, int(draw.integers(0, 10 ** 6)) if draw.random() < 0.2 else km) for h, km in days]
    rows = [(h, "T", (START + timedelta(hours=h)).replace(tzinfo=None), km) for h, km in broken[:24 * 10]] + [(999, "ONE", START.replace(tzinfo=None), 5)]
    log = spark.createDataFrame(rows, "ingest_seq long, vehicle_id string, event_time timestamp, odometer int")
    row, = upkeep.service_forecast(sliced_readings(log), interval_km=1000).collect()
    assert abs(row["km_per_day"] - 200) < 5
    reached = next(h for h, km in days if km >= row["next_service_km"])
    assert abs(row["days_left"] - (reached - (24 * 10 - 1)) / 24) < 0.2


@pytest.mark.parametrize("hours", [1, 24])
def test_rolling_counts_are_close_and_merge_in_any_pieces(spark, data_dir, hours):
    source = f"{data_dir}/sf0.1"
    log = read_readings(spark, source)
    _, exact = duckdb_rows(source, f"""
        WITH h AS (SELECT DISTINCT vehicle_id, date_trunc('hour', timezone('UTC', event_time)) AS hour FROM vehicle_readings)
        SELECT a.hour, count(DISTINCT b.vehicle_id) FROM (SELECT DISTINCT hour FROM h) a
        JOIN h b ON b.hour <= a.hour AND b.hour > a.hour - INTERVAL {hours} HOUR GROUP BY a.hour""")
    pieces = quality.hourly_vehicle_sketches(log.where("ingest_seq % 3 = 0")).unionByName(quality.hourly_vehicle_sketches(log.where("ingest_seq % 3 < 2")))
    found = {r["hour"]: r["vehicles_estimate"] for r in quality.rolling_active_vehicles(pieces.unionByName(quality.hourly_vehicle_sketches(log.where("ingest_seq % 3 = 2"))), hours).collect()}
    assert set(found) == {hour for hour, _ in exact}
    assert np.mean([abs(found[hour] - n) <= 0.05 * n for hour, n in exact]) >= 0.95
