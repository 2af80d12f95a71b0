"""Simplified tracks: the line stays near every fix, and no kept fix is idle."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from fleetpulse.operators import tracks
from fleetpulse.operators.dedup import current_readings
from fleetpulse.operators.sequence import sliced_readings
from fleetpulse.plans import analytics as jobs
from fleetpulse.session import ship_package
from fleetpulse.sources.tables import READINGS_SCHEMA, read_readings


def check(fixes: list[tuple], kept: list[tuple], tolerance: float) -> None:
    """``fixes`` and ``kept`` hold (vehicle, time, latitude, longitude)."""
    by_vehicle, chosen = defaultdict(list), defaultdict(set)
    for vehicle, at, *place in fixes:
        if None not in place and place != [0.0, 0.0]:
            by_vehicle[vehicle].append((at, *place))
    for vehicle, at, *place in kept:
        assert (at, *place) in by_vehicle[vehicle]
        chosen[vehicle].add(at)
    assert set(chosen) == set(by_vehicle) and sum(map(len, chosen.values())) == len(kept)
    for vehicle, line in by_vehicle.items():
        line.sort()
        points = np.array([p[1:] for p in line])
        stay = [i for i, p in enumerate(line) if p[0] in chosen[vehicle]]
        assert stay[0] == 0 and stay[-1] == len(line) - 1
        furthest = lambda a, b: tracks.distances(points[a + 1:b], points[a], points[b]).max(initial=0)
        assert all(furthest(a, b) <= tolerance + 1e-9 for a, b in zip(stay, stay[1:]))
        assert all(furthest(a, b) > tolerance for a, b in zip(stay, stay[2:]))


def rows_of(df, time):
    return [(r["vehicle_id"], r[time], r["latitude"], r["longitude"]) for r in df.collect()]


@pytest.mark.parametrize("folder,tolerance", [("sf0.01", 0.001), ("odd", 0.001), ("sf0.01", 0.05)])
def test_bound_and_economy(spark, data_dir, folder, tolerance):
    source = f"{data_dir}/{folder}"
    kept = rows_of(jobs.simplify_tracks(spark, source, tolerance), "timestamp")
    check(rows_of(current_readings(read_readings(spark, source)), "event_time"), kept, tolerance)


def test_long_tracks_over_many_groups(spark):
    """Made for the test: one vehicle parks for days, one drives straight, one wanders for a month."""
    ship_package(spark)
    draw, start = np.random.default_rng(4), datetime(2026, 3, 2)
    hours = np.arange(0, 700, 0.5)
    wander = np.cumsum(draw.normal(0, 0.0006, (len(hours), 2)), axis=0) + 50
    places = {"PARKED": np.full((len(hours), 2), 48.5), "STRAIGHT": np.stack([hours / 100 + 1, hours / 50 + 1], axis=1), "WANDERS": wander}
    rows = [{"ingest_seq": i, "vehicle_id": v, "event_time": start + timedelta(hours=float(h)), "latitude": float(a), "longitude": float(b)}
            for v, line in places.items() for i, (h, (a, b)) in enumerate(zip(hours, line))]
    log = spark.createDataFrame(rows, READINGS_SCHEMA)
    kept = rows_of(tracks.simplify_tracks(sliced_readings(log)), "timestamp")
    check(rows_of(log, "event_time"), kept, 0.001)
    assert sum(r[0] != "WANDERS" for r in kept) == 4


def test_hull_keeps_every_corner():
    points = np.random.default_rng(5).normal(size=(200, 2)).round(2)
    corners = tracks.hull(points)
    for way in np.random.default_rng(6).normal(size=(100, 2)):
        assert np.isclose((points @ way).max(), (corners @ way).max())
    assert len(corners) < 40
