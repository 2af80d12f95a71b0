"""Standing places equal density clustering over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from fleetpulse.operators import places
from fleetpulse.operators.dedup import current_readings
from fleetpulse.sources.tables import read_readings


def clustered(fixes: list[tuple[str, float, float]], radius_m: float, min_fixes: int) -> list[tuple]:
    """Plain density clustering of (vehicle, latitude, longitude)."""
    spots, which, counts = np.unique(np.array([f[1:] for f in fixes]).reshape(-1, 2), axis=0, return_inverse=True, return_counts=True)
    lat, lon = np.radians(spots).T
    near = np.zeros((len(spots), len(spots)), bool)
    for i in range(len(spots)):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        near[i] = 2 * 6371008.8 * np.arcsin(np.minimum(1, np.sqrt(a))) <= radius_m
    dense = near @ counts >= min_fixes
    names = np.where(dense, np.arange(len(spots)), len(spots))
    linked = near & dense & dense[:, None]
    while True:
        lower = np.minimum(names, np.where(linked, names, len(spots)).min(axis=1, initial=len(spots)))
        if (lower == names).all():
            break
        names = lower
    rows = []
    for name in set(names[dense]):
        mine = [f for f, w in zip(fixes, which.ravel()) if names[w] == name]
        rows.append((*min(f[1:] for f in mine), len(mine), len({f[0] for f in mine}), np.mean([f[1] for f in mine]), np.mean([f[2] for f in mine])))
    return sorted(rows)


def same(found, expected) -> None:
    found = sorted(tuple(r) for r in found.collect())
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert np.allclose(np.array(found, float).reshape(-1, 6), np.array(expected, float).reshape(-1, 6), rtol=0, atol=1e-9)


@pytest.mark.parametrize("folder,radius,least", [("sf0.01", 100, 5), ("odd", 100, 5), ("sf0.1", 100, 5), ("sf0.01", 3000, 3)])
def test_places_equal_all_pairs(spark, data_dir, folder, radius, least):
    readings = current_readings(read_readings(spark, f"{data_dir}/{folder}"))
    fixes = [(r["vehicle_id"], r["latitude"], r["longitude"]) for r in readings.where("speed <= 0").collect()
             if None not in (r["latitude"], r["longitude"]) and (r["latitude"], r["longitude"]) != (0, 0)]
    expected = clustered(fixes, radius, least)
    assert expected
    same(places.standing_places(readings, radius, least), expected)


@pytest.mark.parametrize("latitude", [0.0, 52.0, -71.0, 89.9])
def test_chains_gaps_and_the_date_line(spark, latitude):
    """Made for the test: spots strewn around one point on the line where longitudes wrap."""
    draw = np.random.default_rng(round(latitude) + 100)
    metres = np.concatenate([draw.uniform(-700, 700, (300, 2)), draw.normal(0, 30, (200, 2))])
    lat = latitude + metres[:, 0] / 111_195
    lon = (180 + metres[:, 1] / 111_195 / np.cos(np.radians(latitude)) + 180) % 360 - 180
    fixes = [(f"V{i % 7}", round(float(a), 6), round(float(b), 6)) for i, (a, b) in enumerate(zip(lat, lon))]
    table = spark.createDataFrame([(*f, 0.0) for f in fixes], "vehicle_id string, latitude double, longitude double, speed double")
    same(places.standing_places(table), clustered(fixes, 100, 5))
    assert places.standing_places(table.limit(0)).collect() == []
