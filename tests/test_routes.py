"""Route deviation equals a plain-Python computation of the distance from
each fix to its vehicle's planned route."""

from __future__ import annotations

import math

import pytest

from fleetpulse.operators.dedup import current_readings
from fleetpulse.operators.registry import route_adherence, route_deviation
from fleetpulse.sources.tables import read_readings, read_registry

KM_PER_DEGREE = 6371.0088 * math.pi / 180.0


def distance_to_route(lat, lon, route):
    pts = [((p["lon"] - lon) * KM_PER_DEGREE * math.cos(math.radians(lat)),
            (p["lat"] - lat) * KM_PER_DEGREE) for p in route]
    if len(pts) == 1:
        return math.hypot(*pts[0])
    best = math.inf
    for (ax, ay), (bx, by) in zip(pts, pts[1:]):
        dx, dy = bx - ax, by - ay
        length2 = dx * dx + dy * dy
        t = 0.0 if length2 == 0 else max(0.0, min(1.0, -(ax * dx + ay * dy) / length2))
        best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


def test_deviation_matches_plain_geometry(spark, data_dir):
    source = f"{data_dir}/odd"
    readings = current_readings(read_readings(spark, source))
    registry = read_registry(spark, source)
    routes = {r.vehicle_id: [p.asDict() for p in r.route] for r in registry.collect() if r.route}
    got = {(r.vehicle_id, r.timestamp): (r.deviation_km, r.on_route)
           for r in route_deviation(readings, registry).collect()}
    expected = {}
    for r in readings.collect():
        if r.vehicle_id not in routes or r.latitude is None or r.longitude is None:
            continue
        if r.latitude == 0.0 and r.longitude == 0.0:
            continue
        expected[(r.vehicle_id, r.event_time)] = distance_to_route(r.latitude, r.longitude,
                                                                  routes[r.vehicle_id])
    assert set(got) == set(expected)
    for key, d in expected.items():
        assert got[key][0] == pytest.approx(d, rel=1e-9, abs=1e-9)
        assert got[key][1] == (got[key][0] <= 1.0)


def test_daily_adherence_adds_up(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    readings = current_readings(read_readings(spark, source))
    registry = read_registry(spark, source)
    daily = route_adherence(readings, registry)
    assert daily.where("on_route_fixes > fixes OR on_route_share < 0 OR on_route_share > 1").count() == 0
    assert (daily.agg({"fixes": "sum"}).first()[0] == route_deviation(readings, registry).count())
