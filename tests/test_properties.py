"""The distributed algorithms equal simple single-machine versions on random
data built in the test: sliced pairing, radix percentiles, as-of resolution
and two-level running totals."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from fleetpulse.operators.alerts import resolve_alerts
from fleetpulse.operators.quality import running_totals
from fleetpulse.operators.quantiles import nearest_rank
from fleetpulse.operators.sequence import with_previous

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("seed,split", [(1, "1 hour"), (2, "7 minutes"), (3, "1 day")])
def test_with_previous_equals_lag(spark, seed, split):
    rng = random.Random(seed)
    rows = []
    for v in ("A", "B", "C"):
        t = T0
        for _ in range(rng.randint(1, 120)):
            t += timedelta(seconds=rng.choice([1, 30, 300, 3600, 7200, 86400 * 2]))
            rows.append((v, t, rng.choice([None, rng.uniform(0, 130)])))
    df = spark.createDataFrame(rows, "vehicle_id string, event_time timestamp, speed double")
    got = {(r.vehicle_id, r.event_time): (r.prev_event_time, r.prev_speed)
           for r in with_previous(df, ["speed"], split=split).collect()}
    expected = {}
    for v in ("A", "B", "C"):
        seq = sorted((r for r in rows if r[0] == v), key=lambda r: r[1])
        prev = (None, None)
        for r in seq:
            expected[(v, r[1].replace(tzinfo=None))] = prev
            prev = (r[1].replace(tzinfo=None), r[2])
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_nearest_rank_equals_sorting(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in ("x", "y", "z"):
        n = rng.randint(1, 300)
        rows += [(g, rng.choice([rng.randint(-5, 5), rng.randint(-10**12, 10**12)])) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v long")
    percents = {"p1": 1, "p50": 50, "p90": 90, "p95": 95, "p100": 100}
    got = {r.g: tuple(r[p] for p in percents) for r in nearest_rank(df, ["g"], "v", percents).collect()}
    for g in ("x", "y", "z"):
        values = sorted(v for gg, v in rows if gg == g)
        want = tuple(values[max(1, math.ceil(p * len(values) / 100)) - 1] for p in percents.values())
        assert got[g] == want


def test_resolution_is_earliest_action_at_or_after(spark):
    rng = random.Random(6)
    types = ["High Temperature", "Low Fuel"]
    alerts = [(rng.choice("AB"), rng.choice(types), T0 + timedelta(minutes=rng.randint(0, 6000)))
              for _ in range(200)]
    actions = [(rng.choice("AB"), rng.choice([t.lower() + " ", t.upper(), t]),
                T0 + timedelta(minutes=rng.randint(0, 6000))) for t in types for _ in range(30)]
    actions.append((alerts[0][0], alerts[0][1], alerts[0][2]))          # same instant resolves
    alerts_df = spark.createDataFrame(alerts, "vehicle_id string, alert_type string, timestamp timestamp")
    actions_df = spark.createDataFrame(actions, "vehicle_id string, alert_type string, resolved_at timestamp")
    got = {(r.vehicle_id, r.alert_type, r.timestamp): r.resolved_at
           for r in resolve_alerts(alerts_df, actions_df).collect()}
    for v, t, ts in alerts:
        matches = [a for (av, at, a) in actions if av == v and at.strip().lower() == t.lower() and a >= ts]
        want = min(matches).replace(tzinfo=None) if matches else None
        assert got[(v, t, ts.replace(tzinfo=None))] == want


def test_running_totals_equal_cumulative_sums(spark):
    rng = random.Random(7)
    idx = sorted(rng.sample(range(0, 50_000), 400))
    rows = [(i, rng.randint(0, 9)) for i in idx]
    df = spark.createDataFrame(rows, "k long, n long")
    got = {r.k: r.total_n for r in running_totals(df, "k", ["n"], outer_size=1000).collect()}
    total = 0
    for k, n in rows:
        total += n
        assert got[k] == total


@pytest.mark.parametrize("split", ["5 minutes", "1 hour"])
def test_trips_equal_sequential_split(spark, split):
    from fleetpulse.operators.motion import vehicle_trips
    rng = random.Random(8)
    rows = []
    for v in ("A", "B"):
        t = T0
        for _ in range(150):
            t += timedelta(seconds=rng.choice([60, 600, 1800, 3600, 3601, 7200]))
            rows.append((v, t, rng.choice([None, rng.uniform(0, 120)]), rng.uniform(5, 100)))
    df = spark.createDataFrame(rows, "vehicle_id string, event_time timestamp, speed double, "
                                     "fuel_level double")
    got = {(r.vehicle_id, r.trip_start): (r.trip_end, r.readings)
           for r in vehicle_trips(df, split=split).collect()}
    want = {}
    for v in ("A", "B"):
        seq = sorted((r for r in rows if r[0] == v), key=lambda r: r[1])
        start, prev, n = None, None, 0
        for r in seq:
            if prev is None or (r[1] - prev).total_seconds() > 3600:
                if start is not None:
                    want[(v, start.replace(tzinfo=None))] = (prev.replace(tzinfo=None), n)
                start, n = r[1], 0
            n += 1
            prev = r[1]
        want[(v, start.replace(tzinfo=None))] = (prev.replace(tzinfo=None), n)
    assert got == want
