"""Tracks reduced to the fixes that a route map needs.

Each vehicle-hour is simplified on its own first. Then the fixes that are left,
a day's worth of hours together, are simplified again, in groups that overlap
half with those of the turn before, until no fix at the edge of an hour can go
either. A kept fix takes along the corners of the hull around the dropped ones
behind it: all of them lie near a line exactly if these corners do, since the
places near a line form a convex shape. So later turns see few points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.geo import has_fix
from fleetpulse.functions.time import bucket_index
from fleetpulse.operators.sequence import SLICE_COLUMN
from fleetpulse.session import materialize

FIXES = "array<struct<event_time: timestamp, latitude: double, longitude: double, passed: array<struct<latitude: double, longitude: double>>>>"
#: Hours whose fixes are simplified together after the first turn.
TOGETHER = 24


def distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Of each point from the segment between two others, in the plane."""
    line = end - start
    length = line @ line
    along = np.clip((points - start) @ line / length, 0, 1) if length else np.zeros(len(points))
    return np.hypot(*(points - start - along[:, None] * line).T)


def needed(line: np.ndarray, kept: np.ndarray, tolerance: float) -> list[int]:
    """Which of the ``kept`` places of a line still have to be.

    The first and the last stay. All other points end up within ``tolerance``
    of the segment around them, and no place that stays could go alone."""
    def passes(a: int, b: int) -> bool:
        return b - a < 2 or bool((distances(line[a + 1:b], line[a], line[b]) <= tolerance).all())

    left = [int(kept[0])]
    for i in range(1, len(kept)):
        if i > 1 and not passes(left[-1], int(kept[i])):
            left.append(int(kept[i - 1]))
    left += [int(kept[-1])] if len(kept) > 1 else []
    at = 1
    while at < len(left) - 1:
        if passes(left[at - 1], left[at + 1]):
            del left[at]
            at = max(1, at - 1)
        else:
            at += 1
    return left


def hull(points: np.ndarray) -> np.ndarray:
    """The corners of the convex hull; a few points stay as they are."""
    if len(points) < 8:
        return points
    ordered = sorted(set(map(tuple, points.tolist())))
    corners: list[tuple[float, float]] = []
    for way in (ordered, ordered[::-1]):
        side: list[tuple[float, float]] = []
        for x, y in way:
            while len(side) > 1 and (side[-1][0] - side[-2][0]) * (y - side[-1][1]) <= (side[-1][1] - side[-2][1]) * (x - side[-1][0]):
                side.pop()
            side.append((x, y))
        corners += side[:-1]
    return np.array(corners or ordered)


def _thin(groups: pa.Array, tolerance: float) -> pa.Array:
    """Simplify each list of fixes, which are in order of time."""
    fixes = groups.flatten()
    passed = fixes.field("passed")
    sizes = 1 + passed.value_lengths().to_numpy().astype(np.int64)
    places = np.cumsum(sizes) - sizes
    coordinates = lambda column: np.stack([column.field(c).to_numpy(zero_copy_only=False) for c in ("latitude", "longitude")], axis=1)
    line, own = np.empty((int(sizes.sum()), 2)), np.zeros(int(sizes.sum()), bool)
    own[places] = True
    line[own], line[~own] = coordinates(fixes), coordinates(passed.flatten())
    ends = np.cumsum(groups.value_lengths().to_numpy())
    chosen, behind, counts = [], [], []
    for start, end in zip(np.r_[0, ends[:-1]], ends):
        stay = needed(line, places[start:end], tolerance)
        chosen += stay
        counts.append(len(stay))
        behind += [hull(line[a + 1:b]) for a, b in zip(stay, [*stay[1:], places[end - 1] + sizes[end - 1]])]
    rows = fixes.take(pa.array(np.searchsorted(places, chosen), pa.int64()))
    corners = np.concatenate([*behind, np.empty((0, 2))])
    offsets = lambda lengths: pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
    between = pa.ListArray.from_arrays(offsets([len(b) for b in behind]), pa.StructArray.from_arrays([pa.array(corners[:, 0]), pa.array(corners[:, 1])], ["latitude", "longitude"]))
    thinned = pa.StructArray.from_arrays([rows.field("event_time"), rows.field("latitude"), rows.field("longitude"), between],
                                         ["event_time", "latitude", "longitude", "passed"])
    return pa.ListArray.from_arrays(offsets(counts), thinned)


def simplify_tracks(readings: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """The fixes of each vehicle that a line has to pass to stay within
    ``tolerance`` degrees of all others.

    The first and last fix stay, and no other could be left out alone. Distance
    is that in the plane of latitude and longitude. ``readings`` come from
    ``sliced_readings``."""
    thin = F.arrow_udf(lambda groups: _thin(groups, tolerance), FIXES)

    def thinned(fixes: DataFrame, part: str) -> DataFrame:
        together = F.sort_array(F.collect_list(F.struct("event_time", "latitude", "longitude", "passed")))
        return materialize(fixes.groupBy("vehicle_id", part).agg(together.alias("fixes")).select("vehicle_id", F.inline(thin("fixes"))))

    nothing = F.array().cast("array<struct<latitude: double, longitude: double>>")
    located = readings.where(has_fix(F.col("latitude"), F.col("longitude")))
    kept = thinned(located.withColumn("passed", nothing), SLICE_COLUMN)
    count, turn, unchanged = kept.count(), 0, 0
    while unchanged < 2:  # two turns, as each leaves the edges of its groups to the other
        sliced = kept.withColumn(SLICE_COLUMN, bucket_index("event_time", "1 hour"))
        place = F.row_number().over(Window.partitionBy("vehicle_id").orderBy(SLICE_COLUMN))
        parts = (sliced.select("vehicle_id", SLICE_COLUMN).distinct()
                 .withColumn("_part", F.floor((place + F.lit(turn % 2 * TOGETHER // 2)) / F.lit(TOGETHER))))
        kept = thinned(sliced.join(parts, ["vehicle_id", SLICE_COLUMN]), "_part")
        before, count, turn = count, kept.count(), turn + 1
        unchanged = unchanged + 1 if count == before else 0
    return kept.select("vehicle_id", F.col("event_time").alias("timestamp"), "latitude", "longitude")
