"""Places where vehicles often stand, as density clusters of positions.

A position is dense if enough standing fixes lie within a radius of it, and
dense positions within the radius of each other share a place. The map is cut
into cells whose corners are no further apart than the radius. So all fixes of a
cell with enough of them are dense and share a place, without a look at any
pair; only the few fixes of emptier cells count their neighbours. Cells are then
linked where they come close enough, first by their outermost positions, and by
all only if that leaves them apart. A depot where a third of the fleet stands
costs one count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.geo import EARTH_RADIUS_KM, has_fix, haversine_km
from fleetpulse.operators.components import components
from fleetpulse.session import materialize

#: Directions whose outermost positions stand for a cell.
CORNERS = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (1, -1), (-1, 1), (-1, -1)]


class Grid:
    """Rows of equal height, each cut into columns of equal width, in degrees."""

    def __init__(self, radius_m: float) -> None:
        self.reach = radius_m / 1000 / EARTH_RADIUS_KM
        self.side = math.degrees(self.reach) / math.sqrt(2) * 0.999

    def columns(self, row: Column) -> Column:
        """Columns of a row, at least so many that none is too wide at its end nearer to the equator."""
        nearest = F.least(F.abs(row), F.abs(row + 1)) * self.side
        return F.greatest(F.lit(1), F.ceil(F.cos(F.radians(F.least(nearest, F.lit(90.0)))) * 360 / self.side)).cast("long")

    def cell(self, latitude: Column, longitude: Column) -> Column:
        row = F.floor(latitude / self.side)
        return F.struct(row.alias("row"), self._column(row, longitude).alias("column"))

    def _column(self, row: Column, longitude: Column) -> Column:
        count = self.columns(row)
        return F.pmod(F.floor((longitude + 180) * count / 360), count)

    def around(self, south: Column, north: Column, west: Column, east: Column) -> Column:
        """All cells that hold a position within the radius of one in this box."""
        margin = math.degrees(self.reach) * 1.001
        widest = F.radians(F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(90.0)))
        aside = F.degrees(F.asin(F.least(F.lit(1.0), math.sin(self.reach) / F.greatest(F.cos(widest), F.lit(1e-12))))) * 1.001
        aside = F.when(aside >= 89, 180).otherwise(aside)

        def in_row(row: Column) -> Column:
            count = self.columns(row)
            first, last = (F.floor((x + 180) * count / 360) for x in (west - aside, east + aside))
            return F.transform(F.sequence(first, F.least(last, first + count - 1)), lambda c: F.struct(row.alias("row"), F.pmod(c, count).alias("column")))

        return F.flatten(F.transform(F.sequence(F.floor((south - margin) / self.side), F.floor((north + margin) / self.side)), in_row))


def _close(a: Column, b: Column, radius_m: float) -> Column:
    return haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) * 1000 <= radius_m


def _dense(spots: DataFrame, grid: Grid, radius_m: float, min_fixes: int) -> DataFrame:
    """The dense ones of ``spots``, positions with their number of ``fixes`` and their ``cell``."""
    cells = spots.groupBy("cell").agg((F.sum("fixes") >= min_fixes).alias("full"))
    judged = spots.join(cells, "cell")
    asking = judged.where(~F.col("full")).select(
        F.struct("latitude", "longitude").alias("spot"), F.col("cell").alias("home"), F.col("fixes").alias("own"),
        F.explode(grid.around(*[F.col(c) for c in ("latitude", "latitude", "longitude", "longitude")])).alias("cell"))
    near = asking.join(spots, "cell").where(_close(F.col("spot"), F.struct("latitude", "longitude"), radius_m))
    enough = near.groupBy("spot", "home", "own").agg(F.sum("fixes").alias("n")).where(F.col("n") >= min_fixes)
    return (judged.where("full").select("latitude", "longitude", "fixes", "cell")
            .unionByName(enough.select("spot.*", F.col("own").alias("fixes"), F.col("home").alias("cell"))))


def _linked_cells(dense: DataFrame, grid: Grid, radius_m: float) -> DataFrame:
    """Cells in the order of their numbers ``a`` and ``b`` where some dense positions come within the radius."""
    spot = F.struct("latitude", "longitude")
    outermost = F.array_distinct(F.array(*[F.max_by(spot, F.col("latitude") * y + F.col("longitude") * x) for y, x in CORNERS]))
    cells = materialize(dense.groupBy("cell").agg(
        outermost.alias("corners"), *[f("latitude").alias(n) for f, n in ((F.min, "south"), (F.max, "north"))],
        *[f("longitude").alias(n) for f, n in ((F.min, "west"), (F.max, "east"))]).withColumn("id", _number("cell")))
    nearby = (cells.select(F.col("id").alias("a"), F.col("corners").alias("ours"), F.explode(F.array_distinct(grid.around(
        F.col("south"), F.col("north"), F.col("west"), F.col("east")))).alias("cell"))
        .join(cells.select("cell", F.col("id").alias("b"), F.col("corners").alias("theirs")), "cell").where("a < b"))
    touching = F.exists("ours", lambda x: F.exists("theirs", lambda y: _close(x, y, radius_m)))
    pairs = materialize(nearby.select("a", "b", touching.alias("sure")))
    sure = pairs.where("sure").select("a", "b")

    names = components(sure)
    of = lambda c: names.select(F.col("node").alias(c), F.col("component").alias(f"{c}_place"))
    apart = (pairs.where("not sure").join(of("a"), "a", "left").join(of("b"), "b", "left")
             .where(F.coalesce("a_place", "a") != F.coalesce("b_place", "b")).select("a", "b"))
    located = dense.select(_number("cell").alias("id"), spot.alias("spot"))
    found = (apart.join(located.toDF("a", "ours"), "a").join(located.toDF("b", "theirs"), "b")
             .where(_close(F.col("ours"), F.col("theirs"), radius_m)).select("a", "b").distinct())
    return sure.unionByName(found)


def _number(cell: str) -> Column:
    """A cell as one number: there are fewer than 2 ** 32 columns."""
    return F.shiftleft(F.col(f"{cell}.row"), 32) + F.col(f"{cell}.column")


def standing_places(readings: DataFrame, radius_m: float = 100.0, min_fixes: int = 5) -> DataFrame:
    """Places where vehicles stand: their southernmost dense position (then the
    westernmost), dense fixes, different vehicles, and mean position.

    A fix is a reading with a position and a speed of at most 0. It is dense if
    at least ``min_fixes`` of them, itself included, lie within ``radius_m``. A
    place may have any size."""
    grid = Grid(radius_m)
    standing = readings.where((F.col("speed") <= 0) & has_fix(F.col("latitude"), F.col("longitude")))
    visits = materialize(standing.groupBy("latitude", "longitude", "vehicle_id").agg(F.count("*").alias("fixes")))
    spots = visits.groupBy("latitude", "longitude").agg(F.sum("fixes").alias("fixes")).withColumn("cell", grid.cell(F.col("latitude"), F.col("longitude")))
    dense = materialize(_dense(materialize(spots), grid, radius_m, min_fixes))
    places = components(_linked_cells(dense, grid, radius_m))
    placed = (dense.withColumn("node", _number("cell")).join(places, "node", "left")
              .select("latitude", "longitude", F.coalesce("component", "node").alias("place")))
    per_vehicle = (visits.join(placed, ["latitude", "longitude"]).groupBy("place", "vehicle_id")
                   .agg(F.sum("fixes").alias("fixes"), F.min(F.struct("latitude", "longitude")).alias("south"),
                        F.sum(F.col("latitude") * F.col("fixes")).alias("lat"), F.sum(F.col("longitude") * F.col("fixes")).alias("lon")))
    return (per_vehicle.groupBy("place")
            .agg(F.min("south").alias("south"), F.sum("fixes").alias("fixes"), F.count("*").alias("vehicles"),
                 (F.sum("lat") / F.sum("fixes")).alias("center_lat"), (F.sum("lon") / F.sum("fixes")).alias("center_lon"))
            .select(F.col("south.latitude").alias("south_lat"), F.col("south.longitude").alias("south_lon"), "fixes", "vehicles", "center_lat", "center_lon"))
