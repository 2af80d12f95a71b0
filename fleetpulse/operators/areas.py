"""Visits of vehicles to named areas.

An area is the polygon of its ``boundary`` corners. Positions are compared in
whole micro-degrees (about 11 cm), so that a fix on an edge is exactly on it.
Fixes meet only areas near them: each area covers a few cells of a grid as
coarse as the area is large, and fixes look up their cell in every grid in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.geo import has_fix, micro_degrees
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.motion import gap_micros
from fleetpulse.operators.sequence import with_previous


def contains(edges: Column, lat: Column, lon: Column) -> Column:
    """Whether a polygon holds a point, its outline included (even-odd rule).
    All in micro-degrees; ``edges`` are structs of two corners a and b."""
    def side(e: Column) -> Column:
        return ((e["b_lon"] - e["a_lon"]) * (lat - e["a_lat"])
                - (lon - e["a_lon"]) * (e["b_lat"] - e["a_lat"]))

    def touches(e: Column) -> Column:
        return ((side(e) == 0) & lat.between(F.least(e["a_lat"], e["b_lat"]), F.greatest(e["a_lat"], e["b_lat"]))
                & lon.between(F.least(e["a_lon"], e["b_lon"]), F.greatest(e["a_lon"], e["b_lon"])))

    def crosses(e: Column) -> Column:
        """The edge passes the point's latitude east of it."""
        rising = e["b_lat"] > e["a_lat"]
        return ((e["a_lat"] > lat) != (e["b_lat"] > lat)) & F.when(rising, side(e) > 0).otherwise(side(e) < 0)

    return F.exists(edges, touches) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def _outlines(areas: DataFrame) -> DataFrame:
    """Areas with ``edges`` and the grid cells they cover. Corners without a
    coordinate are left out; fewer than three different ones enclose nothing."""
    corners = F.transform(F.filter("boundary", lambda p: p["lat"].isNotNull() & p["lon"].isNotNull()),
                          lambda p: F.struct(micro_degrees(p["lat"]).alias("lat"), micro_degrees(p["lon"]).alias("lon")))
    shaped = (areas.withColumn("_corners", corners)
              .where(F.size(F.array_distinct("_corners")) >= 3))
    following = F.concat(F.slice("_corners", 2, F.size("_corners")), F.slice("_corners", 1, 1))
    edges = F.zip_with("_corners", following, lambda a, b: F.struct(
        a["lat"].alias("a_lat"), a["lon"].alias("a_lon"), b["lat"].alias("b_lat"), b["lon"].alias("b_lon")))

    def reach(axis: str) -> tuple[Column, Column]:
        values = F.transform("_corners", lambda p: p[axis])
        return F.array_min(values), F.array_max(values)

    (south, north), (west, east) = reach("lat"), reach("lon")
    # A cell is at least as wide as the area, which then covers four at most.
    width = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(north - south, east - west) + 1))).cast("long")
    sized = shaped.select("area_id", "area_name", "area_kind", edges.alias("edges"), width.alias("_width"),
                          south.alias("_s"), north.alias("_n"), west.alias("_w"), east.alias("_e"))
    rows = sized.select("*", F.explode(F.sequence(_cell("_s"), _cell("_n"))).alias("_row"))
    return (rows.select("*", F.explode(F.sequence(_cell("_w"), _cell("_e"))).alias("_column"))
            .drop("_s", "_n", "_w", "_e"))


def _cell(position: str) -> Column:
    return F.floor(F.col(position) / F.col("_width")).cast("long")


def geofence_dwell(readings: DataFrame, areas: DataFrame, split="1 hour") -> DataFrame:
    """Per area and vehicle with a fix inside: visits (unbroken runs of fixes
    inside) and the minutes between consecutive fixes that are both inside."""
    fixes = readings.where(has_fix(F.col("latitude"), F.col("longitude"))).select(
        "vehicle_id", "event_time", micro_degrees(F.col("latitude")).alias("lat"),
        micro_degrees(F.col("longitude")).alias("lon"))
    outlines = _outlines(areas)
    widths = outlines.agg(F.collect_set("_width")).scalar()    # powers of two: 30 at most
    placed = (with_previous(fixes, ["lat", "lon"], split=split)
              .withColumn("_width", F.explode(widths))
              .withColumns({"_row": _cell("lat"), "_column": _cell("lon")}))
    inside = (placed.join(outlines, ["_width", "_row", "_column"])
              .where(contains(F.col("edges"), F.col("lat"), F.col("lon"))))
    stayed = F.coalesce(contains(F.col("edges"), F.col("prev_lat"), F.col("prev_lon")), F.lit(False))
    stays = inside.select("area_id", "vehicle_id", "area_name", "area_kind", stayed.alias("_stayed"),
                          gap_micros().alias("_gap"))
    minutes = F.coalesce(F.sum(F.when(F.col("_stayed"), F.col("_gap"))), F.lit(0)) / F.lit(60_000_000.0)
    return (stays.groupBy("area_id", "vehicle_id", "area_name", "area_kind")
            .agg(F.count_if(~F.col("_stayed")).cast("long").alias("visits"), minutes.alias("dwell_minutes")))


# The same in DuckDB SQL: every fix against every area.
GEOFENCE_DWELL_SQL = f"""WITH readings AS ({CURRENT_READINGS_SQL}),
fixes AS (
  SELECT vehicle_id, event_time, CAST(round(latitude * 1e6) AS BIGINT) AS y, CAST(round(longitude * 1e6) AS BIGINT) AS x,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time) AS n
  FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
corners AS (
  SELECT area_id, area_name, area_kind, list_transform(
           list_filter(boundary, lambda p: p.lat IS NOT NULL AND p.lon IS NOT NULL),
           lambda p: {{'y': CAST(round(p.lat * 1e6) AS BIGINT), 'x': CAST(round(p.lon * 1e6) AS BIGINT)}}) AS c
  FROM fleet_areas),
edges AS (
  SELECT area_id, c[i].y AS y1, c[i].x AS x1, c[i % len(c) + 1].y AS y2, c[i % len(c) + 1].x AS x2
  FROM (SELECT area_id, c, unnest(range(1, len(c) + 1)) AS i FROM corners WHERE len(list_distinct(c)) >= 3)),
boxes AS (SELECT area_id, min(y1) AS s, max(y1) AS n, min(x1) AS w, max(x1) AS e FROM edges GROUP BY 1),
sides AS (
  SELECT f.vehicle_id, f.n, e.*, f.y, f.x, (x2 - x1) * (f.y - y1) - (f.x - x1) * (y2 - y1) AS side
  FROM fixes f JOIN boxes b ON f.y BETWEEN b.s AND b.n AND f.x BETWEEN b.w AND b.e JOIN edges e USING (area_id)),
inside AS (
  SELECT area_id, vehicle_id, n FROM sides GROUP BY ALL
  HAVING bool_or(side = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
      OR count(*) FILTER (WHERE (y1 > y) <> (y2 > y) AND (y2 > y1) = (side > 0)) % 2 = 1)
SELECT i.area_id, i.vehicle_id, a.area_name, a.area_kind, count(*) FILTER (WHERE p.n IS NULL) AS visits,
       coalesce(sum(epoch_us(f.event_time) - epoch_us(g.event_time)) FILTER (WHERE p.n IS NOT NULL), 0) / 60000000.0
         AS dwell_minutes
FROM inside i JOIN fleet_areas a USING (area_id) JOIN fixes f ON f.vehicle_id = i.vehicle_id AND f.n = i.n
LEFT JOIN inside p ON p.area_id = i.area_id AND p.vehicle_id = i.vehicle_id AND p.n = i.n - 1
LEFT JOIN fixes g ON g.vehicle_id = i.vehicle_id AND g.n = i.n - 1
GROUP BY ALL"""
