"""Daily and headline rollups of the telemetry table.

The hourly per-vehicle table lives in ``motion.vehicle_metrics_hourly`` next to
the distance it sums. Inputs are aggregated to their own grain first (a
date, a vehicle-date) and joined afterwards, so no join multiplies readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.time import DEFAULT_NOW, as_instant, as_timedelta, within_last
from fleetpulse.operators.dashboards import efficiency_expression
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.motion import (_SEGMENTS_SQL, DISTANCE_SUM_SQL, FUEL_USED_SUM_SQL,
                                         fuel_drop, refuel_events, speed_km)
from fleetpulse.operators.routing import INGEST_DEVICE_MESSAGES_SQL
from fleetpulse.operators.sequence import with_previous

_WITH = f"WITH readings AS ({CURRENT_READINGS_SQL})\n"
_DATE = "CAST(timezone('UTC', event_time) AS DATE)"
_ALERT_MATCHES_SQL = ("(CASE WHEN engine_temp > 110 THEN 1 ELSE 0 END"
                      " + CASE WHEN fuel_level < 10 THEN 1 ELSE 0 END"
                      " + CASE WHEN speed > 120 THEN 1 ELSE 0 END)")


def daily_fleet_summary(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC date with readings: registry size, vehicles that reported,
    alerts raised, and mean speed and fuel over that date's readings."""
    fleet_size = registry.select(F.count("*")).scalar()
    return (readings.groupBy(F.to_date("event_time").alias("summary_date"))
            .agg(F.count_distinct("vehicle_id").cast("int").alias("active_vehicles"),
                 F.sum(rules.alert_match_count()).cast("int").alias("total_alerts"),
                 F.avg("speed").alias("avg_fleet_speed"),
                 F.avg("fuel_level").alias("avg_fleet_fuel"))
            .select("summary_date", fleet_size.cast("int").alias("total_vehicles"),
                    "active_vehicles", "total_alerts", "avg_fleet_speed", "avg_fleet_fuel"))


DAILY_FLEET_SUMMARY_SQL = _WITH + f"""
SELECT {_DATE} AS summary_date,
       CAST((SELECT count(*) FROM vehicle_registry) AS INTEGER) AS total_vehicles,
       CAST(count(DISTINCT vehicle_id) AS INTEGER) AS active_vehicles,
       CAST(sum({_ALERT_MATCHES_SQL}) AS INTEGER) AS total_alerts,
       avg(speed) AS avg_fleet_speed, avg(fuel_level) AS avg_fleet_fuel
FROM readings GROUP BY 1"""


def fleet_overview(readings: DataFrame, now=DEFAULT_NOW, lookback="1 hour",
                   active_lookback="10 minutes", hours_per_reading: float = 0.016667) -> DataFrame:
    """One row of headline figures from one scan of the last hour."""
    recent = F.col("event_time") > F.lit(as_instant(now) - as_timedelta(active_lookback))
    totals = (readings.where(within_last("event_time", now, lookback))
              .agg(F.count_if(F.col("engine_temp") > rules.PANEL_TEMP).cast("long").alias("high_temp_alerts"),
                   F.count_distinct(F.when(F.col("fuel_level") < rules.PANEL_FUEL, F.col("vehicle_id")))
                   .alias("low_fuel_vehicles"),
                   F.sum(rules.efficiency_points().cast("long")).alias("_points"),
                   F.count("*").alias("_rows"),
                   F.count_distinct(F.when(recent, F.col("vehicle_id"))).alias("active_vehicles"),
                   (F.sum("speed") * F.lit(hours_per_reading)).alias("total_km_last_hour"),
                   F.avg("speed").alias("avg_speed"), F.avg("engine_temp").alias("avg_temp")))
    return totals.select("high_temp_alerts", "low_fuel_vehicles",
                         efficiency_expression().alias("efficiency_score"), "active_vehicles",
                         "total_km_last_hour", "avg_speed", "avg_temp")


FLEET_OVERVIEW_SQL = _WITH + f"""
SELECT count(*) FILTER (WHERE engine_temp > 100) AS high_temp_alerts,
       count(DISTINCT vehicle_id) FILTER (WHERE fuel_level < 20) AS low_fuel_vehicles,
       CAST((200 * sum(CASE WHEN speed BETWEEN 40 AND 80 AND engine_temp < 95
                            AND fuel_level > 20 THEN 100 ELSE 70 END) + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS efficiency_score,
       count(DISTINCT vehicle_id) FILTER (WHERE event_time > TIMESTAMPTZ '2026-03-04 23:50:00+00')
         AS active_vehicles,
       sum(speed) * 0.016667 AS total_km_last_hour, avg(speed) AS avg_speed,
       avg(engine_temp) AS avg_temp
FROM readings WHERE event_time > TIMESTAMPTZ '2026-03-04 23:00:00+00'"""


def vehicle_daily_report(readings: DataFrame, max_gap="1 hour", min_rise: float = 20.0,
                         split="1 hour") -> DataFrame:
    """Per vehicle and UTC date with readings: readings, km, fuel used,
    refuels, alert matches and top speed."""
    cols = ["vehicle_id", "event_time", "speed", "engine_temp", "fuel_level"]
    seq = with_previous(readings.select(*cols), ["speed", "fuel_level"], split=split)
    daily = (seq.groupBy("vehicle_id", F.to_date("event_time").alias("report_date"))
             .agg(F.count("*").alias("readings"),
                  F.sum(speed_km(max_gap)).alias("distance_km"),
                  F.coalesce(F.sum(fuel_drop(max_gap)), F.lit(0.0)).alias("fuel_used"),
                  F.sum(rules.alert_match_count()).cast("long").alias("alerts"),
                  F.max("speed").alias("max_speed")))
    refuels = (refuel_events(readings, min_rise=min_rise, split=split)
               .groupBy("vehicle_id", F.to_date("timestamp").alias("report_date"))
               .agg(F.count("*").alias("refuels")))
    return (daily.join(refuels, on=["vehicle_id", "report_date"], how="left")
            .select("vehicle_id", "report_date", "readings", "distance_km", "fuel_used",
                    F.coalesce("refuels", F.lit(0)).cast("long").alias("refuels"),
                    "alerts", "max_speed"))


VEHICLE_DAILY_REPORT_SQL = _SEGMENTS_SQL + f""", refuels AS (
  SELECT vehicle_id, {_DATE} AS report_date, count(*) AS refuels FROM (
    SELECT vehicle_id, event_time, fuel_level - lag(fuel_level) OVER w AS rise
    FROM readings WHERE fuel_level IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time))
  WHERE rise >= 20 GROUP BY 1, 2),
daily AS (
  SELECT vehicle_id, {_DATE} AS report_date, count(*) AS readings,
         {DISTANCE_SUM_SQL} AS distance_km, {FUEL_USED_SUM_SQL} AS fuel_used,
         sum({_ALERT_MATCHES_SQL}) AS alerts, max(speed) AS max_speed
  FROM seg GROUP BY 1, 2)
SELECT d.vehicle_id, d.report_date, d.readings, d.distance_km, d.fuel_used,
       coalesce(r.refuels, 0) AS refuels, CAST(d.alerts AS BIGINT) AS alerts, d.max_speed
FROM daily d LEFT JOIN refuels r USING (vehicle_id, report_date)"""

# The daily summary of readings taken from raw device messages.
MESSAGES_DAILY_SUMMARY_SQL = f"""WITH readings AS (
  SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM ({INGEST_DEVICE_MESSAGES_SQL}))
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS summary_date,
       CAST((SELECT count(*) FROM vehicle_registry) AS INTEGER) AS total_vehicles,
       CAST(count(DISTINCT vehicle_id) AS INTEGER) AS active_vehicles,
       CAST(sum({_ALERT_MATCHES_SQL}) AS INTEGER) AS total_alerts,
       avg(speed) AS avg_fleet_speed, avg(fuel_level) AS avg_fleet_fuel
FROM readings GROUP BY 1"""
