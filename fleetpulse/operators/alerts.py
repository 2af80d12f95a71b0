"""Alert records, lookup, resolution tracking and trends.

An alert is one (reading, rule) match: a reading may raise several. Its id
hashes vehicle, event instant and type, so a rerun over the same readings gives
the same ids and distinct alerts never share one.

Resolution is a forward as-of match: an alert is resolved by the earliest
operator action for the same vehicle and type (compared trimmed and
case-insensitive) at or after the alert. Alerts and actions are merged into one
time-ordered stream per (vehicle, type, day) and a running minimum of action
times, taken newest first, gives each alert its answer; the first action of
each later day is carried back through a small per-day table. No pairs of
alerts and actions are formed, so a vehicle with a third of all alerts costs
no more than its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.time import bucket_index, bucket_start, micros_between
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.operators.quantiles import nearest_rank
from fleetpulse.operators.motion import within_gap
from fleetpulse.operators.sequence import SLICE_COLUMN, merge_runs, with_previous
from fleetpulse.session import materialize

_WITH = f"WITH readings AS ({CURRENT_READINGS_SQL})\n"
_TS = "timezone('UTC', event_time)"

# The alerts table in DuckDB SQL: one row per reading and matching rule.
ALERTS_SQL = _WITH + """, alerts AS (
  SELECT vehicle_id, event_time, 'High Temperature' AS alert_type, 'CRITICAL' AS severity
  FROM readings WHERE engine_temp > 110
  UNION ALL
  SELECT vehicle_id, event_time, 'Low Fuel', 'CRITICAL' FROM readings WHERE fuel_level < 10
  UNION ALL
  SELECT vehicle_id, event_time, 'Excessive Speed', 'WARNING' FROM readings WHERE speed > 120)
"""


def generate_alerts(readings: DataFrame, alert_rules=rules.ALERT_RULES) -> DataFrame:
    """One alert row per reading and matching rule, open (resolved false)."""
    matched = readings.select("vehicle_id", "event_time",
                              F.inline(rules.matched_alerts(alert_rules)))
    return matched.select(
        rules.alert_id(F.col("vehicle_id"), F.col("event_time"), F.col("alert_type")).alias("alert_id"),
        "vehicle_id", "alert_type", "alert_message", "severity",
        F.col("event_time").alias("timestamp"), F.lit(False).alias("resolved"))


GENERATE_ALERTS_SQL = _WITH + f""", alerts AS (
  SELECT vehicle_id, event_time, 'High Temperature' AS alert_type, 'CRITICAL' AS severity,
         'Engine temperature ' || CAST(engine_temp AS VARCHAR) || ' C is above 110 C' AS alert_message
  FROM readings WHERE engine_temp > 110
  UNION ALL
  SELECT vehicle_id, event_time, 'Low Fuel', 'CRITICAL',
         'Fuel level ' || CAST(fuel_level AS VARCHAR) || ' percent is below 10 percent'
  FROM readings WHERE fuel_level < 10
  UNION ALL
  SELECT vehicle_id, event_time, 'Excessive Speed', 'WARNING',
         'Speed ' || CAST(speed AS VARCHAR) || ' km/h is above 120 km/h'
  FROM readings WHERE speed > 120),
hashed AS (
  SELECT *, md5(concat_ws('|', CAST(length(vehicle_id) AS VARCHAR), vehicle_id,
                          CAST(epoch_us(event_time) AS VARCHAR), alert_type)) AS h FROM alerts)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
         || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS alert_id,
       vehicle_id, alert_type, alert_message, severity, {_TS} AS timestamp, false AS resolved
FROM hashed"""


def find_alerts(alerts: DataFrame, alert_type: str | None = None, severity: str | None = None,
                vehicle_id: str | None = None) -> DataFrame:
    """Alerts matching every given filter exactly, newest first."""
    out = alerts
    if alert_type is not None:
        out = out.where(F.col("alert_type") == alert_type)
    if severity is not None:
        out = out.where(F.col("severity") == severity)
    if vehicle_id is not None:
        out = out.where(F.col("vehicle_id") == vehicle_id)
    return (out.select("vehicle_id", "alert_type", "severity", "timestamp")
            .orderBy(F.desc("timestamp"), F.asc("vehicle_id"), F.asc("alert_type")))


FIND_ALERTS_SQL = ALERTS_SQL + f"""
SELECT vehicle_id, alert_type, severity, {_TS} AS timestamp FROM alerts
ORDER BY event_time DESC, vehicle_id, alert_type"""


def _type_key(col: str = "alert_type"):
    return F.lower(F.trim(F.col(col)))


def resolve_alerts(alerts: DataFrame, resolutions: DataFrame, split="1 day") -> DataFrame:
    """Each alert with ``resolved`` and ``resolved_at``, the earliest matching
    action at or after the alert (NULL when open)."""
    a = alerts.select("vehicle_id", "alert_type", "timestamp",
                      _type_key().alias("_type"), F.col("timestamp").alias("_t"),
                      F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("_action"))
    r = resolutions.select("vehicle_id", F.lit(None).cast("string").alias("alert_type"),
                           F.lit(None).cast("timestamp").alias("timestamp"),
                           _type_key().alias("_type"), F.col("resolved_at").alias("_t"),
                           F.lit(0).alias("_kind"), F.col("resolved_at").alias("_action"))
    events = a.unionByName(r).withColumn("_slice", bucket_index("_t", split))
    group = ["vehicle_id", "_type"]

    # Newest first, actions before alerts at the same instant (an action at the
    # alert's own time resolves it): the running minimum of action times is the
    # earliest action at or after each row within its slice.
    w = (Window.partitionBy(*group, "_slice").orderBy(F.desc("_t"), F.asc("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_slice = events.withColumn("_in_slice", F.min("_action").over(w)).where(F.col("_kind") == 1)

    # Earliest action of every later slice of the same vehicle and type.
    per_slice = events.groupBy(*group, "_slice").agg(F.min("_action").alias("_first_action"))
    w_later = (Window.partitionBy(*group).orderBy(F.desc("_slice"))
               .rowsBetween(Window.unboundedPreceding, -1))
    later = per_slice.select(*group, "_slice", F.min("_first_action").over(w_later).alias("_later"))

    # A null-safe join infers no NOT NULL filters, so both sides keep the same
    # plan below the event stream and Spark computes the alerts only once.
    later = later.select(*[F.col(c).alias(f"_r{c}") for c in [*group, "_slice"]], "_later")
    cond = [in_slice[c].eqNullSafe(later[f"_r{c}"]) for c in [*group, "_slice"]]
    resolved_at = F.least(F.col("_in_slice"), F.col("_later"))
    return (in_slice.join(later, on=cond, how="left")
            .select("vehicle_id", "alert_type", "timestamp",
                    resolved_at.isNotNull().alias("resolved"), resolved_at.alias("resolved_at")))


RESOLVE_ALERTS_SQL = ALERTS_SQL + f"""
SELECT a.vehicle_id, a.alert_type, timezone('UTC', a.event_time) AS timestamp,
       min(r.resolved_at) IS NOT NULL AS resolved, timezone('UTC', min(r.resolved_at)) AS resolved_at
FROM alerts a LEFT JOIN alert_resolutions r
  ON r.vehicle_id = a.vehicle_id AND lower(trim(r.alert_type)) = lower(a.alert_type)
 AND r.resolved_at >= a.event_time
GROUP BY a.vehicle_id, a.alert_type, a.event_time"""


def alert_trend(alerts: DataFrame, bucket="1 hour") -> DataFrame:
    """Alerts per epoch-aligned bucket, type and severity."""
    return (alerts.groupBy(bucket_start("timestamp", bucket).alias("bucket_start"),
                           "alert_type", "severity")
            .agg(F.count("*").alias("alert_count")))


ALERT_TREND_SQL = ALERTS_SQL + f"""
SELECT date_trunc('hour', {_TS}) AS bucket_start, alert_type, severity, count(*) AS alert_count
FROM alerts GROUP BY 1, 2, 3"""


def alert_resolution_times(resolved: DataFrame) -> DataFrame:
    """Per alert type: alerts, resolved, and the nearest-rank median and 90th
    percentile of minutes to resolution (NULL when none resolved)."""
    resolved = materialize(resolved.select("alert_type", "timestamp", "resolved", "resolved_at"))
    counts = (resolved.groupBy("alert_type")
              .agg(F.count("*").alias("alerts"), F.count_if("resolved").cast("long").alias("resolved")))
    waits = (resolved.where(F.col("resolved"))
             .select("alert_type", micros_between(F.col("resolved_at"), F.col("timestamp")).alias("_us")))
    ranks = nearest_rank(waits, ["alert_type"], "_us", {"_p50": 50, "_p90": 90}, materialized=True)

    def minutes(column: str):
        return (F.col(column) / F.lit(60_000_000.0)).alias(column.lstrip("_") + "_minutes")

    return (counts.join(ranks, on="alert_type", how="left")
            .select("alert_type", "alerts", "resolved", minutes("_p50"), minutes("_p90")))


ALERT_RESOLUTION_TIMES_SQL = ALERTS_SQL + """, resolved AS (
  SELECT a.alert_type, a.event_time, min(r.resolved_at) AS resolved_at
  FROM alerts a LEFT JOIN alert_resolutions r
    ON r.vehicle_id = a.vehicle_id AND lower(trim(r.alert_type)) = lower(a.alert_type)
   AND r.resolved_at >= a.event_time
  GROUP BY a.vehicle_id, a.alert_type, a.event_time),
waits AS (
  SELECT alert_type, epoch_us(resolved_at) - epoch_us(event_time) AS us,
         row_number() OVER (PARTITION BY alert_type
                            ORDER BY epoch_us(resolved_at) - epoch_us(event_time)) AS rn,
         count(*) OVER (PARTITION BY alert_type) AS n
  FROM resolved WHERE resolved_at IS NOT NULL)
SELECT c.alert_type, c.alerts, c.resolved,
       (SELECT us FROM waits w WHERE w.alert_type = c.alert_type
          AND rn = (50 * n + 99) // 100) / 60000000.0 AS p50_minutes,
       (SELECT us FROM waits w WHERE w.alert_type = c.alert_type
          AND rn = (90 * n + 99) // 100) / 60000000.0 AS p90_minutes
FROM (SELECT alert_type, count(*) AS alerts, count(resolved_at) AS resolved
      FROM resolved GROUP BY 1) c"""


def alert_episodes(readings: DataFrame, max_gap="1 hour", alert_rules=rules.ALERT_RULES,
                   split="1 hour") -> DataFrame:
    """Incidents: per vehicle and rule, runs of consecutive matching readings at
    most ``max_gap`` apart, with start, end, readings and the worst value.
    Readings without the rule's measure are passed over."""
    states = [rules.compare(column, op, threshold) for _, _, column, op, threshold in alert_rules]
    # One row per reading is shuffled, with the values that matter, and not one for each rule.
    hours = (readings.select("vehicle_id", "event_time", bucket_index("event_time", split).alias(SLICE_COLUMN),
                             *[met.alias(f"_met_{i}") for i, met in enumerate(states)],
                             *[F.when(met, F.col(rule[2])).alias(f"_value_{i}") for i, (met, rule) in enumerate(zip(states, alert_rules))])
             .repartition("vehicle_id", SLICE_COLUMN))
    earlier = Window.partitionBy("vehicle_id", SLICE_COLUMN).orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)

    def check(i: int, name: str, severity: str):
        """A reading that matches, or the first one after a match or in its slice that doesn't: more can't end an episode."""
        met = F.col(f"_met_{i}")
        matters = met | F.coalesce(F.last(met, ignorenulls=True).over(earlier), F.lit(True))
        return F.when(met.isNotNull() & matters, F.struct(
            F.lit(name).alias("alert_type"), F.lit(severity).alias("severity"), F.col(f"_value_{i}").alias("value"), met.alias("met")))

    checks = F.array(*[check(i, name, severity) for i, (name, severity, *_) in enumerate(alert_rules)])
    checked = (hours.select("vehicle_id", "event_time", SLICE_COLUMN, checks.alias("_checks"))
               .select("vehicle_id", "event_time", SLICE_COLUMN, F.inline(F.array_compact("_checks"))))
    seq = with_previous(checked, ["met"], key=["vehicle_id", "alert_type"], split=split)
    runs = merge_runs(
        seq.where("met"), starts=~(within_gap(max_gap) & F.col("prev_met")),
        pieces=[F.max("event_time").alias("_last"), F.count("*").alias("_n"),
                F.min("value").alias("_low"), F.max("value").alias("_high")],
        totals=[F.max("_last").alias("ended_at"), F.sum("_n").alias("readings"),
                F.min("_low").alias("_low"), F.max("_high").alias("_high")],
        key=["vehicle_id", "alert_type", "severity"])
    low_is_bad = [name for name, _, _, op, _ in alert_rules if op == "<"]
    worst = F.when(F.col("alert_type").isin(*low_is_bad), F.col("_low")).otherwise(F.col("_high"))
    return runs.select("vehicle_id", "alert_type", "severity", F.col("run_start").alias("started_at"),
                       "ended_at", "readings", worst.alias("worst_value"))


ALERT_EPISODES_SQL = _WITH + f""", m AS (
  SELECT vehicle_id, event_time, 'High Temperature' AS alert_type, 'CRITICAL' AS severity, engine_temp AS v,
         engine_temp > 110 AS met FROM readings
  UNION ALL
  SELECT vehicle_id, event_time, 'Low Fuel', 'CRITICAL', fuel_level, fuel_level < 10 FROM readings
  UNION ALL
  SELECT vehicle_id, event_time, 'Excessive Speed', 'WARNING', speed, speed > 120 FROM readings),
s AS (
  SELECT *, coalesce(lag(met) OVER w AND event_time - lag(event_time) OVER w <= INTERVAL 1 HOUR, false) AS goes_on
  FROM m WHERE v IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id, alert_type ORDER BY event_time)),
n AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY vehicle_id, alert_type ORDER BY event_time) AS k
  FROM s WHERE met)
SELECT vehicle_id, alert_type, severity, timezone('UTC', min(event_time)) AS started_at,
       timezone('UTC', max(event_time)) AS ended_at, count(*) AS readings,
       CASE WHEN alert_type = 'Low Fuel' THEN min(v) ELSE max(v) END AS worst_value
FROM n GROUP BY vehicle_id, alert_type, severity, k"""

# The alerts table with resolutions applied.
ALERTS_TABLE_SQL = GENERATE_ALERTS_SQL.replace("false AS resolved\nFROM hashed", """EXISTS (
         SELECT 1 FROM alert_resolutions r
         WHERE r.vehicle_id = hashed.vehicle_id AND lower(trim(r.alert_type)) = lower(hashed.alert_type)
           AND r.resolved_at >= hashed.event_time) AS resolved
FROM hashed""")
