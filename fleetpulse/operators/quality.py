"""Health of the landed telemetry log: lateness, delivery repeats, lag.

These read the log as landed, before the telemetry table's deduplication,
because repeats and delays are what they measure. Per-partition figures are
aggregated from per-key partial results, so the twelve or so stream
partitions never pull raw rows into twelve tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import micros_between
from fleetpulse.operators.dedup import distinct_landed
from fleetpulse.operators.quantiles import nearest_rank
from fleetpulse.session import materialize

_DISTINCT_LOG_SQL = """WITH landed AS (
  SELECT * FROM vehicle_readings
  QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY ingest_seq) = 1)
"""
_MINUTE_US = 60_000_000


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Per UTC event date: landed rows by lateness band (log time minus event
    time) and the worst delay in seconds. Exact replays count once."""
    rows = distinct_landed(log.select("ingest_seq", "event_time", "log_time"))
    delay = micros_between(F.col("log_time"), F.col("event_time"))
    banded = rows.select(F.to_date("event_time").alias("event_date"), delay.alias("_us"))
    us = F.col("_us")
    return (banded.groupBy("event_date")
            .agg(F.count("*").alias("landed"),
                 F.count_if(us <= _MINUTE_US).cast("long").alias("on_time"),
                 F.count_if((us > _MINUTE_US) & (us <= 10 * _MINUTE_US)).cast("long").alias("within_10m"),
                 F.count_if((us > 10 * _MINUTE_US) & (us <= 60 * _MINUTE_US)).cast("long").alias("within_1h"),
                 F.count_if(us > 60 * _MINUTE_US).cast("long").alias("later"),
                 (F.max("_us") / F.lit(1_000_000.0)).alias("max_delay_s")))


LATE_ARRIVAL_REPORT_SQL = _DISTINCT_LOG_SQL + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS landed,
       count(*) FILTER (WHERE d <= 60000000) AS on_time,
       count(*) FILTER (WHERE d > 60000000 AND d <= 600000000) AS within_10m,
       count(*) FILTER (WHERE d > 600000000 AND d <= 3600000000) AS within_1h,
       count(*) FILTER (WHERE d > 3600000000) AS later,
       max(d) / 1000000.0 AS max_delay_s
FROM (SELECT event_time, epoch_us(log_time) - epoch_us(event_time) AS d FROM landed)
GROUP BY 1"""


def ingest_quality_report(log: DataFrame) -> DataFrame:
    """Per stream partition: landed rows, exact replays, distinct readings,
    resends and corrections, readings whose copies disagree in speed or
    temperature, and rows with a missing measure."""
    per_key = (log.groupBy("kafka_partition", "vehicle_id", "event_time")
               .agg(F.count("*").alias("_rows"),
                    F.count_distinct("ingest_seq").alias("_seqs"),
                    F.size(F.collect_set(F.struct("speed", "engine_temp"))).alias("_versions"),
                    F.count_if(F.col("speed").isNull() | F.col("engine_temp").isNull()
                               | F.col("fuel_level").isNull()).alias("_null_rows")))
    per_part = (per_key.groupBy("kafka_partition")
                .agg(F.sum("_rows").alias("landed_rows"), F.sum("_seqs").alias("_seqs"),
                     F.count("*").alias("distinct_readings"),
                     F.count_if(F.col("_versions") > 1).cast("long").alias("changed_readings"),
                     F.sum("_null_rows").cast("long").alias("null_measure_rows")))
    return per_part.select(
        "kafka_partition", "landed_rows",
        (F.col("landed_rows") - F.col("_seqs")).alias("replayed_rows"),
        "distinct_readings",
        (F.col("_seqs") - F.col("distinct_readings")).alias("repeated_rows"),
        "changed_readings", "null_measure_rows")


INGEST_QUALITY_REPORT_SQL = """WITH per_key AS (
  SELECT kafka_partition, vehicle_id, event_time, count(*) AS n_rows,
         count(DISTINCT ingest_seq) AS seqs,
         count(DISTINCT (coalesce(CAST(speed AS VARCHAR), '~'), coalesce(CAST(engine_temp AS VARCHAR), '~')))
           AS versions,
         count(*) FILTER (WHERE speed IS NULL OR engine_temp IS NULL OR fuel_level IS NULL) AS null_rows
  FROM vehicle_readings GROUP BY 1, 2, 3)
SELECT kafka_partition, sum(n_rows) AS landed_rows, sum(n_rows) - sum(seqs) AS replayed_rows,
       count(*) AS distinct_readings, sum(seqs) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE versions > 1) AS changed_readings, sum(null_rows) AS null_measure_rows
FROM per_key GROUP BY 1"""


def ingest_lag(log: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Per stream partition: rows, newest sequence, nearest-rank p50/p95 of the
    bridge-to-store delay (ms) and device-to-store delay (s), and late rows."""
    rows = distinct_landed(log.select("ingest_seq", "kafka_partition", "event_time",
                                      "processed_at", "log_time"))
    delays = materialize(rows.select(
        "kafka_partition", "ingest_seq",
        micros_between(F.col("log_time"), F.col("processed_at")).alias("_bridge_us"),
        micros_between(F.col("log_time"), F.col("event_time")).alias("_e2e_us")))
    totals = (delays.groupBy("kafka_partition")
              .agg(F.count("*").alias("rows"), F.max("ingest_seq").alias("newest_seq"),
                   F.count_if(F.col("_e2e_us") > late_after_minutes * _MINUTE_US).cast("long")
                   .alias("late_rows")))
    # Both delays go through one percentile search, stacked as a metric column.
    stacked = delays.select("kafka_partition", F.inline(F.array(
        F.struct(F.lit("bridge").alias("_metric"), F.col("_bridge_us").alias("_us")),
        F.struct(F.lit("e2e").alias("_metric"), F.col("_e2e_us").alias("_us")))))
    ranks = nearest_rank(stacked, ["kafka_partition", "_metric"], "_us", {"_p50": 50, "_p95": 95},
                         materialized=True)
    wide = (ranks.groupBy("kafka_partition")
            .agg(*[F.max(F.when(F.col("_metric") == m, F.col(p))).alias(f"_{m}{p}")
                   for m in ("bridge", "e2e") for p in ("_p50", "_p95")]))
    return (totals.join(wide, on="kafka_partition", how="left")
            .select("kafka_partition", "rows", "newest_seq",
                    (F.col("_bridge_p50") / F.lit(1000.0)).alias("bridge_p50_ms"),
                    (F.col("_bridge_p95") / F.lit(1000.0)).alias("bridge_p95_ms"),
                    (F.col("_e2e_p50") / F.lit(1_000_000.0)).alias("e2e_p50_s"),
                    (F.col("_e2e_p95") / F.lit(1_000_000.0)).alias("e2e_p95_s"),
                    "late_rows"))


INGEST_LAG_SQL = _DISTINCT_LOG_SQL + """, d AS (
  SELECT kafka_partition, ingest_seq, epoch_us(log_time) - epoch_us(processed_at) AS b,
         epoch_us(log_time) - epoch_us(event_time) AS e FROM landed),
rb AS (SELECT kafka_partition, b, row_number() OVER (PARTITION BY kafka_partition ORDER BY b) AS rn,
              count(b) OVER (PARTITION BY kafka_partition) AS n FROM d WHERE b IS NOT NULL),
re AS (SELECT kafka_partition, e, row_number() OVER (PARTITION BY kafka_partition ORDER BY e) AS rn,
              count(e) OVER (PARTITION BY kafka_partition) AS n FROM d WHERE e IS NOT NULL)
SELECT t.kafka_partition, t.rows, t.newest_seq,
  (SELECT b FROM rb WHERE rb.kafka_partition = t.kafka_partition AND rn = (50 * n + 99) // 100) / 1000.0 AS bridge_p50_ms,
  (SELECT b FROM rb WHERE rb.kafka_partition = t.kafka_partition AND rn = (95 * n + 99) // 100) / 1000.0 AS bridge_p95_ms,
  (SELECT e FROM re WHERE re.kafka_partition = t.kafka_partition AND rn = (50 * n + 99) // 100) / 1000000.0 AS e2e_p50_s,
  (SELECT e FROM re WHERE re.kafka_partition = t.kafka_partition AND rn = (95 * n + 99) // 100) / 1000000.0 AS e2e_p95_s,
  t.late_rows
FROM (SELECT kafka_partition, count(*) AS rows, max(ingest_seq) AS newest_seq,
             count(*) FILTER (WHERE e > 600000000) AS late_rows FROM d GROUP BY 1) t"""


def approx_active_vehicles(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC hour with readings: HyperLogLog++ estimate of distinct vehicles.
    Sketches merge map-side, so a hot hour or vehicle costs a fixed-size
    sketch per task."""
    return (log.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.approx_count_distinct("vehicle_id", rsd=relative_error).alias("vehicles_estimate")))


def hourly_vehicle_sketches(log: DataFrame, log2_size: int = 13) -> DataFrame:
    """Per UTC hour with readings: a HyperLogLog sketch of its vehicles, a few
    kilobytes whatever the fleet's size. Sketches of the same hour may be
    stored in any number of pieces, and repeated readings change nothing."""
    return (log.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.hll_sketch_agg("vehicle_id", F.lit(log2_size)).alias("vehicles")))


def rolling_active_vehicles(sketches: DataFrame, window_hours: int = 24) -> DataFrame:
    """Estimated distinct vehicles in the ``window_hours`` that end with each
    stored hour, from merged sketches alone. The error is about 1%."""
    stored = sketches.groupBy("hour").agg(F.hll_union_agg("vehicles").alias("vehicles"))
    reached = F.sequence("hour", F.col("hour") + F.make_dt_interval(hours=F.lit(window_hours - 1)), F.expr("interval 1 hour"))
    return (stored.select(F.explode(reached).alias("hour"), "vehicles")
            .groupBy("hour").agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_estimate"))
            .join(stored.select("hour"), "hour", "left_semi"))


def running_totals(df: DataFrame, order_col: str, value_cols, outer_size: int = 8640) -> DataFrame:
    """Running sums of ``value_cols`` over the ascending ``order_col`` (a
    unique long index such as a bucket number), in two levels: sums within
    blocks of ``outer_size`` consecutive indexes, plus the totals of all
    earlier blocks from a small per-block table. No window spans all rows."""
    block = F.floor(F.col(order_col) / F.lit(outer_size)).cast("long")
    keyed = df.withColumn("_block", block)
    w_in = (Window.partitionBy("_block").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = keyed.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in value_cols])
    blocks = keyed.groupBy("_block").agg(*[F.sum(c).alias(f"_blk_{c}") for c in value_cols])
    w_prev = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select("_block", *[F.coalesce(F.sum(f"_blk_{c}").over(w_prev), F.lit(0))
                                      .alias(f"_prior_{c}") for c in value_cols])
    joined = inner.join(prior, on="_block", how="left")
    return joined.select(*[c for c in df.columns],
                         *[(F.col(f"_in_{c}") + F.col(f"_prior_{c}")).alias(f"total_{c}")
                           for c in value_cols])
