"""Laws the results must obey on the test tables, and results that must not
depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.operators import dashboards, motion, quality, recent
from fleetpulse.operators.dedup import current_readings
from fleetpulse.plans import analytics, dashboards as panel_jobs
from fleetpulse.sources.tables import read_readings


def test_counts_add_up(spark, data_dir):
    source = f"{data_dir}/odd"
    log = read_readings(spark, source)
    readings = current_readings(log)
    last_hour = readings.where(F.col("event_time") > F.lit("2026-03-04 23:00:00").cast("timestamp")).count()
    assert dashboards.speed_histogram(readings).agg(F.sum("count")).first()[0] == last_hour
    assert motion.vehicle_metrics_hourly(readings).agg(F.sum("total_records")).first()[0] == readings.count()
    late = quality.late_arrival_report(log)
    assert late.where("on_time + within_10m + within_1h + later <> landed").count() == 0
    assert late.agg(F.sum("landed")).first()[0] == log.select("ingest_seq").distinct().count()
    q = quality.ingest_quality_report(log)
    assert q.where("replayed_rows < 0 OR repeated_rows < 0 OR distinct_readings > landed_rows").count() == 0
    assert q.agg(F.sum("landed_rows")).first()[0] == log.count()


def test_values_stay_in_range(spark, data_dir):
    source = f"{data_dir}/odd"
    readings = current_readings(read_readings(spark, source))
    score = dashboards.efficiency_score(readings).first()[0]
    assert score is None or 70 <= score <= 100
    r = panel_jobs.speed_temperature_correlation(spark, source).first()[0]
    assert r is None or -1 <= r <= 1
    seg = motion.segment_distance(readings)
    assert seg.where(F.col("distance_km").isNull() | (F.col("distance_km") < 0)).count() == 0
    gps = motion.segment_distance(readings, method="gps")
    assert gps.where(F.col("distance_km").isNull() | (F.col("distance_km") < 0)).count() == 0
    clusters = motion.location_clusters(readings)
    with_fix = (readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                               & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
                .select("vehicle_id").distinct().count())
    assert clusters.agg(F.sum("vehicle_count")).first()[0] == with_fix


def _rows(df):
    """Rows with doubles to nine digits: the last ones depend on the order of addition."""
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    log = read_readings(spark, f"{data_dir}/sf0.01")
    results = []
    for parts in (1, 5, 13):
        readings = current_readings(log.repartition(parts))
        results.append((_rows(motion.vehicle_metrics_hourly(readings)),
                        _rows(dashboards.hourly_fleet_summary(readings)),
                        _rows(recent.speed_temperature_correlation(readings, None)),
                        _rows(motion.vehicle_trips(readings))))
    assert results[0] == results[1] == results[2]


def test_daily_report_is_deterministic(spark, data_dir):
    first = _rows(analytics.vehicle_daily_report(spark, f"{data_dir}/sf0.01"))
    again = _rows(analytics.vehicle_daily_report(spark, f"{data_dir}/sf0.01"))
    assert first == again


def test_approximate_counts_are_close(spark, data_dir):
    log = read_readings(spark, f"{data_dir}/sf0.1")
    approx = {r.hour: r.vehicles_estimate for r in quality.approx_active_vehicles(log).collect()}
    exact = {r.hour: r.n for r in log.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
             .agg(F.count_distinct("vehicle_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for h in exact if abs(approx[h] - exact[h]) <= 0.05 * exact[h])
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 0


def test_compaction_is_idempotent(spark, data_dir):
    from fleetpulse.plans.ingest import compact_telemetry_table
    once = compact_telemetry_table(spark, f"{data_dir}/odd")
    again = current_readings(once.unionByName(once))
    assert _rows(again) == _rows(once)
    assert once.count() == once.select("vehicle_id", "event_time").distinct().count()
