"""Alert lookup: a selection returns its part of the full result and reads no more than it must."""

from __future__ import annotations

import re

import pytest

from fleetpulse.operators.alerts import generate_alerts
from fleetpulse.operators.dedup import current_readings
from fleetpulse.operators.investigation import find_stored_alerts, with_lead_up
from fleetpulse.plans import analytics as jobs
from fleetpulse.sources.store import write_alerts
from fleetpulse.sources.tables import read_readings


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("lead", ["10 minutes", "3 hours"])
def test_a_selection_is_part_of_the_whole(spark, data_dir, lead):
    source = f"{data_dir}/sf0.01"
    whole = _rows(jobs.investigate_alerts(spark, source, lead=lead))
    busiest = max({r[0] for r in whole}, key=lambda v: sum(r[0] == v for r in whole))
    start, end = sorted(r[1] for r in whole)[len(whole) // 3], sorted(r[1] for r in whole)[len(whole) // 2]
    for chosen, keeps in (({"vehicle_id": busiest}, lambda r: r[0] == busiest), ({"alert_type": "Low Fuel"}, lambda r: r[2] == "Low Fuel"),
                          ({"severity": "WARNING", "start": start, "end": end}, lambda r: r[3] == "WARNING" and start < r[1] < end)):
        expected = [r for r in whole if keeps(r)]
        assert expected and _rows(jobs.investigate_alerts(spark, source, lead=lead, **chosen)) == expected


def test_lookups_skip_folders_and_files(spark, data_dir, scratch):
    write_alerts(generate_alerts(current_readings(read_readings(spark, f"{data_dir}/sf0.1"))), f"{scratch}/alerts", page_rows=100)

    def read_by(**chosen):
        found = find_stored_alerts(spark, f"{scratch}/alerts", **chosen)
        n = len(found.collect())
        return n, found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    everything, read = read_by()
    assert everything == read
    low_fuel, read = read_by(alert_type="Low Fuel")
    assert low_fuel == read < everything
    vehicle = find_stored_alerts(spark, f"{scratch}/alerts", alert_type="Low Fuel").groupBy("vehicle_id").count().orderBy("count").first()["vehicle_id"]
    one, read = read_by(alert_type="Low Fuel", vehicle_id=vehicle)
    assert 0 < one <= read < low_fuel / 2


def test_the_lead_up_takes_each_reading_once_however_dense(spark):
    """One vehicle, made up for this test, reports every 2 seconds: 300 readings stand before each alert."""
    rows = (spark.range(1200).selectExpr("'V' AS vehicle_id", "timestamp_micros(1772409600000000 + 2000000 * id) AS event_time",
                                         "IF(id % 3 = 0, NULL, CAST(id % 500 AS DOUBLE)) AS speed", "IF(id < 450, NULL, CAST(id AS DOUBLE)) AS engine_temp"))
    alerts = rows.where("unix_micros(event_time) % 7000000 = 0").selectExpr("vehicle_id", "event_time AS timestamp", "'Any' AS alert_type", "'WARNING' AS severity")
    found = with_lead_up(alerts, rows)
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", found._jdf.queryExecution().executedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}  # a sliding frame reads all it holds for every row
    speed = lambda i: None if i % 3 == 0 else i % 500
    got = found.collect()
    assert len(got) == alerts.count() > 100
    for row in got:
        i = (int(row["timestamp"].timestamp()) - 1772409600) // 2
        lead = range(max(0, i - 300), i)
        speeds, warm = [speed(j) for j in lead if speed(j) is not None], [j for j in lead if j >= 450]
        assert row["lead_readings"] == len(lead)
        assert row["lead_avg_speed"] == (pytest.approx(sum(speeds) / len(speeds)) if speeds else None)
        assert row["lead_max_speed"] == max(speeds, default=None)
        assert row["temp_rise"] == (i - warm[0] if warm else None)


def test_equal_alerts_and_those_without_vehicle_or_reading(spark):
    """Made up for this test: two equal alerts, one without a vehicle and one without a reading among twenty."""
    rows = (spark.range(20).selectExpr("IF(id = 19, NULL, 'V') AS vehicle_id", "timestamp_micros(1772409600000000 + 100000000 * id) AS event_time",
                                       "CAST(id AS DOUBLE) AS speed", "IF(id % 5 = 0, NULL, CAST(id * id AS DOUBLE)) AS engine_temp"))
    wanted = spark.createDataFrame([("V", 0), ("V", 8), ("V", 8), ("V", 10), (None, 19), ("V", 40)], "vehicle_id string, id long")
    alerts = wanted.selectExpr("vehicle_id", "timestamp_micros(1772409600000000 + 100000000 * id) AS timestamp", "'Any' AS alert_type", "'WARNING' AS severity")
    found = with_lead_up(alerts, rows)
    assert [tuple(r)[4:] for r in found.orderBy("timestamp").collect()] == [
        (0, None, None, None), (6, 4.5, 7.0, 60.0), (6, 4.5, 7.0, 60.0), (6, 6.5, 9.0, None)]


def test_readings_are_deduplicated_once(spark, data_dir):
    """The alerts and what came before them are both taken from the stored readings."""
    plan = jobs.investigate_alerts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "current-readings" in plan and "row_number" not in plan
