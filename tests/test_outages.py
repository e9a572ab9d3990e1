import random
from datetime import datetime, timedelta

from builders import telemetry
from fleetpulse.operators import keys
from fleetpulse.plans.outages import SENSOR_OUTAGES_SQL, outage_runs, run_sensor_outages, sensor_outages, with_other_machines
from oracle import assert_matches_sql

START = datetime(2024, 1, 1)


def minute(number: int) -> datetime:
    return START + timedelta(minutes=number)


def test_shared_tables_match_sql(spark, sf01):
    assert_matches_sql(run_sensor_outages(spark, sf01), sf01, SENSOR_OUTAGES_SQL)


def test_runs_cross_buckets_and_ignore_repeats(spark):
    # Made-up readings: A is out in minutes 5 to 34, B from minute 30 on, C never.
    rows = [{"machine_id": "A", "timestamp": minute(m), "pump_rpm": None if 5 <= m < 35 else 1} for m in range(40)]
    rows += [{"machine_id": "A", "timestamp": minute(7)}, {"machine_id": "A", "timestamp": minute(3)}]
    rows += [{"machine_id": "B", "timestamp": minute(m), "flow_lpm": 1 if m < 30 else None} for m in range(0, 60, 15)]
    rows += [{"machine_id": "C", "timestamp": minute(31), "temp_celsius": 0}]
    rows += [{"machine_id": None, "timestamp": minute(1)}, {"machine_id": "A", "timestamp": None}]
    found = sorted(map(tuple, sensor_outages(telemetry(spark, rows)).collect()))
    assert found == [("A", minute(5), minute(35), 30, 1), ("B", minute(30), None, 2, 1)]


def test_more_readings_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    tel = telemetry(spark, [{"machine_id": "A", "timestamp": minute(m), "pump_rpm": m % 7 or None} for m in range(400)])
    assert "hashpartitioning(machine_id" in (plan := outage_runs(tel)._jdf.queryExecution().executedPlan().toString())
    assert ", 40), REPARTITION_BY_NUM" in plan
    assert outage_runs(tel).count() == 58


def test_touching_outages_share_no_moment(spark):
    rows = [{"machine_id": "A", "timestamp": minute(0)}, {"machine_id": "A", "timestamp": minute(5), "pump_rpm": 1}]
    rows += [{"machine_id": "B", "timestamp": minute(5)}, {"machine_id": "B", "timestamp": minute(9), "pump_rpm": 1}]
    assert [row.other_machines for row in sensor_outages(telemetry(spark, rows)).collect()] == [0, 0]


def test_machines_are_counted_once_however_often_they_are_out(spark):
    """Random outages of all lengths against a comparison of every pair."""
    draw, outages = random.Random(5), []
    for machine in range(25):
        time = draw.randrange(60)
        while time < 1500:
            end = time + draw.choice([1, 2, 30, 400])
            outages.append((f"M{machine:02}", minute(time), None if end >= 1500 else minute(end), 1))
            time = end + draw.choice([1, 3, 90])
    schema = "machine_id string, outage_start timestamp_ntz, recovered_at timestamp_ntz, lost_readings long"
    found = {(r.machine_id, r.outage_start): r.other_machines for r in with_other_machines(spark.createDataFrame(outages, schema)).collect()}
    never = datetime.max
    assert found == {
        (m, s): len({n for n, t, f, _ in outages if n != m and t < (e or never) and s < (f or never)})
        for m, s, e, _ in outages
    }


def test_no_readings(spark):
    empty = telemetry(spark, [])
    assert outage_runs(empty).count() == 0 and sensor_outages(empty).count() == 0
