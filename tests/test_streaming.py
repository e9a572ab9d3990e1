import random

from pyspark.sql import functions as F

from builders import telemetry
from fleetpulse.operators.timeseries import latest_per_hour
from fleetpulse.sources.schemas import CHANNELS
from fleetpulse.sources.snapshots import written_once
from fleetpulse.streaming import incremental
from fleetpulse.streaming.fill_stream import FilledReadings
from fleetpulse.streaming.incremental import HourlyRefresh
from fleetpulse.streaming.latest_values import fill_from, latest_values


def _readings(spark, seed=5, n=600):
    """Three machines over a day with dropouts, same-time repeats and a null machine."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        minute = rng.randrange(0, 24 * 60)
        rows.append(
            {
                "telemetry_id": i + 1,
                "timestamp": f"2024-01-01 {minute // 60:02d}:{minute % 60:02d}:00",
                "machine_id": rng.choice(["A", "B", None]),
                "pressure_bar": None if rng.random() < 0.4 else rng.randrange(100, 140),
                "temp_celsius": None if rng.random() < 0.2 else rng.randrange(40, 60),
                "flow_lpm": rng.randrange(70, 90),
                "vibration_x_g": None if rng.random() < 0.3 else rng.random(),
                "vibration_y_g": rng.random(),
                "pump_rpm": None if rng.random() < 0.5 else rng.randrange(1400, 1500),
                "is_anomaly": rng.choice([0, 1, None]),
                "shift": rng.choice(["Night", "Morning", "Afternoon"]),
                "failure_mode": rng.choice([None, "pump_wear"]),
                "rul_hours": rng.choice([None, 12.5, 30]),
            }
        )
    return telemetry(spark, rows)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_hours_that_can_change_are_affected(spark):
    """Late readings of one hour leave the machine's other hours alone, unless the value
    carried into them changes."""

    def hours(*moments):
        rows = [{"machine_id": "A", "timestamp": f"2024-01-01 {t}:00", **dict.fromkeys(CHANNELS, v)} for t, v in moments]
        return latest_per_hour(telemetry(spark, rows), CHANNELS)

    known = hours(("01:30", 5), ("03:30", 5), ("04:30", None), ("05:30", 5), ("06:30", 5), ("08:30", 5))

    def affected(*late):
        return sorted(r.hour_timestamp.hour for r in incremental.affected_hours(hours(*late), known).collect())

    assert affected(("01:10", 7), ("06:10", 7)) == [1, 6]
    assert affected(("03:40", 7)) == [3, 4, 5]
    assert affected(("03:40", None)) == [3]
    assert affected(("02:10", 7), ("08:40", 7)) == [2, 3, 8]


def test_known_latest_values_save_a_pass_over_the_readings(spark, tmp_path):
    _readings(spark).write.parquet(str(tmp_path / "all"))
    readings, noon = spark.read.parquet(str(tmp_path / "all")), F.expr("TIMESTAMP_NTZ '2024-01-01 12:00:00'")
    older, newer = readings.where(F.col("timestamp") < noon), readings.where(F.col("timestamp") >= noon)
    known, hours = written_once(latest_values(older)), written_once(latest_per_hour(newer, CHANNELS))
    twice, once = fill_from(newer, known), fill_from(newer, known, hours=hours)
    assert newer.count() > 0 and _same(twice.select(*newer.columns), once.select(*newer.columns))
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for df in (twice, once)]
    assert scans == [2, 1]


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    tel = _readings(spark, seed=9, n=200)
    refresh = HourlyRefresh(spark, str(tmp_path / "t"))
    assert refresh.apply(tel, "only")
    before = refresh.hourly()
    assert not refresh.apply(tel, "only")
    assert refresh.applied_batches() == ["only"]
    assert _same(refresh.hourly(), before)


def _land(df, folder, pieces):
    for k in range(pieces):
        df.where(F.col("telemetry_id") % pieces == k).coalesce(1).write.mode("append").parquet(folder)


def test_filled_readings_of_a_replayed_batch_count_once(spark, tmp_path):
    tel = _readings(spark, seed=17, n=100)
    early, late = tel.where(F.hour("timestamp") < 12), tel.where(F.hour("timestamp") >= 12)
    table = FilledReadings(spark, str(tmp_path / "t"))
    assert table.read().count() == 0
    for batch, name in [(late, "s0"), (late, "s0"), (early, "s1"), (tel.limit(0), "s2")]:
        table.apply(batch, name)
    assert table.read().count() == tel.count()
    # The second batch arrives late: what it cannot fill itself takes the last known value.
    assert table.read().where("machine_id = 'A' and pressure_bar is null and hour(timestamp) < 12").count() == 0
