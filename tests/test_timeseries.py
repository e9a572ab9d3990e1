import random
import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import telemetry
from fleetpulse.operators.timeseries import forward_fill, latest_per_hour
from fleetpulse.plans.fill_quality import counted_parts, fill_method_backtest
from fleetpulse.sources.schemas import CHANNELS
from fleetpulse.sources.tables import read_table


def _pressure(df):
    return [r.pressure_bar for r in df.orderBy("telemetry_id").collect()]


def _brute_force(rows):
    """Brute-force fill by direct search over all earlier rows."""
    out = {}
    for r in rows:
        same = [o for o in rows if o["machine_id"] == r["machine_id"] and o["t"] <= r["t"] and o["v"] is not None]
        if not same:
            out[r["id"]] = None
            continue
        latest = max(o["t"] for o in same)
        out[r["id"]] = max(o["v"] for o in same if o["t"] == latest)
    return out


@pytest.mark.parametrize("bucket_minutes", [5, 60])
def test_fill_matches_brute_force_on_random_rows(spark, bucket_minutes):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        minute = rng.randrange(0, 600)
        rows.append(
            {
                "id": i + 1,
                "machine_id": rng.choice(["A", "B", None]),
                "t": f"2024-01-01 {minute // 60:02d}:{minute % 60:02d}:00",
                "v": None if rng.random() < 0.5 else Decimal(rng.randrange(-500, 500)) / 100,
            }
        )
    tel = telemetry(
        spark,
        [{"telemetry_id": r["id"], "timestamp": r["t"], "machine_id": r["machine_id"], "pressure_bar": r["v"]} for r in rows],
    )
    # The input is shuffled to show the result does not depend on row order.
    shuffled = tel.repartition(7, F.rand(3))
    got = {
        r.telemetry_id: r.pressure_bar
        for r in forward_fill(shuffled, ["pressure_bar"], bucket_minutes=bucket_minutes).collect()
    }
    assert got == _brute_force(rows)


def test_backtest_does_not_depend_on_the_block_size(spark, sf001):
    readings = read_table(spark, sf001, "sensor_telemetry")
    whole, cut = (fill_method_backtest(readings, block_values=n).toPandas() for n in (1 << 16, 4))
    columns = ["channel", "gap"]
    pd.testing.assert_frame_equal(whole.sort_values(columns, ignore_index=True), cut.sort_values(columns, ignore_index=True))
    assert len(whole) == 18 and (whole.readings > 0).all()


def test_backtest_of_no_readings_has_a_row_per_channel_and_gap(spark):
    rows = fill_method_backtest(telemetry(spark, [])).collect()
    assert len(rows) == 18 and all(r.readings == 0 and r.forward_error is None for r in rows)


def test_values_are_counted_per_part_without_a_row_per_channel(spark):
    moments = [("00:01", 5), ("00:01", 7), ("00:02", None), ("00:29", 1), ("00:30", 2)]
    tel = telemetry(spark, [{"machine_id": "A", "timestamp": f"2024-01-01 {t}:00", "pump_rpm": v} for t, v in moments])
    found = counted_parts(tel).where("channel = 'pump_rpm'").orderBy("part").collect()
    assert [(r.times, r.total, r["values"]) for r in found] == [(2, 13.0, 3), (1, 2.0, 1)]


def test_backtest_looks_past_days_without_values(spark):
    """Repeated times count once, with their largest value; readings without a machine are one machine."""
    moments = [("01 00:00", 1), ("01 00:00", 3), ("01 23:59", None), ("02 12:00", None), ("03 00:00", 5), ("03 00:00", 4), ("03 00:01", 9)]
    tel = telemetry(spark, [{"timestamp": f"2024-01-{t}:00", "pump_rpm": v} for t, v in moments])
    found = {r.gap: r for r in fill_method_backtest(tel, gaps=(1, 2)).where("channel = 'pump_rpm'").collect()}
    assert (found[1].readings, found[1].forward_error) == (3, pytest.approx((2 + 1 + 4) / 3))
    assert (found[2].readings, found[2].forward_error) == (1, 6)
    assert found[2].machine_mean_error == found[2].fleet_mean_error == pytest.approx(9 - 22 / 5)


def test_backtest_moves_readings_once_with_all_channels_in_a_row(spark, sf001):
    result = fill_method_backtest(read_table(spark, sf001, "sensor_telemetry"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not re.search(r"Exchange hashpartitioning\(machine#\d+, channel#", plan)
    # The readings with their machines, and the fleet's means; all else reuses the one exchange.
    assert len(re.findall(r"FileScan parquet", plan)) == 2


def test_latest_values_follow_the_wall_clock_in_any_time_zone(spark):
    """Half an hour is skipped here at two o'clock; the later reading still counts as later."""
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    try:
        readings = [("2024-10-06 02:10:00", 9), ("2024-10-06 02:40:00", 5)]
        tel = telemetry(spark, [{"machine_id": "A", "timestamp": t, "pressure_bar": v} for t, v in readings])
        row = latest_per_hour(tel, ["pressure_bar"]).first()
        assert (row.hour_timestamp.hour, row.pressure_bar.t.minute, row.pressure_bar.v) == (2, 40, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fill_places_a_reading_in_time_once_for_all_channels(spark):
    tel = telemetry(spark, [{"machine_id": "A", "timestamp": "2024-01-01 00:00:00", "pressure_bar": 1}])
    for df in (latest_per_hour(tel, CHANNELS), forward_fill(tel, CHANNELS)):
        assert "timestampdiff" not in df._jdf.queryExecution().optimizedPlan().toString().lower()
