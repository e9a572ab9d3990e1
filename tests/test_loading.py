import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import telemetry
from fleetpulse.operators import keys
from fleetpulse.plans.ingest import (
    assign_telemetry_id,
    csv_path,
    import_csv_exports,
    ingest_tables,
    loaded_tables,
    split_rows,
)
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.snapshots import TableSet, output_root
from fleetpulse.sources.tables import FleetTables, load_csv


def test_csv_load_rounds_to_declared_scale_and_rejects_overflow(spark, tmp_path):
    # Made-up failure records for the test; the second holds an overflowing downtime.
    good = tmp_path / "good.csv"
    good.write_text(
        "failure_event_id,machine_id,failure_timestamp,failure_mode,degradation_start_timestamp,repair_cost_usd,downtime_hours\n"
        "F1,A,2024-01-05,pump_wear,2024-01-01,1.005,2.5\n"
    )
    row = load_csv(spark, "failure_labels", str(good)).first()
    assert row.repair_cost_usd == Decimal("1.01")
    bad = tmp_path / "bad.csv"
    bad.write_text(
        "failure_event_id,machine_id,failure_timestamp,failure_mode,degradation_start_timestamp,repair_cost_usd,downtime_hours\n"
        "F1,A,2024-01-05,pump_wear,2024-01-01,1.00,12345678.9\n"
    )
    with pytest.raises(Exception):
        load_csv(spark, "failure_labels", str(bad)).collect()


def test_csv_keeps_the_none_text(spark, tmp_path):
    # A made-up maintenance record for the test.
    path = tmp_path / "m.csv"
    path.write_text(
        "maintenance_id,machine_id,action_timestamp,action_type,component_replaced,technician_id,cost_usd\n"
        "M1,A,2023-10-03 08:15:00,Preventive,None,T1,306.00\n"
    )
    row = load_csv(spark, "maintenance_log", str(path)).first()
    assert row.component_replaced == "None"
    assert row.action_timestamp.hour == 8


def test_csv_without_a_declared_column_stops_the_load(spark, tmp_path):
    path = tmp_path / "e.csv"
    path.write_text("machine_id,fluid_type\nA,synthetic\n")  # a made-up register
    with pytest.raises(ValueError, match="maintenance_priority"):
        load_csv(spark, "equipment_master", str(path))


def test_strict_import_publishes_nothing_when_a_rule_is_broken(spark, tmp_path):
    # Made-up exports: one reading of an unregistered machine, with an empty and a missing text.
    rows = {
        "equipment_master": {"machine_id": "A"},
        "sensor_telemetry": {"timestamp": "2024-01-01 00:00:00.25", "machine_id": "B", "shift": '""'},
    }
    for table, schema in SCHEMAS.items():
        names = [name for name in reversed(schema.names) if name != "telemetry_id"]
        lines = [",".join(names)]
        if table in rows:
            lines.append(",".join(rows[table].get(name, "") for name in names))
        open(csv_path(str(tmp_path), table), "w").write("\n".join(lines) + "\n")
    imported = TableSet(spark, f"{output_root(spark)}/imported")
    before = imported.latest_run()
    with pytest.raises(ValueError, match="foreign_key"):
        import_csv_exports(spark, str(tmp_path), strict=True)
    assert imported.latest_run() == before
    reading = import_csv_exports(spark, str(tmp_path)).telemetry.first()
    assert imported.latest_run() != before
    assert (reading.telemetry_id, reading.shift, reading.failure_mode) == (1, "", None)
    assert reading.timestamp.microsecond == 250_000


def test_rejected_rows_carry_their_rule_and_repeats_load_once(spark):
    long_shift = "x" * 21  # made-up over-long label for the length rule
    tel = telemetry(
        spark,
        [
            {"telemetry_id": 1, "timestamp": "2024-01-01 00:00:00", "machine_id": "A"},
            {"telemetry_id": 1, "timestamp": "2024-01-01 00:00:00", "machine_id": "A"},
            {"telemetry_id": 2, "timestamp": None, "machine_id": "A"},
            {"telemetry_id": 3, "timestamp": "2024-01-01 00:01:00", "machine_id": "A", "shift": long_shift},
            {"telemetry_id": 4, "timestamp": "2024-01-01 00:02:00", "machine_id": "A", "shift": "é" * 20},
        ],
    )
    loaded, rejected = split_rows("sensor_telemetry", tel)
    assert sorted(r.telemetry_id for r in loaded.collect()) == [1, 4]
    assert {(r.telemetry_id, r.rejected_rule) for r in rejected.collect()} == {
        (2, "not_null:timestamp"),
        (3, "max_length:shift"),
    }


def test_ingest_report_balances_and_rerun_reuses_the_same_tables(spark, sf01, tmp_path):
    store = TableSet(spark, str(tmp_path / "loaded"))
    tables = FleetTables.read(spark, sf01)
    first = {r.table_name: r for r in ingest_tables(tables, store, "run1").collect()}
    for r in first.values():
        assert r.rows_read == r.rows_rejected + r.rows_repeated + r.rows_loaded
    paths = store.completed("run1")
    again = {r.table_name: r for r in ingest_tables(tables, store, "run1").collect()}
    assert again == first and store.completed("run1") == paths
    loaded = loaded_tables(spark, store)
    assert loaded.telemetry.where(F.col("timestamp").isNull()).count() == 0
    assert loaded.telemetry.count() == loaded.telemetry.distinct().count()


def test_telemetry_ids_ignore_order_and_split(spark, sf001):
    from fleetpulse.sources.tables import read_table

    tel = read_table(spark, sf001, "sensor_telemetry")
    a = assign_telemetry_id(tel, 4)
    b = assign_telemetry_id(tel.repartition(5, F.rand(11)), 9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = sorted(r.new_id for r in a.select("new_id").collect())
    assert ids == list(range(1, tel.count() + 1))


def test_test_data_folder_is_configured():
    assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_views_answer_sql(spark, sf001):
    from fleetpulse.plans.views import register_views

    register_views(FleetTables.read(spark, sf001))
    register_views(FleetTables.read(spark, sf001))
    hourly = spark.sql("SELECT count(*) AS n, sum(reading_count) AS r FROM sensor_telemetry_hourly").first()
    cleaned = spark.sql("SELECT count(*) AS n FROM sensor_telemetry_cleaned").first()
    assert hourly.r == cleaned.n
    assert spark.sql("SELECT count(*) FROM equipment_master").first()[0] > 0


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    tel = telemetry(spark, [{"telemetry_id": i % 150, "timestamp": "2024-01-01 00:00:00"} for i in range(300)])
    loaded, _ = split_rows("sensor_telemetry", tel)
    assert ", 30), REPARTITION_BY_NUM" in loaded._jdf.queryExecution().executedPlan().toString()
    assert loaded.count() == 150
