"""Empty inputs, restarts, new checkpoints and other conditions that a job must outlive.
All readings here are made up for the tests."""

from datetime import datetime

import pytest
from builders import telemetry
from pyspark.sql import functions as F

from fleetpulse.__main__ import main
from fleetpulse.plans.ingest import assign_telemetry_id
from fleetpulse.sources.schemas import TELEMETRY, TELEMETRY_SCHEMA
from fleetpulse.sources.snapshots import TableSet
from fleetpulse.sources.tables import load_csv, read_table
from fleetpulse.streaming.hourly_stream import published_hourly, start_hourly_rollup_stream


def reading(machine, time, pressure=None):
    return {"machine_id": machine, "timestamp": time, "pressure_bar": pressure}


def test_a_new_checkpoint_applies_its_readings_to_an_existing_table(spark, tmp_path):
    table = str(tmp_path / "table")
    for name in ("one", "two"):
        telemetry(spark, [reading(name, "2024-01-01 10:00:00", 5)]).write.parquet(str(tmp_path / name))
        for _ in range(2):  # the second start finds nothing new
            start_hourly_rollup_stream(
                spark, str(tmp_path / name), table, str(tmp_path / f"{name}-checkpoint"), available_now=True
            ).awaitTermination()
    assert {row.machine_id for row in published_hourly(spark, table).collect()} == {"one", "two"}


def test_ids_have_no_gaps_without_exchange_reuse(spark, sf01):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = assign_telemetry_id(read_table(spark, sf01, TELEMETRY), 7)
        rows, distinct, last = ids.agg(F.count("*"), F.count_distinct("new_id"), F.max("new_id")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert rows == distinct == last > 0


def test_a_stopped_run_goes_on_and_a_finished_one_is_not_reused(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    run = tables.open_run("load")
    tables.write(run, "numbers", spark.range(3))
    assert tables.open_run("load") == run
    tables.commit(run)
    again = tables.open_run("load")
    assert again != run
    tables.write(again, "numbers", spark.range(5))
    tables.commit(again)
    assert tables.read("numbers").count() == 5


def test_exports_load_by_header_and_get_missing_ids(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = [reading("B", "2024-01-01 10:00:00", 5), reading("A", "2024-01-01 11:00:00", 6)]
    columns = ["pressure_bar", *[c for c in reversed(TELEMETRY_SCHEMA.names) if c not in ("pressure_bar", "telemetry_id")]]
    reordered = telemetry(spark, rows).select(*columns, F.lit("x").alias("extra"))
    reordered.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    loaded = load_csv(spark, TELEMETRY, path)
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in TELEMETRY_SCHEMA]
    assert {(r.telemetry_id, r.machine_id, r.timestamp) for r in loaded.collect()} == {
        (1, "B", datetime(2024, 1, 1, 10)), (2, "A", datetime(2024, 1, 1, 11)),
    }


@pytest.mark.parametrize(("job", "code"), [("quality_audit", 1), ("table_row_counts", 2)])
def test_strict_runs_fail_on_violations(spark, sf001, job, code):
    assert main(["run", job, sf001, "--strict"]) == code
