import os

from builders import telemetry, ts
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import machine_status as status
from oracle import assert_matches_sql


def test_board_matches_sql(spark, sf01):
    board = status.status_board(status.latest_by_machine(read_table(spark, sf01, "sensor_telemetry")))
    assert_matches_sql(board, sf01, status.MACHINE_STATUS_SQL)


def test_late_and_repeated_readings_never_replace_newer_ones(spark, tmp_path, monkeypatch):
    """The stream stops and starts again between files; only newer readings change the board."""
    monkeypatch.setattr(status, "KEPT_SNAPSHOTS", 1)
    source, root, checkpoint = (str(tmp_path / name) for name in ("in", "board", "checkpoint"))

    def land(rows, files=1):
        telemetry(spark, rows).repartition(files).write.mode("append").parquet(source)
        status.start_machine_status_stream(spark, source, root, checkpoint, files_per_trigger=1, available_now=True).awaitTermination()
        return {row.machine_id: row for row in status.machine_status(spark, root).collect()}

    newest = {"machine_id": "A", "timestamp": "2024-03-01 12:00:00", "pressure_bar": None, "rul_hours": 7}
    first = land([newest, {"machine_id": "A", "timestamp": "2024-03-01 11:00:00", "pressure_bar": 130, "is_anomaly": 1}], 2)
    assert (first["A"].pressure_bar, first["A"].rul_hours, first["A"].silent_hours) == (130, 7, 0)

    late = {"machine_id": "A", "timestamp": "2024-01-01 00:00:00", "pressure_bar": 99, "pump_rpm": 1400, "rul_hours": 1}
    other = {"machine_id": "B", "timestamp": "2024-03-01 12:00:18", "is_anomaly": 0}
    second = land([late, newest, {**newest, "rul_hours": 9}, other, {"machine_id": None, "timestamp": "2025-01-01"}])
    a, b = second["A"], second["B"]
    assert set(second) == {"A", "B"}
    assert (a.last_reading, a.last_anomaly) == (ts("2024-03-01 12:00:00"), ts("2024-03-01 11:00:00"))
    assert (a.pressure_bar, a.pump_rpm, a.rul_hours) == (130, 1400, 7)
    # 18 seconds are 0.005 hours, which round away from zero.
    assert (float(a.silent_hours), b.silent_hours, b.rul_hours, b.last_anomaly) == (0.01, 0, None, None)
    # Each run keeps its last snapshot, and removes none of another run's.
    assert len([n for n in os.listdir(f"{root}/board/data") if not n.startswith(".")]) == 2
