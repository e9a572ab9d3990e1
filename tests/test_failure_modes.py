from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from builders import failures, telemetry
from fleetpulse.plans.failure_modes import failure_signature_model
from fleetpulse.sources.tables import FleetTables


def test_modes_are_recognised_on_machines_the_model_has_not_seen(spark, sf01):
    tables = FleetTables.read(spark, sf01)
    found = failure_signature_model(tables.telemetry, tables.failures).collect()
    right = Counter(row.failure_mode for row in found if row.failure_mode == row.predicted_mode)
    recorded = Counter(row.failure_mode for row in found)
    assert len({row.failure_event_id for row in found}) == len(found)
    assert right.total() > max(recorded.values())
    assert right["contamination"] >= 0.75 * recorded["contamination"]

    # A machine's own labels have no part in its predictions.
    machine = next(row.machine_id for row in found if row.failure_mode == "contamination")
    mode = F.when(F.col("machine_id") == machine, "pump_wear").otherwise(F.col("failure_mode"))
    again = failure_signature_model(tables.telemetry, tables.failures.withColumn("failure_mode", mode)).collect()
    own = [{r.failure_event_id: r.predicted_mode for r in rows if r.machine_id == machine} for rows in (found, again)]
    assert own[0] == own[1] and own[0]


def test_small_and_odd_fleets(spark):
    """Made-up machines that are steady for ten days; then pressure falls or vibration rises."""
    rows, events = [], []
    for name, channel in (("A", "pressure_bar"), ("B", "pressure_bar"), ("C", "vibration_x_g"), ("D", "vibration_x_g")):
        for day in range(14):
            reading = {"pressure_bar": 100, "vibration_x_g": 1, "temp_celsius": 0}
            reading[channel] *= 1 if day < 10 else {"pressure_bar": 0.5, "vibration_x_g": 3}[channel]
            rows.append({"machine_id": name, "timestamp": datetime(2024, 1, 1) + timedelta(days=day), **reading})
        events.append((f"F{name}", name, date(2024, 1, 15), channel, date(2024, 1, 11), 1, 1))
    tel = telemetry(spark, rows)
    odd = [
        events[0],
        ("no mode", "A", date(2024, 1, 15), None, date(2024, 1, 11), 1, 1),
        ("no readings", "A", date(2025, 1, 15), "leak", date(2025, 1, 11), 1, 1),
        ("no machine", None, date(2024, 1, 15), "leak", date(2024, 1, 11), 1, 1),
    ]
    found = failure_signature_model(tel, failures(spark, events + odd)).collect()
    assert sorted((r.failure_event_id, r.predicted_mode) for r in found) == [(e[0], e[3]) for e in events]
    alone = failure_signature_model(tel, failures(spark, events[:1])).collect()
    assert [tuple(row) for row in alone] == [("FA", "A", "pressure_bar", None)]
    assert failure_signature_model(tel, failures(spark, [])).count() == 0
