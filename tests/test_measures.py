from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import equipment, failures, maintenance, telemetry
from fleetpulse.operators.keys import orphan_keys
from fleetpulse.operators.ordering import sequence_numbers
from fleetpulse.plans import findings, health, maintenance as maint_plan, quality, reliability
from fleetpulse.sources.tables import FleetTables


def _equip(spark, ids):
    return equipment(spark, [(m, None, None, "mineral_oil", None, "High") for m in ids])


def test_none_text_is_a_value_not_a_missing_component(spark):
    log = maintenance(
        spark,
        [
            ("M1", "A", datetime(2024, 1, 1), "Preventive", "None", "T1", 10),
            ("M2", "A", datetime(2024, 1, 2), "Reactive", "Seal", "T1", 20),
            ("M3", "A", datetime(2024, 1, 3), "Reactive", None, "T1", 30),
        ],
    )
    assert quality.missing_maintenance(log).first().missing_component == 1
    parts = {r.component_replaced: r.replacements for r in maint_plan.component_replacement_frequency(log).collect()}
    assert parts == {"Seal": 1}


def test_orphans_compare_exactly_and_report_null_once(spark):
    child = spark.createDataFrame([("A",), ("Z",), ("Z",), (None,), ("a",)], "machine_id string")
    parent = spark.createDataFrame([("A",)], "machine_id string")
    assert {r.machine_id for r in orphan_keys(child, parent, "machine_id").collect()} == {None, "Z", "a"}
    assert orphan_keys(child, parent, "machine_id").count() == 3


def test_failures_count_once_however_many_actions(spark):
    eq = _equip(spark, ["A", "B"])
    fail = failures(
        spark,
        [
            ("F1", "A", date(2024, 1, 5), "pump_wear", None, 100, 5),
            ("F2", "A", date(2024, 1, 9), "pump_wear", None, 200, 7),
        ],
    )
    log = maintenance(
        spark,
        [(f"M{i}", "A", datetime(2024, 1, i), "Preventive", "Seal", "T", 1) for i in range(1, 4)],
    )
    impact = {r.machine_id: r for r in maint_plan.maintenance_impact_on_downtime(log, fail, eq).collect()}
    assert impact["A"].downtime_hours == Decimal("12.00") and impact["A"].preventive_actions == 3
    assert impact["B"].downtime_hours == Decimal("0.00") and impact["B"].reactive_actions == 0
    costs = {r.machine_id: r.repair_cost for r in reliability.repair_cost_per_machine(fail, eq).collect()}
    assert costs == {"A": Decimal("300.00"), "B": Decimal("0.00")}


def test_empty_tables_give_zero_counts_and_null_means(spark):
    fail = failures(spark, [])
    log = maintenance(spark, [])
    kpis = reliability.failure_kpis(fail).first()
    assert (kpis.failure_events, kpis.total_repair_cost, kpis.total_downtime_hours) == (0, Decimal("0.00"), Decimal("0.00"))
    assert kpis.avg_cost_per_failure is None
    card = maint_plan.target_scorecard(fail, log).first()
    assert card.unplanned_failure_baseline == 0 and card.total_actions == 0
    assert card.reactive_ratio is None and card.avg_downtime_hours is None and card.reactive_gap is None
    assert card.proactive_target == Decimal("0.8000")


def test_running_cost_ends_at_the_total(spark, sf01):
    t = FleetTables.read(spark, sf01)
    running = reliability.cumulative_repair_cost(t.failures).orderBy(F.col("failure_date").desc()).first()
    total = t.failures.where(F.col("failure_timestamp").isNotNull()).agg(F.sum("repair_cost_usd")).first()[0]
    assert running.cumulative_repair_cost == total


def test_machine_totals_add_up_to_fleet_totals(spark, sf01):
    t = FleetTables.read(spark, sf01)
    per_machine = reliability.downtime_per_machine(t.failures, t.equipment).agg(F.sum("downtime_hours")).first()[0]
    registered = t.equipment.select("machine_id").distinct()
    direct = t.failures.join(registered, "machine_id").agg(F.sum("downtime_hours")).first()[0]
    assert per_machine == direct


def test_most_anomalous_machine_breaks_ties_by_id(spark):
    rows = []
    for m, flags in {"B": [1, 0], "A": [1, 0], "C": [0, 0], None: [1, 1]}.items():
        for i, f in enumerate(flags):
            rows.append({"timestamp": f"2024-01-01 00:0{i}:00", "machine_id": m, "is_anomaly": f})
    kpis = health.sensor_health_kpis(telemetry(spark, rows)).first()
    assert kpis.highest_anomaly_machine == "A"
    assert kpis.avg_anomaly_rate == Decimal("0.5000")


def test_risk_rank_is_gap_free_and_ordered(spark, sf01):
    t = FleetTables.read(spark, sf01)
    ranked = findings.machine_risk_profile(t.telemetry, t.failures, t.maintenance, t.equipment).orderBy("risk_rank").collect()
    assert [r.risk_rank for r in ranked] == list(range(1, len(ranked) + 1))
    rates = [r.anomaly_rate for r in ranked if r.anomaly_rate is not None]
    assert rates == sorted(rates, reverse=True)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_sequence_numbers_match_a_sort(spark, partitions):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 503).alias("k"), F.col("id"))
    numbered = sequence_numbers(df, [F.col("k"), F.col("id")], "n", partitions)
    got = [(r.k, r.id) for r in numbered.orderBy("n").collect()]
    assert got == sorted((r.k, r.id) for r in df.collect())
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 501))


def test_strict_audit_raises_on_violations(spark, sf01):
    audit = quality.quality_audit(FleetTables.read(spark, sf01))
    assert audit.count() == 22
    with pytest.raises(ValueError):
        quality.assert_no_violations(audit)


def test_quartiles_are_data_values_within_the_rank_error(spark, sf01):
    from fleetpulse.plans.health import rul_distribution_quantiles

    tel = FleetTables.read(spark, sf01).telemetry
    got = {r.machine_id: r for r in rul_distribution_quantiles(tel).collect()}
    rows = (
        tel.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & F.col("rul_hours").isNotNull())
        .select("machine_id", "rul_hours")
        .collect()
    )
    values: dict[str, list] = {}
    for r in rows:
        values.setdefault(r.machine_id, []).append(r.rul_hours)
    assert set(got) == set(values)
    for machine, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[machine]
        assert row.readings == n
        quartiles = [row.rul_p25, row.rul_p50, row.rul_p75]
        assert quartiles == sorted(quartiles)
        for q, v in zip((0.25, 0.5, 0.75), quartiles):
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            closest = min(max(q * n, first), last)
            assert abs(closest - q * n) <= 0.01 * n + 1


def test_preview_shows_a_few_rows_of_every_table(spark, sf01):
    import json

    from fleetpulse.plans.profiling import table_preview

    rows = table_preview(FleetTables.read(spark, sf01)).collect()
    per_table: dict[str, int] = {}
    for r in rows:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + 1
        assert isinstance(json.loads(r.row_json), dict)
    assert set(per_table) == {"equipment_master", "sensor_telemetry", "failure_labels", "maintenance_log"}
    assert all(1 <= n <= 5 for n in per_table.values())


def test_trends_by_hour_add_up_to_trends_by_day(spark, sf01):
    t = FleetTables.read(spark, sf01)
    timed = t.telemetry.where(F.col("timestamp").isNotNull())
    hourly = health.anomaly_rate_trend(timed, "hour")
    daily = health.anomaly_rate_trend(timed, "day")
    assert hourly.count() >= daily.count()
    assert hourly.where(F.minute("period_start") != 0).count() == 0
    with pytest.raises(ValueError):
        health.pressure_temperature_trend(timed, "week")


def test_warning_lead_uses_the_degradation_window(spark):
    tel = telemetry(
        spark,
        [
            {"timestamp": "2024-01-01 06:00:00", "machine_id": "A", "is_anomaly": 1},  # before the window
            {"timestamp": "2024-01-05 12:00:00", "machine_id": "A", "is_anomaly": 1},
            {"timestamp": "2024-01-06 00:00:00", "machine_id": "A", "is_anomaly": 0},
            {"timestamp": "2024-01-10 23:00:00", "machine_id": "A", "is_anomaly": 1},
            {"timestamp": "2024-01-09 00:00:00", "machine_id": "B", "is_anomaly": 1},
        ],
    )
    fail = failures(
        spark,
        [
            ("F1", "A", date(2024, 1, 10), "pump_wear", date(2024, 1, 5), 100, 5),
            ("F1", "A", date(2024, 1, 10), "pump_wear", date(2024, 1, 5), 100, 5),
            ("F2", "B", date(2024, 1, 10), "valve_leakage", None, 100, 5),
            ("F3", "C", date(2024, 1, 10), "valve_leakage", None, 100, 5),
        ],
    )
    got = {r.failure_event_id: r for r in findings.failure_warning_lead(tel, fail).collect()}
    assert set(got) == {"F1", "F2", "F3"}
    assert got["F1"].first_anomaly == datetime(2024, 1, 5, 12) and got["F1"].anomalous_readings == 2
    assert got["F1"].lead_hours == Decimal("108.00")
    assert got["F2"].lead_hours == Decimal("24.00")
    assert got["F3"].first_anomaly is None and got["F3"].anomalous_readings == 0 and got["F3"].lead_hours is None


def test_maintenance_before_failure_counts_the_lookback_days_only(spark):
    log = maintenance(
        spark,
        [
            ("M1", "A", datetime(2023, 12, 10, 9), "Preventive", "Seal", "T", 10),  # 31 days before: outside
            ("M2", "A", datetime(2023, 12, 11, 9), "Preventive", "Seal", "T", 20),
            ("M3", "A", datetime(2024, 1, 5, 9), "Reactive", "Valve", "T", None),
            ("M3", "A", datetime(2024, 1, 5, 9), "Reactive", "Valve", "T", None),
            ("M4", "A", datetime(2024, 1, 10, 9), "Preventive", "Oil", "T", 40),  # the failure day: outside
            ("M5", "a", datetime(2024, 1, 5, 9), "Preventive", "Oil", "T", 40),
        ],
    )
    fail = failures(
        spark,
        [
            ("F1", "A", date(2024, 1, 10), "pump_wear", None, 100, 5),
            ("F2", "B", date(2024, 1, 10), "pump_wear", None, 100, 5),
        ],
    )
    got = {r.failure_event_id: r for r in maint_plan.maintenance_before_failure(log, fail).collect()}
    a = got["F1"]
    assert (a.actions, a.preventive_actions, a.reactive_actions) == (3, 1, 2)
    assert a.maintenance_cost == Decimal("20.00") and a.days_since_preventive == 30
    b = got["F2"]
    assert (b.actions, b.maintenance_cost, b.days_since_preventive) == (0, Decimal("0.00"), None)
