"""Nightly rebuild of everything the maintenance dashboard reads.

The refresh loads the raw tables (quarantining rejected rows), fills the
telemetry once and publishes it partitioned by reading date, and derives the
hourly table and every dashboard measure from the published filled table,
so the expensive fill runs once per night. The filled table is read three times:
for the hourly table, for the drift by remaining life, and for one summary per
machine, day, shift and failure mode that all other measures share. All tables of a night are
committed as one set: the reporting tool sees yesterday's set or tonight's,
never a mix. A refresh restarted after a stop reopens the same run (named
after its input files), keeps every table it had finished and writes the
rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import SUMMARIES, summarised
from ..functions.timebuckets import day_start, reading_date
from ..sources.snapshots import TableSet, output_root, written_once
from ..sources.tables import FleetTables
from . import findings, health, maintenance, reliability, telemetry
from .ingest import ingest_store, ingest_tables, load_run_name, loaded_tables

# Each dashboard measure computed from (summaries of the filled telemetry, loaded tables).
Measure = Callable[[DataFrame, FleetTables], DataFrame]

MEASURES: dict[str, Measure] = {
    "failure_kpis": lambda s, t: reliability.failure_kpis(t.failures),
    "failure_mode_frequency": lambda s, t: reliability.failure_mode_frequency(t.failures),
    "downtime_per_machine": lambda s, t: reliability.downtime_per_machine(t.failures, t.equipment),
    "maintenance_count_per_machine": lambda s, t: maintenance.maintenance_count_per_machine(
        t.maintenance, t.equipment
    ),
    "component_replacement_frequency": lambda s, t: maintenance.component_replacement_frequency(
        t.maintenance
    ),
    "repair_cost_by_failure_mode": lambda s, t: reliability.repair_cost_by_failure_mode(t.failures),
    "maintenance_cost_by_action_type": lambda s, t: maintenance.maintenance_cost_by_action_type(
        t.maintenance
    ),
    "repair_cost_vs_downtime": lambda s, t: reliability.repair_cost_vs_downtime(t.failures),
    "sensor_health_kpis": lambda s, t: health.sensor_health_kpis(s, of=SUMMARIES),
    "anomaly_rate_per_machine": lambda s, t: health.anomaly_rate_per_machine(s, t.equipment, SUMMARIES),
    "vibration_per_machine": lambda s, t: health.vibration_per_machine(s, t.equipment, SUMMARIES),
    "vibration_by_failure_mode": lambda s, t: health.vibration_by_failure_mode(s, of=SUMMARIES),
    "anomalies_by_shift": lambda s, t: health.anomalies_by_shift(s, of=SUMMARIES),
    "pressure_temperature_trend": lambda s, t: health.pressure_temperature_trend(s, of=SUMMARIES),
    "rul_per_machine": lambda s, t: health.rul_per_machine(s, t.equipment, SUMMARIES),
    "anomaly_rate_trend": lambda s, t: health.anomaly_rate_trend(s, of=SUMMARIES),
    "maintenance_impact_on_downtime": lambda s, t: maintenance.maintenance_impact_on_downtime(
        t.maintenance, t.failures, t.equipment
    ),
    "cost_avoidance_projection": lambda s, t: reliability.cost_avoidance_projection(t.failures),
    "target_scorecard": lambda s, t: maintenance.target_scorecard(t.failures, t.maintenance),
    "anomaly_rate_by_fluid": lambda s, t: health.anomaly_rate_by_fluid(
        s, t.failures, t.equipment, of=SUMMARIES
    ),
    "repair_cost_per_machine": lambda s, t: reliability.repair_cost_per_machine(t.failures, t.equipment),
    "maintenance_cost_variance": lambda s, t: maintenance.maintenance_cost_variance(
        t.maintenance, t.equipment
    ),
    "maintenance_strategy_split": lambda s, t: maintenance.maintenance_strategy_split(t.maintenance),
    "downtime_by_failure_mode": lambda s, t: reliability.downtime_by_failure_mode(t.failures),
    "priority_alignment": lambda s, t: maintenance.priority_alignment(t.maintenance, t.equipment),
    "cumulative_repair_cost": lambda s, t: reliability.cumulative_repair_cost(t.failures),
    "machine_risk_profile": lambda s, t: findings.machine_risk_profile(
        s, t.failures, t.maintenance, t.equipment, SUMMARIES
    ),
    "failure_mode_criticality": lambda s, t: reliability.failure_mode_criticality(t.failures),
}

PUBLISHED = ("telemetry_cleaned", "telemetry_hourly", "sensor_drift_by_rul", *MEASURES, "earliest_warning_sensor")
SUMMARY_COLUMNS = (
    "pressure_bar", "temp_celsius", "vibration_x_g", "is_anomaly", "is_sensor_dropout", "rul_hours",
)


def derived_tables(clean: DataFrame, tables: FleetTables) -> dict[str, DataFrame]:
    """Every table that follows from the filled telemetry and the loaded tables."""
    keys = ["machine_id", day_start("timestamp").alias("timestamp"), "shift", "failure_mode"]
    summary = written_once(summarised(clean, keys, SUMMARY_COLUMNS))
    derived = {
        "telemetry_hourly": telemetry.hourly_from_cleaned(clean),
        "sensor_drift_by_rul": health.sensor_drift_by_rul(clean),
    }
    return derived | {name: measure(summary, tables) for name, measure in MEASURES.items()}


def dashboard_store(spark: SparkSession) -> TableSet:
    return TableSet(spark, f"{output_root(spark)}/dashboard")


def refresh_run(spark: SparkSession, source_dir: str) -> str:
    """The run that a refresh of ``source_dir`` writes now: a stopped one, else a new one."""
    return dashboard_store(spark).open_run(f"{load_run_name(spark, source_dir)}n")


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish every dashboard table from the raw tables of ``source_dir``.

    Returns one row per published table with its row count.
    """
    store = dashboard_store(spark)
    run = refresh_run(spark, source_dir)
    loads = ingest_store(spark)
    ingest_tables(FleetTables.read(spark, source_dir), loads, run)
    tables = loaded_tables(spark, loads, run)

    dated = telemetry.telemetry_cleaned(tables.telemetry, time_major=True).withColumn(
        "reading_date", reading_date("timestamp")
    )
    clean_path = store.write(run, "telemetry_cleaned", dated, partition_by=["reading_date"])
    clean = spark.read.schema(dated.schema).parquet(clean_path).select(*telemetry.CLEANED_COLUMNS)
    written = store.write_all(run, derived_tables(clean, tables))
    drift = spark.read.parquet(written["sensor_drift_by_rul"])
    store.write(run, "earliest_warning_sensor", health.earliest_warning_sensor(drift))
    store.commit(run)

    written = store.completed(run)
    counts = [
        (clean if name == "telemetry_cleaned" else spark.read.parquet(written[name]))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in PUBLISHED
    ]
    return reduce(DataFrame.unionByName, counts)


def read_dashboard_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the newest published dashboard set."""
    return dashboard_store(spark).read(name)


def run_nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return nightly_refresh(spark, source_dir)
