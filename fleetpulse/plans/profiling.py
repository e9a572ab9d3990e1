"""First look at the raw tables after a load: sizes, samples and label distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean
from ..functions.sqltext import sql_mean
from ..sources.schemas import MAINTENANCE, PRIMARY_KEYS, TABLES, TELEMETRY
from ..sources.tables import FleetTables, read_table


def table_row_counts(tables: FleetTables) -> DataFrame:
    """One labelled row count per raw table, repeats included."""
    frames = tables.by_name()
    counts = [
        frames[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def table_preview(tables: FleetTables, rows_per_table: int = 5) -> DataFrame:
    """A handful of rows of each raw table, rendered as JSON to eyeball formats.

    Rows are the first ones in key order so that the preview is repeatable;
    Spark computes each as a distributed top-k, never a full sort.
    """
    frames = tables.by_name()
    previews = []
    for name in TABLES:
        df = frames[name]
        key = PRIMARY_KEYS[name]
        top = df.orderBy(F.col(key).asc_nulls_last(), *[F.col(c) for c in df.columns]).limit(rows_per_table)
        previews.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("row_key"),
                F.to_json(F.struct(*df.columns)).alias("row_json"),
            )
        )
    return reduce(DataFrame.unionByName, previews)


def telemetry_overview(tel: DataFrame) -> DataFrame:
    """Time span and fleet size of the raw telemetry."""
    return tel.agg(
        F.min("timestamp").alias("earliest_reading"),
        F.max("timestamp").alias("latest_reading"),
        F.count_distinct("machine_id").alias("total_machines"),
    )


def failure_mode_distribution(tel: DataFrame) -> DataFrame:
    """Telemetry readings per labelled failure mode."""
    return (
        tel.where(F.col("failure_mode").isNotNull())
        .groupBy("failure_mode")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def maintenance_by_action_type(maint: DataFrame) -> DataFrame:
    """Actions and their mean cost per action type; null is a type of its own."""
    return maint.groupBy("action_type").agg(
        F.count(F.lit(1)).alias("total_actions"),
        exact_mean("cost_usd", 2, 12).alias("avg_cost"),
    )


def dropout_flag_distribution(tel: DataFrame) -> DataFrame:
    """Rows per value of the dropout flag, null included."""
    return tel.groupBy("is_sensor_dropout").agg(F.count(F.lit(1)).alias("row_count"))


def dropouts_per_machine(tel: DataFrame) -> DataFrame:
    """Flagged dropouts per telemetry machine id, registered or not; null if all flags are null."""
    return tel.groupBy("machine_id").agg(
        F.sum("is_sensor_dropout").cast("bigint").alias("total_dropouts")
    )


# ---------------------------------------------------------------- jobs


def run_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_row_counts(FleetTables.read(spark, source_dir))


def run_table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_preview(FleetTables.read(spark, source_dir))


def run_telemetry_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry_overview(read_table(spark, source_dir, TELEMETRY))


def run_failure_mode_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_mode_distribution(read_table(spark, source_dir, TELEMETRY))


def run_maintenance_by_action_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_by_action_type(read_table(spark, source_dir, MAINTENANCE))


def run_dropout_flag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dropout_flag_distribution(read_table(spark, source_dir, TELEMETRY))


def run_dropouts_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return dropouts_per_machine(read_table(spark, source_dir, TELEMETRY))


# ---------------------------------------------------------------- SQL restatements

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES
)

TELEMETRY_OVERVIEW_SQL = """
SELECT min(timestamp) AS earliest_reading, max(timestamp) AS latest_reading,
       CAST(count(DISTINCT machine_id) AS BIGINT) AS total_machines
FROM sensor_telemetry
"""

FAILURE_MODE_DISTRIBUTION_SQL = """
SELECT failure_mode, CAST(count(*) AS BIGINT) AS occurrences
FROM sensor_telemetry WHERE failure_mode IS NOT NULL GROUP BY failure_mode
"""

MAINTENANCE_BY_ACTION_TYPE_SQL = f"""
SELECT action_type, CAST(count(*) AS BIGINT) AS total_actions,
       {sql_mean("cost_usd", 2, 12, 2)} AS avg_cost
FROM maintenance_log GROUP BY action_type
"""

DROPOUT_FLAG_DISTRIBUTION_SQL = """
SELECT is_sensor_dropout, CAST(count(*) AS BIGINT) AS row_count
FROM sensor_telemetry GROUP BY is_sensor_dropout
"""

DROPOUTS_PER_MACHINE_SQL = """
SELECT machine_id, CAST(sum(is_sensor_dropout) AS BIGINT) AS total_dropouts
FROM sensor_telemetry GROUP BY machine_id
"""
