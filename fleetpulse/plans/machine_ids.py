"""Match misspelled machine ids to the register and correct them in the other tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import TELEMETRY
from ..sources.snapshots import TableSet, new_version, output_root
from ..sources.tables import FleetTables


def plain_id(machine_id: str) -> Column:
    """The id without outer white space and letter case."""
    return F.lower(F.trim(F.col(machine_id), F.lit(" \t\r\n")))


def reconcile_machine_ids(tables: dict[str, DataFrame], equip: DataFrame) -> DataFrame:
    """Ids in ``tables`` that the register lacks, with the registered id each one means.

    One row per table and spelling: its rows, the number of registered ids that it
    matches and, if that is one, the id.
    """
    registered = equip.where("machine_id is not null").select("machine_id").distinct()
    used = reduce(
        DataFrame.unionByName,
        [
            rows.where("machine_id is not null")
            .groupBy(F.lit(name).alias("table_name"), "machine_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            for name, rows in tables.items()
        ],
    )
    matches = registered.groupBy(plain_id("machine_id").alias("plain")).agg(
        F.count(F.lit(1)).alias("found"), F.min("machine_id").alias("match")
    )
    unknown = used.join(registered, "machine_id", "left_anti").withColumn("plain", plain_id("machine_id"))
    return unknown.join(matches, "plain", "left").select(
        "table_name",
        "machine_id",
        "row_count",
        F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("found") == 1, F.col("match")).alias("registered_id"),
    )


def corrected(rows: DataFrame, name: str, matches: DataFrame) -> DataFrame:
    """The table with registered ids in place of those that ``matches`` resolves."""
    known = matches.where((F.col("table_name") == name) & F.col("registered_id").isNotNull())
    joined = rows.join(known.select("machine_id", "registered_id"), "machine_id", "left")
    return joined.withColumn("machine_id", F.coalesce("registered_id", "machine_id")).select(*rows.columns)


def run_reconcile_machine_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three tables with corrected ids and return what was matched."""
    fleet = FleetTables.read(spark, source_dir)
    tables = {TELEMETRY: fleet.telemetry, "failure_labels": fleet.failures, "maintenance_log": fleet.maintenance}
    store, run = TableSet(spark, f"{output_root(spark)}/machine-ids"), new_version()
    found = reconcile_machine_ids(tables, fleet.equipment)
    matches = spark.read.schema(found.schema).parquet(store.write(run, "matches", found))
    store.write_all(run, {name: corrected(rows, name, matches) for name, rows in tables.items()})
    store.commit(run)
    return matches


RECONCILE_MACHINE_IDS_SQL = r"""
WITH used AS (
  SELECT 'sensor_telemetry' AS table_name, machine_id FROM sensor_telemetry
  UNION ALL SELECT 'failure_labels', machine_id FROM failure_labels
  UNION ALL SELECT 'maintenance_log', machine_id FROM maintenance_log
), registered AS (SELECT DISTINCT machine_id AS id FROM equipment_master WHERE machine_id IS NOT NULL),
counts AS (SELECT table_name, machine_id, count(*) AS row_count FROM used
           WHERE machine_id NOT IN (SELECT id FROM registered) GROUP BY ALL)
SELECT table_name, machine_id, row_count, count(id) AS candidates,
       CASE WHEN count(id) = 1 THEN min(id) END AS registered_id
FROM counts LEFT JOIN registered
  ON lower(trim(id, E' \t\r\n')) = lower(trim(machine_id, E' \t\r\n'))
GROUP BY table_name, machine_id, row_count
"""
