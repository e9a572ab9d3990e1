"""Publish the fleet tables as a star schema: the register in the middle, its keys unique,
and every other row related to a registered machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.schemas import EQUIPMENT, FAILURES, MAINTENANCE, TELEMETRY
from ..sources.snapshots import TableSet, output_root
from ..sources.tables import FleetTables
from .ingest import REJECT_RULE, ingest_store, ingest_tables, load_run_name, loaded_tables
from .machine_ids import corrected, reconcile_machine_ids

#: Columns that name one row of each published table.
KEYS = {
    EQUIPMENT: ["machine_id"],
    TELEMETRY: ["telemetry_id"],
    FAILURES: ["machine_id", "failure_timestamp"],
    MAINTENANCE: ["maintenance_id"],
}
SET_ASIDE = "_set_aside"


def related_rows(table: str, rows: DataFrame, machines: DataFrame) -> DataFrame:
    """The rows with the rule that keeps each from being published, if any.

    ``orphan``: the machine is not registered. ``duplicate``: another row has the same key;
    the first in the order of all columns is published. Rows that lack a machine or a part
    of their key stay.
    """
    keys, columns = KEYS[table], rows.columns
    if table != EQUIPMENT:
        known = machines.select(F.col("machine_id").alias("registered_id")).distinct()
        rows = rows.join(known, F.col("machine_id") == F.col("registered_id"), "left")
        orphan = F.col("machine_id").isNotNull() & F.col("registered_id").isNull()
    else:
        orphan = F.lit(False)
    unkeyed = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in keys])
    # Rows that no key holds together are spread by their hash.
    spread = F.when(unkeyed | orphan, F.xxhash64(*columns))
    flagged = rows.select(*columns, orphan.alias("orphan"), unkeyed.alias("unkeyed"), spread.alias("spread"))
    place = F.row_number().over(Window.partitionBy(*keys, "orphan", "spread").orderBy(*columns))
    rule = F.when(F.col("orphan"), "orphan").when(~F.col("unkeyed") & (place > 1), "duplicate")
    return flagged.select(*columns, rule.alias(REJECT_RULE))


def star_schema_load(tables: FleetTables, store: TableSet, run: str) -> DataFrame:
    """Publish the loaded tables with corrected machine ids, without orphans and duplicates.

    Those are set aside in tables of their own, each with the rule it broke. Returns the
    rows loaded, orphaned, duplicated and published per table.
    """
    spark, frames = tables.equipment.sparkSession, tables.by_name()
    found = reconcile_machine_ids({name: rows for name, rows in frames.items() if name != EQUIPMENT}, tables.equipment)
    matches = spark.read.schema(found.schema).parquet(store.write(run, "machine_id_matches", found))
    judged = {
        name: related_rows(name, rows if name == EQUIPMENT else corrected(rows, name, matches), tables.equipment)
        for name, rows in frames.items()
    }
    sorted_out = store.write_all(run, {f"{name}_judged": rows for name, rows in judged.items()})
    reports, outputs = [], {}
    for name, rows in judged.items():
        read = spark.read.schema(rows.schema).parquet(sorted_out[f"{name}_judged"])
        outputs[name] = read.where(F.col(REJECT_RULE).isNull()).drop(REJECT_RULE)
        outputs[name + SET_ASIDE] = read.where(F.col(REJECT_RULE).isNotNull())
        reports.append(read.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col(REJECT_RULE) == "orphan").alias("rows_orphaned"),
            F.count_if(F.col(REJECT_RULE) == "duplicate").alias("rows_duplicated"),
            F.count_if(F.col(REJECT_RULE).isNull()).alias("rows_published"),
        ))
    store.write_all(run, outputs)
    store.commit(run)
    return reduce(DataFrame.unionByName, reports)


def star_schema_store(spark: SparkSession) -> TableSet:
    return TableSet(spark, f"{output_root(spark)}/star-schema")


def run_star_schema_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables of ``source_dir`` and publish them as a star schema."""
    store, loads = star_schema_store(spark), ingest_store(spark)
    run = store.open_run(f"{load_run_name(spark, source_dir)}s")
    ingest_tables(FleetTables.read(spark, source_dir), loads, run)
    return star_schema_load(loaded_tables(spark, loads, run), store, run)
