"""Key-level building blocks: null profiles, orphans, duplicates, per-machine joins.

Child tables (telemetry, failures, maintenance) are always aggregated to one
row per key *before* they meet another table, so a join never multiplies
rows (a machine with two failures and three actions counts each once) and
the shuffle carries per-key partial aggregates instead of raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: ``total_rows`` and, per output name, the null count of its column, in one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(out) for out, c in columns.items()],
    )


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct child keys with no equal parent key; a null child key is reported once.

    Keys compare exactly. The child is reduced to its distinct keys on the
    map side before the anti join, so the join moves one row per key.
    """
    return child.select(key).distinct().join(parent.select(key).distinct(), key, "left_anti")


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "duplicates") -> DataFrame:
    """Key values (nulls grouped as in SQL) carried by more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def registered_machines(equipment: DataFrame) -> DataFrame:
    """Distinct machine ids of the equipment register."""
    return equipment.select("machine_id").distinct()


def attach(
    machines: DataFrame, per_machine: DataFrame, zero_fill: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left-join per-machine aggregates to the registered machines.

    Child keys match exactly; orphan and null keys never match and drop out.
    ``zero_fill`` names columns that default to a value (0 for counts and
    sums) when a machine has no child rows; the rest stay null.
    """
    joined = machines.join(per_machine, "machine_id", "left")
    for name, default in (zero_fill or {}).items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), default))
    return joined


def greatest_per_machine(equipment: DataFrame, column: str) -> DataFrame:
    """A register attribute resolved to one value per machine: its greatest non-null value."""
    return equipment.groupBy("machine_id").agg(F.max(column).alias(column))


#: Rows that one task groups at once.
TASK_ROWS = 500_000


def spread_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in one partition.

    The number of partitions grows with the rows, so that the memory of a task that
    groups or sorts them does not. Small tables are left to adaptive execution.
    """
    if rows <= TASK_ROWS:
        return df.repartition(*keys)
    tasks = max(ceil(rows / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)
