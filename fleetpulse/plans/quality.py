"""Data-quality audits of the raw tables: nulls, orphans, duplicates and declared constraints.

The strict import of the source system rejects a load that breaks a primary
key, a machine reference, a NOT NULL column or a string length. These jobs
count each kind of violation so that a load can be judged without reading
result grids by hand; ``assert_no_violations`` and ``assert_checks_pass``
turn the counts into a failing run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import duplicate_keys, null_profile, orphan_keys, registered_machines
from ..sources.schemas import (
    EQUIPMENT,
    FAILURES,
    MACHINE_CHILDREN,
    MAINTENANCE,
    NOT_NULL,
    PRIMARY_KEYS,
    TABLES,
    TELEMETRY,
    string_limits,
)
from ..sources.tables import FleetTables, read_table
from . import profiling, telemetry

MISSING_TELEMETRY = {
    "missing_pressure": "pressure_bar",
    "missing_temp": "temp_celsius",
    "missing_flow": "flow_lpm",
    "missing_vibration_x": "vibration_x_g",
    "missing_vibration_y": "vibration_y_g",
    "missing_rpm": "pump_rpm",
}
MISSING_FAILURES = {
    "missing_machine_id": "machine_id",
    "missing_timestamp": "failure_timestamp",
    "missing_failure_mode": "failure_mode",
    "missing_cost": "repair_cost_usd",
    "missing_downtime": "downtime_hours",
}
MISSING_MAINTENANCE = {
    "missing_machine_id": "machine_id",
    "missing_timestamp": "action_timestamp",
    "missing_action_type": "action_type",
    "missing_component": "component_replaced",
    "missing_cost": "cost_usd",
}
MISSING_EQUIPMENT = {
    "missing_install_date": "installation_date",
    "missing_hours": "total_operating_hours",
    "missing_fluid": "fluid_type",
    "missing_filter_date": "last_filter_change_date",
    "missing_priority": "maintenance_priority",
}


def missing_telemetry(tel: DataFrame) -> DataFrame:
    """Null readings per sensor channel, whatever the dropout flag says."""
    return null_profile(tel, MISSING_TELEMETRY)


def missing_failures(fail: DataFrame) -> DataFrame:
    """Nulls in the key fields of the failure records."""
    return null_profile(fail, MISSING_FAILURES)


def missing_maintenance(maint: DataFrame) -> DataFrame:
    """Nulls in the key fields of the maintenance log; the text 'None' is a value."""
    return null_profile(maint, MISSING_MAINTENANCE)


def missing_equipment(equip: DataFrame) -> DataFrame:
    """Nulls in every non-key column of the equipment register."""
    return null_profile(equip, MISSING_EQUIPMENT)


def orphan_machines(tel: DataFrame, equip: DataFrame) -> DataFrame:
    """Telemetry machine ids with no register row, compared exactly; null reported once."""
    return orphan_keys(tel, equip, "machine_id")


def duplicate_failures(fail: DataFrame) -> DataFrame:
    """Machine and date pairs recorded as failures more than once."""
    return duplicate_keys(fail, ["machine_id", "failure_timestamp"])


def duplicate_maintenance(maint: DataFrame) -> DataFrame:
    """Maintenance ids on more than one row."""
    return duplicate_keys(maint, ["maintenance_id"])


def duplicate_equipment(equip: DataFrame) -> DataFrame:
    """Machine ids registered on more than one row."""
    return duplicate_keys(equip, ["machine_id"])


def duplicate_telemetry_ids(tel: DataFrame) -> DataFrame:
    """Telemetry sequence numbers on more than one row, such as re-sent readings."""
    return duplicate_keys(tel, ["telemetry_id"])


def duplicate_readings(tel: DataFrame) -> DataFrame:
    """Machine and time pairs with more than one reading.

    ``distinct_ids`` tells re-sent copies (one id) from distinct readings at
    the same time; ``distinct_rows`` counts rows that differ in any column.
    The repeated pairs are found first with a two-column count, which is all
    the full shuffle carries; only the rows of those pairs are then examined.
    """
    pair = ["machine_id", "timestamp"]
    repeated = (
        tel.groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("readings"))
        .where(F.col("readings") > 1)
    )
    cond = (tel["machine_id"].eqNullSafe(repeated["machine_id"])) & (
        tel["timestamp"].eqNullSafe(repeated["timestamp"])
    )
    rows = tel.join(repeated, cond, "left_semi")
    whole_row = F.struct(*[F.col(c) for c in tel.columns])
    return rows.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("telemetry_id").alias("distinct_ids"),
        F.count_distinct(whole_row).alias("distinct_rows"),
    )


# ---------------------------------------------------------------- constraint audit


def _long(table: str, wide: DataFrame, entries: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row aggregate with one column per (rule, column) into long rows."""
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(rule).alias("rule"),
                        F.lit(column).alias("column_name"),
                        F.coalesce(F.col(f"{rule}:{column}"), F.lit(0)).cast("bigint").alias("violations"),
                    )
                    for rule, column in entries
                ]
            )
        )
    )


def _primary_key_violations(table: str, df: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[table]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))
    wide = per_key.agg(F.sum(bad).alias(f"primary_key:{key}"))
    return _long(table, wide, [("primary_key", key)])


def _foreign_key_violations(table: str, df: DataFrame, machines: DataFrame) -> DataFrame:
    # Counted per machine id first, so the anti join sees one row per id.
    per_id = df.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    wide = per_id.join(machines, "machine_id", "left_anti").agg(
        F.sum("n").alias("foreign_key:machine_id")
    )
    return _long(table, wide, [("foreign_key", "machine_id")])


def _column_violations(table: str, df: DataFrame) -> DataFrame:
    """NOT NULL and length rules of one table, counted in a single scan."""
    entries: list[tuple[str, str]] = []
    aggs = []
    for column in NOT_NULL.get(table, ()):
        entries.append(("not_null", column))
        aggs.append(F.count_if(F.col(column).isNull()).alias(f"not_null:{column}"))
    for column, limit in string_limits(table).items():
        entries.append(("max_length", column))
        aggs.append(F.count_if(F.char_length(column) > limit).alias(f"max_length:{column}"))
    return _long(table, df.agg(*aggs), entries)


def quality_audit(tables: FleetTables) -> DataFrame:
    """Violations of every declared key, reference, NOT NULL and length rule; zero counts included."""
    frames = tables.by_name()
    machines = registered_machines(tables.equipment)
    parts = [_primary_key_violations(t, frames[t]) for t in TABLES]
    parts += [_foreign_key_violations(t, frames[t], machines) for t in MACHINE_CHILDREN]
    parts += [_column_violations(t, frames[t]) for t in TABLES]
    return reduce(DataFrame.unionByName, parts)


def assert_no_violations(audit: DataFrame) -> None:
    """Fail a strict load: raise if any audited rule has a violation."""
    broken = audit.where(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in broken)
        raise ValueError(f"constraint violations: {detail}")


# ---------------------------------------------------------------- post-load checks


def _check(name: str, observed: DataFrame, expected: DataFrame | int) -> DataFrame:
    exp = F.lit(expected).cast("bigint") if isinstance(expected, int) else expected.scalar()
    return observed.select(
        F.lit(name).alias("check_name"),
        F.col("observed").cast("bigint").alias("observed"),
        exp.alias("expected"),
    )


def post_load_checks(tables: FleetTables) -> DataFrame:
    """Each validation result beside the value the source expects, with pass or fail."""
    tel = tables.telemetry
    clean = telemetry.telemetry_cleaned(tel)
    missing = telemetry.cleaned_missing_check(clean)
    hourly = telemetry.hourly_coverage(telemetry.telemetry_hourly(tel))
    overview = profiling.telemetry_overview(tel)

    def count_of(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("observed"))

    checks = [
        _check("orphan_machines", count_of(orphan_machines(tel, tables.equipment)), 0),
        _check("duplicate_failures", count_of(duplicate_failures(tables.failures)), 0),
        _check("duplicate_maintenance", count_of(duplicate_maintenance(tables.maintenance)), 0),
        _check("duplicate_equipment", count_of(duplicate_equipment(tables.equipment)), 0),
        _check(
            "cleaned_missing_values",
            missing.select(sum(F.col(c) for c in MISSING_TELEMETRY).alias("observed")),
            0,
        ),
        _check(
            "hourly_machines",
            hourly.select(F.col("machines").alias("observed")),
            overview.select("total_machines"),
        ),
    ]
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", F.col("observed") == F.col("expected")
    )


def assert_checks_pass(checks: DataFrame) -> None:
    """Fail a strict run: raise if any post-load check failed."""
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.check_name}: {r.observed} != {r.expected}" for r in failed)
        raise ValueError(f"post-load checks failed: {detail}")


# ---------------------------------------------------------------- jobs


def run_missing_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_telemetry(read_table(spark, source_dir, TELEMETRY))


def run_missing_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_failures(read_table(spark, source_dir, FAILURES))


def run_missing_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_maintenance(read_table(spark, source_dir, MAINTENANCE))


def run_missing_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_equipment(read_table(spark, source_dir, EQUIPMENT))


def run_orphan_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_machines(
        read_table(spark, source_dir, TELEMETRY), read_table(spark, source_dir, EQUIPMENT)
    )


def run_duplicate_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_failures(read_table(spark, source_dir, FAILURES))


def run_duplicate_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_maintenance(read_table(spark, source_dir, MAINTENANCE))


def run_duplicate_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_equipment(read_table(spark, source_dir, EQUIPMENT))


def run_duplicate_telemetry_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_telemetry_ids(read_table(spark, source_dir, TELEMETRY))


def run_duplicate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_readings(read_table(spark, source_dir, TELEMETRY))


def run_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_audit(FleetTables.read(spark, source_dir))


def run_post_load_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return post_load_checks(FleetTables.read(spark, source_dir))


# ---------------------------------------------------------------- SQL restatements


def _null_sql(table: str, columns: dict[str, str]) -> str:
    cols = ", ".join(
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {out}" for out, c in columns.items()
    )
    return f"SELECT CAST(count(*) AS BIGINT) AS total_rows, {cols} FROM {table}"


MISSING_TELEMETRY_SQL = _null_sql("sensor_telemetry", MISSING_TELEMETRY)
MISSING_FAILURES_SQL = _null_sql("failure_labels", MISSING_FAILURES)
MISSING_MAINTENANCE_SQL = _null_sql("maintenance_log", MISSING_MAINTENANCE)
MISSING_EQUIPMENT_SQL = _null_sql("equipment_master", MISSING_EQUIPMENT)

ORPHAN_MACHINES_SQL = """
SELECT DISTINCT t.machine_id FROM sensor_telemetry t
WHERE NOT EXISTS (SELECT 1 FROM equipment_master e WHERE e.machine_id = t.machine_id)
"""

DUPLICATE_FAILURES_SQL = """
SELECT machine_id, failure_timestamp, CAST(count(*) AS BIGINT) AS duplicates
FROM failure_labels GROUP BY machine_id, failure_timestamp HAVING count(*) > 1
"""

DUPLICATE_MAINTENANCE_SQL = """
SELECT maintenance_id, CAST(count(*) AS BIGINT) AS duplicates
FROM maintenance_log GROUP BY maintenance_id HAVING count(*) > 1
"""

DUPLICATE_EQUIPMENT_SQL = """
SELECT machine_id, CAST(count(*) AS BIGINT) AS duplicates
FROM equipment_master GROUP BY machine_id HAVING count(*) > 1
"""

DUPLICATE_TELEMETRY_IDS_SQL = """
SELECT telemetry_id, CAST(count(*) AS BIGINT) AS duplicates
FROM sensor_telemetry GROUP BY telemetry_id HAVING count(*) > 1
"""

DUPLICATE_READINGS_SQL = """
SELECT machine_id, timestamp, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT telemetry_id) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_telemetry d
             WHERE d.machine_id IS NOT DISTINCT FROM g.machine_id
               AND d.timestamp IS NOT DISTINCT FROM g.timestamp)) AS BIGINT) AS distinct_rows
FROM sensor_telemetry g GROUP BY machine_id, timestamp HAVING count(*) > 1
"""


def _audit_sql() -> str:
    parts = []
    for t in TABLES:
        k = PRIMARY_KEYS[t]
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{k}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {k} IS NULL OR {k} IN "
            f"(SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS violations FROM {t}"
        )
    for t in MACHINE_CHILDREN:
        parts.append(
            f"SELECT '{t}', 'foreign_key', 'machine_id', CAST(count(*) AS BIGINT) FROM {t} c "
            f"WHERE c.machine_id IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM equipment_master e WHERE e.machine_id = c.machine_id)"
        )
    for t in TABLES:
        for c in NOT_NULL.get(t, ()):
            parts.append(
                f"SELECT '{t}', 'not_null', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {t}"
            )
        for c, limit in string_limits(t).items():
            parts.append(
                f"SELECT '{t}', 'max_length', '{c}', "
                f"CAST(count(*) FILTER (WHERE length({c}) > {limit}) AS BIGINT) FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


QUALITY_AUDIT_SQL = _audit_sql()

POST_LOAD_CHECKS_SQL = f"""
WITH checks AS (
  SELECT 'orphan_machines' AS check_name, (SELECT count(*) FROM ({ORPHAN_MACHINES_SQL})) AS observed, 0 AS expected
  UNION ALL SELECT 'duplicate_failures', (SELECT count(*) FROM ({DUPLICATE_FAILURES_SQL})), 0
  UNION ALL SELECT 'duplicate_maintenance', (SELECT count(*) FROM ({DUPLICATE_MAINTENANCE_SQL})), 0
  UNION ALL SELECT 'duplicate_equipment', (SELECT count(*) FROM ({DUPLICATE_EQUIPMENT_SQL})), 0
  UNION ALL SELECT 'cleaned_missing_values',
    (SELECT missing_pressure + missing_temp + missing_flow + missing_vibration_x
            + missing_vibration_y + missing_rpm FROM ({telemetry.CLEANED_MISSING_SQL})), 0
  UNION ALL SELECT 'hourly_machines',
    (SELECT count(DISTINCT machine_id) FROM sensor_telemetry WHERE timestamp IS NOT NULL),
    (SELECT count(DISTINCT machine_id) FROM sensor_telemetry)
)
SELECT check_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       observed = expected AS passed
FROM checks
"""
