"""Loading: typed tables with the source's NOT NULL and length rules enforced, and surrogate ids.

``ingest_tables`` reads the four raw tables under their declared schemas,
sets aside (quarantines) rows that break a rule the strict import enforces
row by row, drops exact repeats and writes the loaded tables as one
committed set. Key conflicts, orphan machine ids and other nulls load as
they are; ``quality_audit`` reports them. ``import_csv_exports`` loads the tables
from CSV files instead, every row as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..operators.keys import spread_by
from ..operators.ordering import sequence_numbers
from ..sources.schemas import NOT_NULL, SCHEMAS, TABLES, TELEMETRY, string_limits
from ..sources.snapshots import TableSet, input_fingerprint, output_root
from ..sources.tables import FleetTables, load_csv, read_table, table_path
from .quality import assert_no_violations, quality_audit

REJECT_RULE = "rejected_rule"
QUARANTINE_SUFFIX = "_quarantine"


def rejection_rule(table: str) -> Column:
    """The first row-level rule a row of ``table`` breaks, or null when it loads.

    Rules are ``not_null:<column>`` and ``max_length:<column>``; lengths are
    counted in characters (Unicode code points), white space included.
    """
    checks = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, ())
    ] + [
        F.when(F.char_length(c) > limit, F.lit(f"max_length:{c}"))
        for c, limit in string_limits(table).items()
    ]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def split_rows(table: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with exact repeats dropped, rejected rows with their rule)."""
    flagged = raw.withColumn(REJECT_RULE, rejection_rule(table))
    rejected = flagged.where(F.col(REJECT_RULE).isNotNull())
    valid = flagged.where(F.col(REJECT_RULE).isNull()).drop(REJECT_RULE)
    # dropDuplicates compares every column with nulls equal, as SQL DISTINCT does. Few rows
    # repeat, so the rows are spread first instead of being collected by each reading task.
    loaded = spread_by(valid, valid.columns, raw.count()).dropDuplicates()
    return loaded, rejected


def ingest_tables(tables: FleetTables, store: TableSet, run: str) -> DataFrame:
    """Write the loaded tables and their quarantines for ``run``; return the load report.

    The report has one row per table: rows read, rejected, dropped as exact
    repeats and loaded, with ``rows_read = rows_rejected + rows_repeated +
    rows_loaded``. The counts are taken from the written files, so they
    describe exactly what readers will see.
    """
    spark = tables.equipment.sparkSession
    frames = tables.by_name()
    reports = []
    outputs = {}
    for table in TABLES:
        loaded, rejected = split_rows(table, frames[table])
        outputs[table] = loaded
        outputs[table + QUARANTINE_SUFFIX] = rejected
    paths = store.write_all(run, outputs)
    for table in TABLES:
        raw = frames[table]
        loaded_path, rejected_path = paths[table], paths[table + QUARANTINE_SUFFIX]
        read = raw.agg(F.count(F.lit(1)).alias("n")).scalar()
        n_rejected = spark.read.parquet(rejected_path).agg(F.count(F.lit(1))).scalar()
        reports.append(
            spark.read.parquet(loaded_path)
            .agg(F.count(F.lit(1)).alias("rows_loaded"))
            .select(
                F.lit(table).alias("table_name"),
                read.alias("rows_read"),
                n_rejected.alias("rows_rejected"),
                (read - n_rejected - F.col("rows_loaded")).alias("rows_repeated"),
                "rows_loaded",
            )
        )
    store.commit(run)
    return reduce(DataFrame.unionByName, reports)


def loaded_tables(spark: SparkSession, store: TableSet, run: str | None = None) -> FleetTables:
    """The loaded tables of ``run`` (default: the newest committed load), typed as declared."""

    def load(table: str) -> DataFrame:
        return store.read(table, run).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])

    return FleetTables(
        equipment=load("equipment_master"),
        telemetry=load("sensor_telemetry"),
        failures=load("failure_labels"),
        maintenance=load("maintenance_log"),
    )


def ingest_store(spark: SparkSession) -> TableSet:
    return TableSet(spark, f"{output_root(spark)}/loaded")


def load_run_name(spark: SparkSession, source_dir: str) -> str:
    """Name of the load of ``source_dir`` as it is now.

    A load of the same files with the same library version that was stopped goes on
    under this name; see ``TableSet.open_run``.
    """
    fingerprint = input_fingerprint(spark, [table_path(source_dir, t) for t in TABLES])
    return f"{fingerprint}v{__version__}"


def csv_path(source_dir: str, table: str) -> str:
    """Location of the CSV export of ``table``: a file or a folder of files."""
    return f"{source_dir.rstrip('/')}/{table}.csv"


def import_csv_exports(spark: SparkSession, source_dir: str, strict: bool = False) -> FleetTables:
    """Import the CSV exports of all four tables and publish them as one typed set.

    Every row is kept as it is; see ``load_csv`` for what stops an import. A strict
    import also stops if any declared rule is broken, and then publishes nothing.
    """
    store = TableSet(spark, f"{output_root(spark)}/imported")
    files = input_fingerprint(spark, [csv_path(source_dir, t) for t in TABLES])
    run = store.open_run(f"{files}v{__version__}")
    store.write_all(run, {t: load_csv(spark, t, csv_path(source_dir, t)) for t in TABLES})
    tables = loaded_tables(spark, store, run)
    if strict:
        assert_no_violations(quality_audit(tables))
    store.commit(run)
    return tables


def assign_telemetry_id(tel: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Number every reading 1..n in a repeatable order that ignores load order and file split.

    The order is machine, time, then every other column in table order and
    the source id last, ascending with nulls first and strings in binary
    order, so equal rows are interchangeable and the ids never depend on
    partitioning. Numbering uses a range-partitioned distributed sequence.
    """
    rest = [c for c in tel.columns if c not in ("machine_id", "timestamp", "telemetry_id")]
    order = [F.col(c).asc_nulls_first() for c in ["machine_id", "timestamp", *rest, "telemetry_id"]]
    numbered = sequence_numbers(tel, order, "new_id", num_partitions)
    return numbered.select("new_id", "telemetry_id", "machine_id", "timestamp")


# ---------------------------------------------------------------- jobs


def run_ingest_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables of ``source_dir`` and publish them; return the load report."""
    store = ingest_store(spark)
    return ingest_tables(FleetTables.read(spark, source_dir), store, store.open_run(load_run_name(spark, source_dir)))


def run_import_csv_exports(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Import the CSV exports in ``source_dir`` and return the imported telemetry."""
    return import_csv_exports(spark, source_dir, strict).telemetry


def run_assign_telemetry_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_telemetry_id(read_table(spark, source_dir, TELEMETRY))


# ---------------------------------------------------------------- SQL restatements


def _ingest_sql() -> str:
    parts = []
    for t in TABLES:
        rules = [f"{c} IS NULL" for c in NOT_NULL.get(t, ())] + [
            f"length({c}) > {n}" for c, n in string_limits(t).items()
        ]
        bad = " OR ".join(f"coalesce({r}, false)" for r in rules)
        parts.append(
            f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_read, "
            f"CAST((SELECT count(*) FROM {t} WHERE {bad}) AS BIGINT) AS rows_rejected, "
            f"CAST((SELECT count(*) FROM {t} WHERE NOT ({bad})) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE NOT ({bad}))) AS BIGINT) AS rows_repeated, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE NOT ({bad}))) AS BIGINT) AS rows_loaded"
        )
    return "\nUNION ALL ".join(parts)


INGEST_TABLES_SQL = _ingest_sql()

ASSIGN_TELEMETRY_ID_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(
    f"{c} ASC NULLS FIRST" for c in ["machine_id", "timestamp"] + [
        f.name for f in SCHEMAS[TELEMETRY].fields if f.name not in ("machine_id", "timestamp", "telemetry_id")
    ] + ["telemetry_id"])}) AS BIGINT) AS new_id,
       telemetry_id, machine_id, timestamp
FROM sensor_telemetry
"""
