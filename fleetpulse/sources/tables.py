"""Readers for the fleet tables.

Every reader applies the declared schema, so a file whose column types drift
fails at read time instead of silently changing arithmetic downstream. All
readers are lazy: Catalyst prunes the columns and pushes the filters that the
consuming query needs into the Parquet scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.ordering import arrival_numbers
from .schemas import EQUIPMENT, FAILURES, MAINTENANCE, SCHEMAS, TELEMETRY
from .snapshots import FileStore


def table_path(source_dir: str, table: str) -> str:
    """Location of ``table`` under a folder holding one Parquet dataset per table."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source_dir, table))


#: What the CSV reader puts for an empty field, to tell it from a quoted empty text.
CSV_NULL = "\0null\0"


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The files of an export by name, so that files of one size are read in that order;
    ``path`` itself where it is no plain folder of them."""
    names = [n for n in FileStore(spark).list_names(path) if not n.startswith(("_", "."))]
    plain = len(names) > 1 and all(re.fullmatch(r"[\w.-]+\.csv", n) for n in names)
    return [f"{path.rstrip('/')}/{n}" for n in names] if plain else [path]


def has_quoted_breaks(spark: SparkSession, files: list[str]) -> bool:
    """Whether a quoted text may go on in the next line: its first line then has an odd
    number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(files).where(quotes % 2 == 1).isEmpty()


def load_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Load a headed CSV export of ``table`` under its declared types.

    Columns are matched by header name, in any order; columns that the table does not
    have are left out. A missing column stops the load, except ``telemetry_id``: such
    readings are numbered from 1 as they are read, without a sort. A malformed value (an
    unparsable number or a decimal that overflows its declared precision) fails the read
    instead of turning into a null. An empty field is null and ``""`` an empty text.
    The literal text ``None`` stays a value: in the maintenance log it means "no
    component replaced".

    Large files are read in pieces, unless quoted texts of the export hold line breaks:
    then Spark reads each file in one task, so export such tables as many files.
    """
    declared = SCHEMAS[table]
    files = csv_files(spark, path)
    reader = spark.read.options(header=True, escape='"', multiLine=has_quoted_breaks(spark, files), nullValue=CSV_NULL)
    header = reader.csv(files).columns
    numbered = table == TELEMETRY and "telemetry_id" not in header
    missing = [name for name in declared.names if name not in header and not (numbered and name == "telemetry_id")]
    if missing:
        raise ValueError(f"{path} lacks columns of {table}: {', '.join(missing)}")
    found = [declared[name] if name in declared.names else StructField(name, StringType()) for name in header]
    loaded = reader.schema(StructType(found)).options(
        mode="FAILFAST", enforceSchema=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    ).csv(files)
    if numbered:
        loaded = arrival_numbers(loaded, "telemetry_id")
    return loaded.select(*declared.names)


@dataclass(frozen=True)
class FleetTables:
    """The four fleet tables as lazy DataFrames."""

    equipment: DataFrame
    telemetry: DataFrame
    failures: DataFrame
    maintenance: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "FleetTables":
        return cls(
            equipment=read_table(spark, source_dir, EQUIPMENT),
            telemetry=read_table(spark, source_dir, TELEMETRY),
            failures=read_table(spark, source_dir, FAILURES),
            maintenance=read_table(spark, source_dir, MAINTENANCE),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            EQUIPMENT: self.equipment,
            TELEMETRY: self.telemetry,
            FAILURES: self.failures,
            MAINTENANCE: self.maintenance,
        }

    def register_views(self) -> None:
        """Expose the four tables to ``spark.sql`` under their own names; safe to rerun."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)
