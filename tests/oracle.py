"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

FLEET_TABLES = ("equipment_master", "sensor_telemetry", "failure_labels", "maintenance_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FLEET_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        path = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


#: DuckDB's names of types that Spark calls otherwise.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sql_types(data_dir: str, sql: str) -> list[str]:
    described = duck(data_dir).execute(f"DESCRIBE {sql}").fetchall()
    return [SPARK_TYPES.get(row[1].lower(), row[1].lower()) for row in described]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    return names, rows


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    names, expected = sql_rows(data_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    assert [f.dataType.simpleString() for f in df.schema] == sql_types(data_dir, sql)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, diffs[:5]
