"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_records(tables_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` with every parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return _norm(value.to_pydatetime().replace(tzinfo=None))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat() if not hasattr(value, "hour") else value.replace(tzinfo=None).isoformat()
    if isinstance(value, (int,)) or type(value).__module__ == "numpy":
        try:
            return int(value) if float(value).is_integer() else round(float(value), 6)
        except (TypeError, ValueError):
            return value
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return rows_of(duckdb_records(tables_dir, sql))


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert equal columns and rows; order matters only when ``ordered``."""
    got = spark_rows(spark_df)
    want = duck_rows(tables_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
