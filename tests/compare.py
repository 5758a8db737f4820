"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

TABLES = (
    "issues", "links", "components", "change_groups", "change_items", "custom_fields", "issue_constants",
    "users", "memberships", "factors", "owners", "alerts",
)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def assert_same(spark_df, con, sql: str):
    got = spark_rows(spark_df)
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
