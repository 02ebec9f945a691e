"""Helpers for tests: DuckDB views over the test tables and row-set comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "courses",
    "assessments",
    "vle",
    "student_info",
    "student_registration",
    "student_assessment",
    "student_vle",
    "landing_lines",
    "check_history",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if v is not None else "")) for v in row)


def rows_of_spark(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_sort_key)


def rows_of_duck(con, sql):
    return sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
