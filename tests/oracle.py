"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import numpy as np


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _scalar(v, digits: int = 6):
    if v is None:
        return "None"
    if isinstance(v, (float, np.floating)):
        return "NaN" if np.isnan(v) else repr(round(float(v), digits))
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_scalar(x, digits) for x in v])
    if isinstance(v, (bool, np.bool_)):
        return repr(bool(v))
    if isinstance(v, (int, np.integer)):
        return repr(int(v))
    if isinstance(v, Decimal):
        return repr(round(float(v), digits))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return str(v)


def _rows(rows, digits: int) -> list[tuple]:
    return sorted(tuple(_scalar(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a: str, b: str, rel: float = 1e-9) -> bool:
    if a == b:
        return True
    try:
        x, y = float(a), float(b)
    except ValueError:
        return False
    return abs(x - y) <= rel * max(1.0, abs(x), abs(y))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 4) -> str | None:
    """None when both sides hold the same rows (as multisets), else a message.

    Rows are matched after sorting on values rounded to ``digits``; floats
    then agree within a relative 1e-9, so summation order does not matter.
    """
    cur = con.execute(sql)
    right_cols = [d[0] for d in cur.description]
    right_raw = cur.fetchall()
    if list(spark_df.columns) != right_cols:
        return f"columns differ: {list(spark_df.columns)} vs {right_cols}"
    left_raw = spark_rows(spark_df)
    if len(left_raw) != len(right_raw):
        return f"row counts differ: {len(left_raw)} vs {len(right_raw)}"

    def is_float(v) -> bool:
        return isinstance(v, (float, np.floating, Decimal)) and not isinstance(v, bool)

    def keyed(rows):
        out = []
        for r in rows:
            exact = tuple("" if is_float(v) else _scalar(v, digits) for v in r)
            rounded = tuple(_scalar(v, digits) if is_float(v) else "" for v in r)
            out.append(((exact, rounded), tuple(_scalar(v, 12) for v in r)))
        return sorted(out)

    for i, ((ka, a), (kb, b)) in enumerate(zip(keyed(left_raw), keyed(right_raw))):
        ka, kb = ka[0], kb[0]
        if ka != kb or not all(_close(x, y) for x, y in zip(a, b)):
            return f"rows differ, first at {i}: {a} vs {b}"
    return None


def rows_of(df, digits: int = 9) -> list[tuple]:
    """Sorted, NaN-safe text form of a DataFrame's rows, for equality checks."""
    return _rows(spark_rows(df), digits)
