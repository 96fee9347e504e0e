"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def assert_same_rows(spark_df, duck_rel_rows, columns=None, rel=1e-6):
    """Compare the rows of a Spark DataFrame with rows fetched from DuckDB."""
    cols = columns or spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    right = [tuple(_norm(v) for v in r) for r in duck_rel_rows]
    assert len(left) == len(right), f"row count differs: spark {len(left)} vs sql {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        assert _close(a, b, rel=rel), f"row differs:\n spark {a}\n sql   {b}"


def sql_rows(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    return rel.fetchall()
