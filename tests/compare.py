"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, columns=None):
    """Compare rows (tuples) as multisets, or in order when ``ordered``."""
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs reference {len(d)}"
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        assert len(a) == len(b), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {x} vs reference {y}\n{a}\n{b}"


def compare_with_sql(df, con, sql: str, ordered: bool = False):
    rows = [tuple(r) for r in df.collect()]
    ref = con.execute(sql).fetchall()
    assert_same_rows(rows, ref, ordered=ordered, columns=df.columns)
