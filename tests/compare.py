"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    left = normalise(spark_rows)
    right = normalise(duck_rows)
    if left == right:
        return
    only_left = [r for r in left if r not in right][:5]
    only_right = [r for r in right if r not in left][:5]
    raise AssertionError(
        f"{label}: {len(left)} spark rows vs {len(right)} sql rows\n"
        f"  only in spark: {only_left}\n  only in sql: {only_right}"
    )
