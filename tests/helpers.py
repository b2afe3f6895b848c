"""Comparison helpers: order-insensitive row equality with rounded floats."""

from __future__ import annotations

import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = bag(df.collect())
    want = bag(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
