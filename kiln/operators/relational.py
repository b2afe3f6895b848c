"""Relational building blocks: pattern filters, labels, joins, counts, ordering and column types.

Each states one plan on the DataFrame API, so that filters and projections
reach the scan and ordered limits become a bounded top-k.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_like(df: DataFrame, col: str, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Keep rows whose ``col`` matches a SQL ``LIKE`` pattern; NULL never matches."""
    c = F.col(col)
    return df.where(c.ilike(pattern) if ignore_case else c.like(pattern))


def binary_label(df: DataFrame, col: str, positive: str, out: str = "label") -> DataFrame:
    """1.0 where ``col`` equals ``positive`` exactly, else 0.0 (NULL gives 0.0)."""
    return df.withColumn(out, F.when(F.col(col) == F.lit(positive), 1.0).otherwise(0.0))


def sql_query(spark: SparkSession, views: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """All columns renamed with ``prefix``."""
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def self_join(left: DataFrame, right: DataFrame, key: str, prefixes: tuple[str, str] = ("l_", "r_")) -> DataFrame:
    """Many-to-many equi-join of two slices of one table; both sides' columns kept, prefixed.

    NULL keys match nothing.
    """
    lp, rp = prefixes
    return prefixed(left, lp).join(prefixed(right, rp), F.col(f"{lp}{key}") == F.col(f"{rp}{key}"))


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove whole-row duplicates (or duplicates on ``subset``)."""
    return df.dropDuplicates(subset) if subset else df.distinct()


def first_n(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """The first ``n`` rows under a total order (a bounded top-k, not a full sort)."""
    if not order:
        raise ValueError("first_n needs an order; a limit without one is not deterministic")
    return df.orderBy(*order).limit(n)


def nth_row(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """Exactly the ``n``-th row (1-based) under ``order``; empty when there are fewer rows."""
    if not order:
        raise ValueError("nth_row needs an order")
    return df.orderBy(*order).offset(n - 1).limit(1)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column position; duplicates stay."""
    return a.union(b)


def sort_rows(df: DataFrame, *order: str | Column) -> DataFrame:
    """Global sort (range-partitioned; use only when the whole order is the result)."""
    return df.orderBy(*order)


def column_types(df: DataFrame, unknown: str = "?") -> DataFrame:
    """One row per column: ``position`` (from 1), ``column_name``, ``type`` and ``unknown``.

    ``unknown`` counts the rows that hold exactly that mark; only text columns can.
    """
    rows = [
        F.struct(
            F.lit(place).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(kind).alias("type"),
            (F.count_if(F.col(f"`{name}`") == unknown) if kind == "string" else F.lit(0)).cast("bigint").alias("unknown"),
        )
        for place, (name, kind) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))
