"""Gapless numbering within keys, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import materialize, scratch_path


def stored_parts(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` with the task (``part``) and order (``row``) in which its rows were made."""
    rows = df.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    return materialize(rows, scratch_path(df.sparkSession, label))


def with_rank(parts: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps.

    ``parts`` comes from ``stored_parts``.  Rows are numbered within each part,
    and counts of the earlier parts are added, so a key that holds most rows
    is still numbered by as many tasks as made it.
    """
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        parts.groupBy(key, "part")
        .agg(F.count("*").alias("in_part"))
        .select(key, "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy(key, "part").orderBy("row")) - 1
    return (
        parts.withColumn("within", within)
        .join(before, [key, "part"])
        .withColumn(name, F.col("before") + F.col("within"))
        .drop("before", "within")
    )
