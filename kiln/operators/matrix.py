"""Sparse matrix product over cell tables ``(i, j, v)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_tagged(cells: DataFrame, tag_col: str = "tag", tags: tuple[str, str] = ("M", "N")) -> tuple[DataFrame, DataFrame]:
    """Split a tagged cell table into its two matrices; any other tag fails.

    The tags are checked first by a scan of the tag column alone, separately
    from the two matrix reads, so no pushed-down tag filter can skip a bad row.
    """
    bad = (
        cells.where(~F.col(tag_col).isin(*tags) | F.col(tag_col).isNull())
        .select(tag_col)
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"unknown matrix tag: {bad[0][0]!r}")
    left = cells.where(F.col(tag_col) == tags[0]).select("i", "j", "v")
    right = cells.where(F.col(tag_col) == tags[1]).select("i", "j", "v")
    return left, right


def matrix_multiply(m: DataFrame, n: DataFrame) -> DataFrame:
    """``P = M x N`` for sparse cell tables; repeated cells add up, zero results omitted.

    Repeated cells are summed first (a partial aggregation), then the inner
    index is an equi-join, so only non-zero products are ever formed.  A hot
    inner index is split by adaptive skew-join handling; the products are
    pre-aggregated per task before the shuffle on ``(i, j)``.
    """
    mm = m.groupBy("i", "j").agg(F.sum("v").alias("mv"))
    nn = n.groupBy("i", "j").agg(F.sum("v").alias("nv"))
    prod = mm.join(nn.withColumnsRenamed({"i": "k", "j": "c"}), mm["j"] == F.col("k"))
    return (
        prod.groupBy(mm["i"].alias("i"), F.col("c").alias("j"))
        .agg(F.sum(F.col("mv") * F.col("nv")).alias("v"))
        .where(F.col("v") != 0)
    )
