"""Sparse matrix product of the tagged cells in ``matrix_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.matrix import matrix_multiply as multiply
from kiln.operators.matrix import split_tagged
from kiln.session import read_table, scratch_path
from kiln.sources import files


def matrix_multiply(spark: SparkSession, root: str) -> DataFrame:
    """``M x N`` over tagged cells, written as ``i,j,v`` text lines and read back."""
    m, n = split_tagged(read_table(spark, root, "matrix_cells"))
    product = multiply(m, n)
    out = scratch_path(spark, "matrix-product")
    files.write_lines(product, out, sep=",")
    parts = F.split(F.col("value"), ",")
    return spark.read.text(out).select(
        parts[0].cast("bigint").alias("i"), parts[1].cast("bigint").alias("j"), parts[2].cast("double").alias("v")
    )


def load_cells(spark: SparkSession, path: str) -> DataFrame:
    """Matrix cells from headerless text lines ``tag,row,column,value``; a malformed line fails the load."""
    return files.read_delimited(spark, path, "tag STRING, i BIGINT, j BIGINT, v DOUBLE", allow_empty=False)


MATRIX_MULTIPLY_SQL = """
WITH m AS (SELECT i, j, sum(v) AS v FROM matrix_cells WHERE tag = 'M' GROUP BY 1, 2),
     n AS (SELECT i, j, sum(v) AS v FROM matrix_cells WHERE tag = 'N' GROUP BY 1, 2)
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY 1, 2 HAVING sum(m.v * n.v) <> 0
"""
