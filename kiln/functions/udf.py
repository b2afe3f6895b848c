"""Named scalar functions callable from SQL.

Prefer a SQL body (``register_sql_function``): it compiles into the JVM plan
like any built-in.  When the logic needs Python, ``register_pandas_function``
registers a vectorized pandas function that receives whole Arrow batches,
never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """``CREATE OR REPLACE TEMPORARY FUNCTION name(params) RETURNS returns RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_pandas_function(
    spark: SparkSession,
    name: str,
    fn: Callable[..., pd.Series],
    return_type: DataType | str,
) -> None:
    """Register ``fn`` (pandas Series in, Series out) under ``name`` for SQL."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))
