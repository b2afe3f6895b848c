"""Row validation with a quarantine: split a table into clean and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def reject_reason(rules: Mapping[str, Column]) -> Column:
    """Comma-joined names of the rules a row breaks, NULL for a valid row.

    Each rule is a boolean Column that is true when the row is invalid.
    """
    hits = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    joined = F.concat_ws(",", *hits)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def write_validated(df: DataFrame, rules: Mapping[str, Column], path: str) -> tuple[DataFrame, DataFrame]:
    """Write every row once, partitioned into ``status=clean`` and ``status=quarantine``.

    One scan and one write route both outputs; quarantined rows keep a
    ``reject_reason``.  Returns ``(clean, quarantine)`` read back from storage.
    """
    reason = reject_reason(rules)
    status = F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    df.withColumns({"reject_reason": reason, "status": status}).write.partitionBy("status").parquet(path)
    spark = df.sparkSession
    stored_schema = StructType(
        [*df.schema.fields, StructField("reject_reason", StringType()), StructField("status", StringType())]
    )
    stored = spark.read.schema(stored_schema).parquet(path)
    clean = stored.where(F.col("status") == "clean").select(*df.columns)
    quarantine = stored.where(F.col("status") == "quarantine").drop("status")
    return clean, quarantine
