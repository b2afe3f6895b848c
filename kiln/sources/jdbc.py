"""Transfers between JDBC databases, shared-storage files and warehouse tables.

Connection details (URL, user, password, driver) always come from the caller
as ``properties``; nothing here names a database.  Reads of large tables are
split into parallel ranges of a numeric column, so each executor opens its
own connection and reads one slice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kiln.sources import files
from kiln.sources.warehouse import save_new_table


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, in ``num_partitions`` parallel ranges of ``partition_column`` if given.

    The bounds only decide how the ranges are cut; rows outside them are still
    read, by the first and last ranges.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """``min`` and ``max`` of a numeric column, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    return int(row[0] or 0), int(row[1] or 0)


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str]) -> DataFrame:
    """Rows of a free-form query that the database evaluates (filters run at the source)."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def import_to_files(
    spark: SparkSession,
    url: str,
    table: str,
    path: str,
    properties: Mapping[str, str],
    partition_column: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Copy a database table to delimited files, read in parallel ranges of ``partition_column``.

    Values round-trip exactly through the files (see ``files.write_csv``);
    returns the written files read back.
    """
    lo, hi = key_bounds(spark, url, table, partition_column, properties)
    df = read_table(spark, url, table, properties, partition_column, lo, hi + 1, num_partitions)
    files.write_csv(df, path)
    return files.read_csv_exact(spark, path, df.schema)


def export_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    url: str,
    table: str,
    properties: Mapping[str, str],
    columns: list[str] | None = None,
) -> None:
    """Append delimited files into an existing database table, matching columns by position."""
    df = files.read_csv_exact(spark, path, schema)
    if columns is not None:
        df = df.toDF(*columns)
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**properties).mode("append").save()


def table_to_database(spark: SparkSession, table: str, url: str, target: str, properties: Mapping[str, str]) -> None:
    """Append a warehouse table's rows to a database table."""
    spark.table(table).write.format("jdbc").option("url", url).option("dbtable", target).options(
        **properties
    ).mode("append").save()


def database_to_table(
    spark: SparkSession,
    url: str,
    source: str,
    table: str,
    location: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Import a database table as a new warehouse table; fails, changing nothing, if it exists."""
    if partition_column is not None:
        lo, hi = key_bounds(spark, url, source, partition_column, properties)
        df = read_table(spark, url, source, properties, partition_column, lo, hi + 1, num_partitions)
    else:
        df = read_table(spark, url, source, properties)
    return save_new_table(df, table, location)


def query_to_table(
    spark: SparkSession, url: str, query: str, table: str, location: str, properties: Mapping[str, str]
) -> DataFrame:
    """Import the result of a query evaluated by the database as a new warehouse table."""
    return save_new_table(read_query(spark, url, query, properties), table, location)


def contains_ignoring_case_query(table: str, column: str, fragment: str) -> str:
    """SQL selecting rows whose ``column`` contains ``fragment`` in any letter case."""
    safe = fragment.upper().replace("'", "''").replace("%", "\\\\%").replace("_", "\\\\_")
    return f"SELECT * FROM {table} WHERE UPPER({column}) LIKE '%{safe}%'"
