"""Warehouse (catalog) tables: create, load, merge by key, and statistics.

Tables are external tables whose files live under a caller-given folder (on
a cluster, shared storage), registered in the session catalog so SQL can name
them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import materialize


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, schema_ddl: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Create an empty table with a declared schema stored at ``location``; fails if it exists."""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt} LOCATION '{location}'")
    return spark.table(name)


def load_into_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append rows to an existing table, matching its columns by position."""
    target = spark.table(name)
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"{name} has {len(target.columns)} columns, the rows have {len(rows.columns)}")
    casted = rows.select(
        *[F.col(src).cast(field.dataType).alias(field.name) for src, field in zip(rows.columns, target.schema.fields)]
    )
    casted.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_new_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as a new table at ``location``; fails and changes nothing if the name exists."""
    df.write.mode("errorifexists").format(fmt).option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def latest_versions(rows: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A grouped ``max_by`` over the whole row, combined within each task before
    rows are shuffled; rows equal in key and order are assumed identical.
    """
    cols = rows.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        rows.groupBy(*key)
        .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


#: Partition column of merged tables: the part that a row's key falls into.
KEY_PART = "key_part"
#: Rows in a part when a merged table is created, about.
PART_ROWS = 1_000_000


def merge_by_key(
    spark: SparkSession,
    name: str,
    updates: DataFrame,
    key: list[str],
    combine: Callable[[DataFrame], DataFrame],
    base_path: str,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Merge ``updates`` into table ``name`` and rewrite only the parts of the table that hold their keys.

    The table is split into parts by a hash of ``key``; their number is set
    when the first rows arrive and kept with the table.  ``combine`` takes the
    stored and the new rows of the touched parts, with all rows of a key in the
    same task, and returns what the parts shall hold.  The new content goes to
    a new folder under ``base_path``, to which the catalog's entries for these
    parts are then turned; all other files stay as they are.  Earlier files
    stay until their owner removes them.

    If ``combine`` does not mind seeing rows twice or in another order, a merge
    that was cut off is repaired by running it again.
    """
    folder = f"{base_path.rstrip('/')}/{{}}-{uuid.uuid4().hex[:12]}"
    columns = updates.columns
    new = updates
    if not table_exists(spark, name):
        parts = -(-updates.count() // part_rows) or 1
        kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in combine(updates).schema)
        spark.sql(
            f"CREATE TABLE {name} ({kinds}, {KEY_PART} INT) USING parquet PARTITIONED BY ({KEY_PART}) "
            f"LOCATION '{folder.format('table')}' TBLPROPERTIES ('{KEY_PART}s' = '{parts}')"
        )
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{KEY_PART}s')").first()["value"])
    new = materialize(
        updates.withColumn(KEY_PART, F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")), folder.format("updates")
    )
    touched = [row[KEY_PART] for row in new.select(KEY_PART).distinct().collect()]
    stored = spark.table(name).where(F.col(KEY_PART).isin(touched)).select(*columns, KEY_PART)
    version = folder.format("version")
    combine(stored.unionByName(new).repartition(KEY_PART)).write.partitionBy(KEY_PART).parquet(version)
    known = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for part in touched:
        place = f"LOCATION '{version}/{KEY_PART}={part}'"
        if f"{KEY_PART}={part}" in known:
            spark.sql(f"ALTER TABLE {name} PARTITION ({KEY_PART} = {part}) SET {place}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({KEY_PART} = {part}) {place}")
    spark.catalog.refreshTable(name)
    return spark.table(name).drop(KEY_PART)


def merge_latest(
    spark: SparkSession,
    name: str,
    updates: DataFrame,
    key: list[str],
    order_col: str,
    base_path: str,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Upsert ``updates`` into table ``name`` keeping each key's latest version.

    Re-running with the same or older rows leaves the content unchanged, and
    batch order does not matter, because "greatest ``order_col`` per key" is
    associative and commutative.  See :func:`merge_by_key` for what is written.
    """

    def latest(rows: DataFrame) -> DataFrame:
        part = [KEY_PART] if KEY_PART in rows.columns else []
        return latest_versions(rows, [*part, *key], order_col)

    return merge_by_key(spark, name, latest_versions(updates, key, order_col), key, latest, base_path, part_rows)


def merge_history(
    spark: SparkSession,
    name: str,
    updates: DataFrame,
    key: list[str],
    from_col: str,
    to_col: str,
    base_path: str,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Merge versions into table ``name`` that keeps all of them with the time span in which each was valid.

    A version is valid from ``from_col`` until the next version of its key
    starts; ``to_col`` holds that time, NULL for the latest.  Rows equal in key
    and ``from_col`` are assumed identical and count once, so running a merge
    again changes nothing; a version that arrives late takes its place and ends
    the span of the one before it.
    """
    columns = updates.columns

    def spans(rows: DataFrame) -> DataFrame:
        part = [KEY_PART] if KEY_PART in rows.columns else []
        order = Window.partitionBy(*part, *key).orderBy(from_col)
        rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*part, *key, from_col).orderBy(from_col)))
        return rows.where("_copy = 1").select(*columns, F.lead(from_col).over(order).alias(to_col), *part)

    return merge_by_key(spark, name, updates, key, spans, base_path, part_rows)


_STATS = re.compile(r"(\d+) bytes(?:, (\d+) rows)?")


def table_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Compute and store catalog statistics; return ``num_rows, num_files, size_bytes``.

    ``ANALYZE TABLE ... COMPUTE STATISTICS`` scans the table once and records
    row count and size in the catalog; the file count comes from the table's
    file listing.
    """
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Statistics").first()
    size, rows = 0, 0
    if detail is not None:
        m = _STATS.search(detail["data_type"])
        if m:
            size = int(m.group(1))
            rows = int(m.group(2) or 0)
    num_files = len(spark.table(name).inputFiles())
    return spark.createDataFrame(
        [(rows, num_files, size)], "num_rows BIGINT, num_files BIGINT, size_bytes BIGINT"
    )
