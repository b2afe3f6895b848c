"""Session helpers: table loading and scratch storage.

Jobs that write files (graph snapshots, routed outputs, warehouse tables,
stream sinks) need a folder every executor can see.  On a cluster that is the
shared folder named by ``spark.checkpoint.dir``; it is read from the running
session.  Only on a ``local`` master, where every task runs on this machine,
do we fall back to a fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Each call yields a path no earlier run used, so jobs never overwrite or
    delete data they did not create in the same run.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/kiln/{label}-{uuid.uuid4().hex[:16]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or view name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored copy.

    Used to cut lineage and to compute a result once when it is both written
    in another format and returned.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
