"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept, and the folder of input tables.  ``run`` stores each
step's result as Parquet and reads it again for the next one.  All steps but
the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import decontamination, near_duplicates, packing, quality
from kiln.session import materialize, read_table, scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text among them; repeated rows are judged alike."""
    return quality.accepted_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and so one of repeated rows.

    Rows without words or without a ``doc_id`` are like no other and stay.
    """
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; rows without text contain none."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences; a null text is an empty document."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
