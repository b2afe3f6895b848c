"""Labels of web pages, taken from labelled documents with the same text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.extraction import extract_main_text
from kiln.session import materialize, scratch_path


def _text_key(text: Column) -> Column:
    """Hash of the words of a text, whatever white space parts them; null if there are none."""
    plain = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def labelled_urls(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled pages by URL: ``url``, ``examples`` and how many of them are ``unwanted``.

    A page has the label of the documents (``doc_id``, ``text``) that its main
    text equals, with or without its first line, which may be a heading.  It is unwanted if at least half of their ``labels``
    (``doc_id``, ``quality``, ``toxic``) say low quality or toxic.
    """
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    known = (
        docs.select("doc_id", _text_key(F.col("text")).alias("text_key"))
        .where("text_key IS NOT NULL")
        .join(labels.select("doc_id", bad.alias("bad")).where("bad IS NOT NULL"), "doc_id")
        .groupBy("text_key")
        .agg((F.avg("bad") >= 0.5).cast("long").alias("unwanted"))
    )
    whole = known.select(F.col("text_key").alias("whole"), F.col("unwanted").alias("by_whole"))
    body = known.select(F.col("text_key").alias("body"), F.col("unwanted").alias("by_body"))
    below = F.regexp_extract("text", r"^[^\n]*\n([\s\S]*)", 1)
    counts = (
        extract_main_text(pages)
        .select("url", _text_key(F.col("text")).alias("whole"), _text_key(below).alias("body"))
        .groupBy("url", "whole", "body")
        .agg(F.count("*").alias("n"))
        .join(whole, "whole", "left")
        .join(body, "body", "left")
        .withColumn("unwanted", F.coalesce("by_whole", "by_body"))
        .where("unwanted IS NOT NULL")
        .groupBy("url")
        .agg(F.sum("n").alias("examples"), F.sum(F.col("n") * F.col("unwanted")).alias("unwanted"))
    )
    return materialize(counts, scratch_path(pages.sparkSession, "labelled-urls"))
