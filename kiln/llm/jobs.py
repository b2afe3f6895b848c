"""The operators bound to the input tables.

Each job takes the session and the folder that holds ``<table>.parquet`` files,
works on the whole table with production settings and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import (
    decontamination,
    extraction,
    language_model,
    lexical_search,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    page_labels,
    quality,
    sharding,
    token_counts,
    url_filter,
    whitening,
)
from kiln.session import read_table

#: Hosts and paths with a standing decision.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def scrubbed_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document before and after personal data is replaced."""
    return token_counts.recount_tokens(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or granted in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failure bits and verdict of every document."""
    return quality.quality_verdicts(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_main_text(read_table(spark, root, "pages"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document under a language model trained on four fifths of them."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it stands for its group."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with equal texts together and shards of near equal size."""
    return sharding.shard_documents(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by standing rules and learned path templates."""
    pages = read_table(spark, root, "pages")
    labelled = page_labels.labelled_urls(
        pages, read_table(spark, root, "documents"), read_table(spark, root, "labels")
    )
    return url_filter.judge_urls(pages, URL_RULES, labelled)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited."""
    return decontamination.benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much a mix of one and a half times all words takes of every document, by its source's weight."""
    return mixing.taken_words(mixing.mix_sources(read_table(spark, root, "documents")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the first eight principal components, in standard deviations."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def benchmark_searches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
