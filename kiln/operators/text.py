"""Text analytics over a string column: tokens, counts, indexes and sorts.

All counting is a ``groupBy(...).agg(count)``, which Spark pre-aggregates
inside each map task before the shuffle, so a very frequent word costs one
row per task, not one row per occurrence.  Grouped lists are built from
``(key, value, count)`` rows that were pre-aggregated the same way, so the
shuffle carries distinct values rather than every occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import text as T
from kiln.functions.parse import SIGNED_INTEGER_PATTERN

_MODES = {
    "words": T.words,
    "space_pieces": T.space_pieces,
    "space_pieces_jvm": T.space_pieces_jvm,
}


def token_array(c: str | Column, mode: str = "words") -> Column:
    """The tokens of a text column as an array, by tokenizer ``mode``."""
    try:
        return _MODES[mode](c)
    except KeyError:
        raise ValueError(f"unknown token mode {mode!r}; use one of {sorted(_MODES)}") from None


def tokenize(df: DataFrame, col: str, mode: str = "words", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    keep = keep or []
    return df.select(*keep, F.posexplode(token_array(col, mode)).alias("pos", "word")).select(
        *keep, F.col("pos").cast("int"), "word"
    )


def word_count(df: DataFrame, col: str, mode: str = "words", keys: list[str] | None = None) -> DataFrame:
    """Token frequencies, within each value of ``keys`` if given: ``word, count``; case and punctuation kept."""
    keys = keys or []
    return (
        df.select(*keys, F.explode(token_array(col, mode)).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def total_words(df: DataFrame, col: str, mode: str = "words") -> DataFrame:
    """One row with the number of tokens in the column (no explode)."""
    return df.agg(
        F.coalesce(F.sum(F.size(token_array(col, mode))), F.lit(0)).cast("bigint").alias("total")
    )


def char_count(df: DataFrame, col: str) -> DataFrame:
    """Frequencies of non-whitespace code points: ``ch, count``; case-sensitive."""
    return (
        df.select(F.explode(T.non_space_chars(col)).alias("ch"))
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def integer_tokens(df: DataFrame, col: str) -> DataFrame:
    """Whitespace tokens of ``col`` with ``number`` (BIGINT, NULL when not an integer)."""
    tok = df.select(F.explode(T.words(col)).alias("token"))
    return tok.select(
        "token",
        F.when(F.col("token").rlike(SIGNED_INTEGER_PATTERN), F.col("token").try_cast("bigint")).alias(
            "number"
        ),
    )


def parity_count(tokens: DataFrame) -> DataFrame:
    """Counts per integer with its parity; input from :func:`integer_tokens`.

    Counted globally by value, so ``07`` and ``7`` are one number.  The
    parity uses the non-negative remainder, so 0 is even and -3 is odd.
    """
    counts = (
        tokens.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    parity = F.when(F.pmod(F.col("number"), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))
    return counts.select(parity.alias("parity"), "number", "count")


def rejected_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens that are not integers, with how often each occurred."""
    return (
        tokens.where(F.col("number").isNull())
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _sorted_lists(pairs: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per key, all values sorted ascending with duplicates, from pre-counted pairs."""
    counted = pairs.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # NULL values add nothing to a list but their group still gets a row.
    entry = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
    return counted.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(entry)),
                lambda s: F.array_repeat(s["v"], s["n"].cast("int")),
            )
        ).alias(out)
    )


def inverted_postings(df: DataFrame, col: str) -> DataFrame:
    """Row-shaped index: ``term, doc_id, occurrences`` with one row per term and line id.

    Unlike :func:`inverted_index`, no row holds a whole posting list, so a term
    that occurs everywhere is spread over many rows and tasks.
    """
    toks = df.select(token_array(col).alias("_t")).where(F.size("_t") > 1)
    pairs = toks.select(
        F.col("_t")[0].alias("doc_id"), F.explode(F.slice("_t", 2, F.size("_t"))).alias("term")
    )
    return pairs.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("occurrences"))


def inverted_index(df: DataFrame, col: str) -> DataFrame:
    """Term to sorted list of line ids; the first token of a line is its id.

    Every later token occurrence adds the id once (duplicates kept); a line
    with only an id adds nothing.
    """
    toks = df.select(token_array(col).alias("_t")).where(F.size("_t") > 1)
    pairs = toks.select(
        F.col("_t")[0].alias("doc_id"), F.explode(F.slice("_t", 2, F.size("_t"))).alias("term")
    )
    return _sorted_lists(pairs, ["term"], "doc_id", "doc_ids")


def secondary_sort(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Group by ``keys`` and list each group's ``value`` sorted ascending, duplicates kept.

    A group whose lines all lack a value still appears, with an empty list.
    """
    return _sorted_lists(df, keys, value, "values")


def secondary_sort_rows(df: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Row-shaped secondary sort: rows clustered by ``keys`` and sorted by ``keys, value`` in each partition.

    Nothing is collected into one row, so groups of any size stream through
    the sort, which spills to disk when needed.
    """
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parts.sortWithinPartitions(*keys, value)


def sort_lists(df: DataFrame, array_col: str, out: str | None = None) -> DataFrame:
    """Sort the array in each row ascending (duplicates kept)."""
    return df.withColumn(out or array_col, F.array_sort(F.col(array_col)))


def words_per_row(df: DataFrame, col: str, keep: list[str], out: str = "n_words") -> DataFrame:
    """Count maximal runs of letters and digits in each row; NULL text gives 0."""
    return df.select(*keep, T.alnum_run_count(col).alias(out))


def words_by_length(df: DataFrame, col: str, mode: str = "space_pieces", keys: list[str] | None = None) -> DataFrame:
    """Group tokens by code-point length and join each group's sorted tokens with commas."""
    keys = keys or []
    toks = df.select(*keys, F.explode(token_array(col, mode)).alias("word"))
    grouped = _sorted_lists(
        toks.withColumn("length", F.length("word").cast("int")), [*keys, "length"], "word", "_w"
    )
    return grouped.select(*keys, "length", F.array_join("_w", ",").alias("words"))
