"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a versioned set of rules, applied as
a bit mask, so policies can be changed, compared and ablated without reading
any text again.  All work is done by SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"
# \z is the very end; $ also matches before a last line break of any kind.
_BLANK_ONLY = r"^[\x20\x09-\x0D]*\z"

#: Rule name -> condition on the measurements under which a document fails.
#: A rule's bit is its place in this list; add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "shouting": "10 * n_exclamations > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


def bit(rule: str) -> int:
    """The failure bit of a rule."""
    return 1 << list(RULES).index(rule)


@dataclass(frozen=True)
class Policy:
    """A named selection of rules; a document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(bit(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeated_words(windows: Column) -> Column:
    """Words covered by three-word windows that occur at least twice; ``windows`` is sorted by hash."""
    twins = F.filter(
        F.sequence(F.lit(0), F.size(windows) - 2),
        lambda k: F.get(windows, k)["hash"] == F.get(windows, k + 1)["hash"],
    )
    at = F.flatten(F.transform(twins, lambda k: F.array(F.get(windows, k)["at"], F.get(windows, k + 1)["at"])))
    covered = F.flatten(F.transform(F.array_distinct(at), lambda k: F.array(k, k + 1, k + 2)))
    return F.when(F.size(windows) > 1, F.size(F.array_distinct(covered))).otherwise(0).cast("long")


def rule_ledger(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Measure every document and record which rules it fails.

    ``carry`` names columns of ``docs`` that are passed through.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_exclamations``, ``n_lines`` and the
    bit set ``failures``.  Null and blank texts measure 0 throughout and fail
    ``few_words``.  Repeated rows are measured as often as they occur.
    """
    carry = carry or []
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(_BLANK_ONLY))
    parts = docs.select(
        "doc_id",
        *carry,
        F.when(trimmed != "", F.split(trimmed, _BLANK_RUN)).otherwise(F.array().cast("array<string>")).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
    )
    word = F.col("words")
    # The last two positions hash one or two words, which no window of three equals.
    grams = F.transform(word, lambda first, k: F.xxhash64(first, F.get(word, k + 1), F.get(word, k + 2)))
    # Most texts repeat no window; only the others are sorted.
    windows = F.when(
        F.size("grams") > F.size(F.array_distinct("grams")),
        F.sort_array(F.transform("grams", lambda gram, k: F.struct(gram.alias("hash"), k.alias("at")))),
    ).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))
    measured = parts.select(
        "doc_id",
        *carry,
        F.size(word).cast("long").alias("n_words"),
        F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_exclamations",
        F.size("lines").cast("long").alias("n_lines"),
        grams.alias("grams"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    measured = measured.select("doc_id", *carry, *counts, "n_exclamations", "n_lines", windows.alias("windows")).select(
        "doc_id",
        *carry,
        *counts,
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
        "n_exclamations",
        "n_lines",
    )
    failures = [F.when(F.expr(condition), bit(rule)).otherwise(0) for rule, condition in RULES.items()]
    total = failures[0]
    for one in failures[1:]:
        total = total.bitwiseOR(one)
    # A row number is never negative.  Depending on it keeps Spark from moving filters on the
    # failures below the measurements, where they would be computed many times over.
    return measured.withColumn("failures", F.when(F.monotonically_increasing_id() >= 0, total.cast("long")))


def fails(policy: Policy) -> Column:
    """Whether a ledger row breaks a rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy, the documents it fails and those that only it rejects.

    The ledger is first reduced to one row per set of failure bits.  Returns
    ``rule``, ``failed``, ``only_this_rule``; one row per rule, zeros if the
    ledger is empty.
    """
    sets = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = ledger.sparkSession.createDataFrame([(r, bit(r)) for r in policy.rules], "rule string, bit long")
    return (
        rules.join(sets, F.col("bits").bitwiseAND(F.col("bit")) != 0, "left")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_this_rule"),
        )
    )


def quality_verdicts(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger of ``docs`` with ``base_failed`` and the policy's verdict ``kept``."""
    base = fails(BASE)
    return rule_ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & ~fails(policy)).alias("kept"),
        "n_exclamations",
        "n_lines",
        "failures",
    )


def accepted_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and ``policy``, with all their columns."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return rule_ledger(whole, ["document"]).where(~fails(BASE) & ~fails(policy)).select("document.*")
