"""Log-likelihood of whole documents under a recurrent language model.

Word counts of all training documents give a unigram base score and the
vocabulary.  The recurrent model starts from a small sample; then every task
trains its copy on all of its training documents, and the copies are averaged
in groups.  Frequent words have outputs of their own.  The model gives other
words the probability of their common class, and counts share it out among
them.  Counts of very frequent words travel with the tasks; those of all other
words are joined by Spark, so the vocabulary may grow without bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm import recurrent
from kiln.llm.words import HashLookup, text_slices, word_hashes
from kiln.session import materialize, scratch_path

#: The token that closes every document.
END = np.uint64(0x2545F4914F6CDD1D)
#: Words whose counts every task holds.
FREQUENT = 1 << 16
#: Documents on which the first version of the model is trained, before all others are used.
FIRST_DOCUMENTS = 2000
#: Words worked on at a time.
CHUNK_WORDS = 1 << 20
#: Models averaged by one task.
FAN_IN = 64


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, told by their id; rows without an id are for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def _token_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes with closing tokens, and each text's first token, for runs of whole texts."""
    words, sizes, total = [], [], 0
    for _, data, offsets in text_slices(texts):
        hashes, firsts = word_hashes(data, offsets)
        words.append(np.insert(hashes, firsts[1:], END))
        sizes.append(np.diff(firsts) + 1)
        total += len(words[-1])
        if total >= CHUNK_WORDS:
            yield np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            words, sizes, total = [], [], 0
    if words:
        yield np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def token_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each token (``word``, a 64-bit hash) in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in _token_chunks(batch.column(0)):
                seen, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The most frequent tokens, by hash, with their counts and model numbers."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        """``words`` come in order of falling count; ``total`` and ``distinct`` are those of all tokens."""
        self.lookup = HashLookup(words)
        order = np.searchsorted(self.lookup.values, words)
        self.counts = np.zeros(len(words), np.int64)
        self.counts[order] = counts
        self.numbers = np.zeros(len(words), np.int64)
        self.numbers[order] = np.minimum(np.arange(len(words)), recurrent.RARE)
        self.total, self.distinct = total, distinct
        own = counts[: recurrent.RARE]
        self.rare_total, self.rare_distinct = total - int(own.sum()), distinct - len(own)
        self.model_counts = np.zeros(recurrent.RARE + 1)
        self.model_counts[: len(own)] = own
        self.model_counts[-1] = self.rare_total

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model number and count of each token; the count is -1 where it must be looked up elsewhere."""
        numbers = np.full(len(words), recurrent.RARE)
        counts = np.full(len(words), -1)
        at, where = self.lookup.find(words)
        numbers[at], counts[at] = self.numbers[where], self.counts[where]
        return numbers, counts


def _trainer(vocabulary: Vocabulary, start: bytes | None):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if start:
            half = len(start) // 2
            model, squares = recurrent.load(start[:half]), recurrent.load(start[half:])
        else:
            model = recurrent.new_model(vocabulary.model_counts)
            squares = recurrent.fresh_squares(model)
        seen = 0
        for batch in batches:
            for words, firsts in _token_chunks(batch.column(0)):
                recurrent.train(model, squares, vocabulary.find(words)[0], firsts)
                seen += len(words)
        if seen:
            data = recurrent.dump(model) + recurrent.dump(squares)
            yield pa.RecordBatch.from_arrays(
                [pa.array([seen], pa.int64()), pa.array([data], pa.binary())], names=["tokens", "model"]
            )

    return fit


def _average(group: pd.DataFrame) -> pd.DataFrame:
    total = group["tokens"].sum()
    mean = sum(np.frombuffer(m, "<f4") * (n / total) for n, m in zip(group["tokens"], group["model"], strict=True))
    return pd.DataFrame({"part": group["part"].iloc[:1], "tokens": [total], "model": [mean.astype("<f4").tobytes()]})


def fit_model(training: DataFrame, vocabulary: Vocabulary) -> recurrent.Model:
    """Train on the ``text`` of all rows of ``training`` (with ``doc_id``)."""
    spark = training.sparkSession
    first = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCUMENTS).select("text").coalesce(1)
    start = first.mapInArrow(_trainer(vocabulary, None), "tokens long, model binary").collect()
    if not start:
        return recurrent.new_model(vocabulary.model_counts)
    copies = training.select("text").mapInArrow(
        _trainer(vocabulary, bytes(start[0]["model"])), "tokens long, model binary"
    )
    copies = materialize(copies.withColumn("part", F.spark_partition_id()), scratch_path(spark, "model-copies"))
    parts = copies.agg(F.max("part")).first()[0] + 1
    while True:
        group = copies.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("part")
        copies = group.applyInPandas(_average, "part int, tokens long, model binary")
        parts = -(-parts // FAN_IN)
        if parts == 1:
            break
    whole = bytes(copies.first()["model"])
    return recurrent.load(whole[: len(whole) // 2])


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``), learning from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (sum
    of the smoothed unigram log10 probabilities) and ``score`` (the model's
    log10 probability of the whole text).  Null and empty texts hold only the
    end; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = materialize(token_counts(training), scratch_path(spark, "token-counts"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    vocabulary = Vocabulary(
        top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), total, distinct
    )
    weights = recurrent.dump(fit_model(training, vocabulary))
    base_scale = float(np.log10(total + 0.5 * (distinct + 1)))
    rare_scale = float(np.log10(vocabulary.rare_total + 0.5 * (vocabulary.rare_distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = recurrent.load(weights)
        for batch in batches:
            row = 0
            for words, firsts in _token_chunks(batch.column(1)):
                numbers, n = vocabulary.find(words)
                unigram = np.where(n >= 0, np.log10(np.maximum(n, 0) + 0.5), 0)
                rare = numbers == recurrent.RARE
                own = recurrent.log_likelihood(model, numbers, firsts) / np.log(10)
                own += np.where(rare, unigram - rare_scale, 0)
                other = n < 0
                per_text = [np.add.reduceat(x, firsts[:-1]) for x in (unigram - base_scale, own, (n > 0).astype(np.int64))]
                borders = np.concatenate([[0], np.cumsum(other)])[firsts].astype(np.int32)
                texts = len(firsts) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, texts),
                        batch.column(2).slice(row, texts),
                        pa.array(np.diff(firsts)),
                        *map(pa.array, per_text),
                        pa.ListArray.from_arrays(pa.array(borders), pa.array(words[other].view(np.int64))),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "base", "own", "known", "others"],
                )
                row += texts

    scored = docs.select("doc_id", "text", "held_out").mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, base double, own double, known long, others array<long>",
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), scratch_path(spark, "scores"))
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("more_known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("own") + more).alias("score"),
    )
