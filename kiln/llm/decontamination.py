"""Find training documents that contain benchmark items, also edited ones.

Three-word runs of the benchmark that are improbable in the corpus are seeds.
A document that holds a seed is aligned with the seed's item by the
Smith-Waterman algorithm over words, around the place of the seed.  The
benchmark is the query set: it is worked through in blocks of bounded size,
each compared with all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.words import HashLookup, gram_hashes, text_slices, word_hashes
from kiln.session import materialize, scratch_path

SEED_WORDS = 3
#: A seed is rare if the product of its words' shares of the corpus is at most this, ...
RARE = 1e-9
#: ... or if chance alone would put it into the whole corpus at most this often.
CHANCE = 0.1
#: Seeds kept for each item even if none is rare.
LEAST_SEEDS = 8
#: Benchmark text in one block, which every task holds in memory.
BLOCK_BYTES = 8 << 20
#: Score of an equal word, and cost of a replaced, added or missing one.
MATCH, COST = 2, 1


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Best Smith-Waterman score of any part of ``item`` in any part of ``passage``."""
    steps = np.arange(len(passage) + 1) * COST
    row = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        up = np.maximum(row - COST, 0)
        up[1:] = np.maximum(up[1:], row[:-1] + np.where(passage == word, MATCH, -COST))
        row = np.maximum.accumulate(up + steps) - steps  # words added to the passage
        best = max(best, int(row.max()))
    return best


def _words(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, firsts = word_hashes(data, offsets)
        out += [words[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return out


def _word_counts(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, float]:
    """How often each of ``words`` (sorted, distinct) occurs in the corpus, and the number of all its words."""
    lookup = HashLookup(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                hashes, _ = word_hashes(data, offsets)
                counts[:-1] += np.bincount(lookup.find(hashes)[1], minlength=len(words))
                counts[-1] += len(hashes)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["word", "n"])

    totals = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(words) + 1)
    for row in totals.collect():  # at most one row per word of the block
        counts[row["word"]] = row["n"]
    return counts[:-1], max(counts[-1], 1)


def _seeds(items: list[np.ndarray], docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, item and place of each seed, sorted by hash.

    Runs with a word that the corpus lacks cannot occur there and are no seeds.
    """
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
    counts, total = _word_counts(docs, vocabulary)
    shares = np.where(counts > 0, np.log10(np.maximum(counts, 1) / total), np.inf)
    rare = np.log10(max(RARE, CHANCE / total))
    hashes, owners, places = [], [], []
    for number, words in enumerate(items):
        grams = gram_hashes(words, SEED_WORDS)
        if not len(grams):
            continue
        share = shares[np.searchsorted(vocabulary, words)]
        share = sum(share[k : k + len(grams)] for k in range(SEED_WORDS))
        limit = max(rare, np.sort(share)[min(LEAST_SEEDS, len(share)) - 1])
        at = np.flatnonzero((share <= limit) & (share < np.inf))
        hashes.append(grams[at])
        owners.append(np.full(len(at), number))
        places.append(at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, owners, places = map(np.concatenate, (hashes, owners, places))
    order = np.argsort(hashes, kind="stable")
    return hashes[order], owners[order], places[order]


def _leaks_in_block(docs: DataFrame, block: list, least: float) -> DataFrame:
    items = _words([row["text"] for row in block])
    ids = [row["item_id"] for row in block]
    hashes, owners, places = _seeds(items, docs)
    lookup = HashLookup(hashes)
    first = np.append(np.searchsorted(hashes, lookup.values), len(hashes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, data, offsets in text_slices(batch.column(1)):
                words, firsts = word_hashes(data, offsets)
                at, seed = lookup.find(gram_hashes(words, SEED_WORDS))
                doc = np.searchsorted(firsts, at, side="right") - 1
                inside = at + SEED_WORDS <= firsts[doc + 1]
                starts = defaultdict(list)  # (document, item) -> where the item would start in it
                for d, p, s in zip(doc[inside].tolist(), at[inside].tolist(), seed[inside].tolist(), strict=True):
                    for k in range(first[s], first[s + 1]):
                        starts[d, int(owners[k])].append(p - int(places[k]))
                for (d, i), begins in starts.items():
                    score, item, covered = 0.0, items[i], None
                    for begin in sorted(begins):  # below 0 where the text starts inside the item
                        if covered is not None and begin <= covered:
                            continue
                        low = max(begin - len(item) // 2, firsts[d])
                        covered = begin + len(item) // 2
                        passage = words[low : min(covered + 2 * len(item), firsts[d + 1])]
                        score = max(score, alignment_score(item, passage) / (MATCH * len(item)))
                    if score >= least:
                        found.append((start + d, ids[i], score))
            rows, item_ids, scores = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(item_ids, pa.int64()),
                    pa.array(scores, pa.float64()),
                ],
                names=["doc_id", "item_id", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, score double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item, with the alignment's ``score``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``.  A score is the share of the best possible alignment score of
    the item: 1 for an exact copy; pairs under ``least`` are left out.  Returns
    ``doc_id``, ``item_id``, ``score``, one row per document and item found;
    repeated rows are reported as often as they occur.  Null texts and items
    of fewer than three words match nothing.  Very long texts are searched
    whole.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_leaks_in_block(docs, items.where(block == k).collect(), least) for k in range(blocks)]
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    row_key = F.xxhash64("doc_id", "text")
    leaks = benchmark_leaks(docs.select(row_key.alias("doc_id"), "text"), benchmark, least)
    leaks = materialize(leaks.select(F.col("doc_id").alias("leak")).distinct(), scratch_path(docs.sparkSession, "leaks"))
    return docs.join(leaks, row_key == F.col("leak"), "left_anti")
