"""Ranked lexical search that reads impact-sorted lists only as far as needed.

Every task holds a stretch of the documents as lists per term, highest
contribution first.  A search reads its terms' lists from the top in steps and
keeps a lower and an upper bound of every document's score: what was read of
it, and that plus the next unread contribution of each term not yet seen in
it.  It ends when every document that may still belong to the best has both
bounds equal, which also settles ties.  The best of all stretches are then
ranked together.  Term statistics come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.words import HashLookup, text_slices, word_hashes
from kiln.session import materialize, scratch_path

#: Documents returned for each search.
TOP = 10
#: Pairs of search and term that are searched together, about; more searches take further turns.
BLOCK_TERMS = 2_000_000
#: Documents, and list entries, searched as one stretch in a task.
STRETCH_DOCS, STRETCH_ENTRIES = 16_384, 4_000_000
#: List entries read in the first step; each step reads twice as many as the last.
_FIRST_READ = 64

#: Terms are made of ASCII letters and digits and all other Unicode characters.
_IN_TERM = np.ones(256, dtype=bool)
_IN_TERM[:128] = [chr(b).isalnum() for b in range(128)]

_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct term hashes of each search text."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            hashes, firsts = word_hashes(data, offsets, _IN_TERM)
            ids = batch.column(0).slice(first, len(offsets) - 1)
            owner = np.repeat(np.arange(len(ids)), np.diff(firsts))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


def _index(known: np.ndarray):
    """Function from documents to their term total and the counts of the ``known`` terms."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = HashLookup(known)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, firsts = word_hashes(data, offsets, _IN_TERM)
                rows = len(offsets) - 1
                at, term = lookup.find(hashes)
                owner = np.searchsorted(firsts, at, side="right") - 1
                keys, counts = np.unique(owner * np.int64(len(known)) + term, return_counts=True)
                owner, term = np.divmod(keys, max(len(known), 1))
                lists = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows),
                        pa.array(np.diff(firsts).astype(np.int64)),
                        pa.ListArray.from_arrays(lists, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return index


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents by summed contribution above 0, ties by smaller id, and their scores.

    ``lists`` holds for each term the documents (indexes into ``ids``) and
    their contributions, highest first.
    """
    lists = [x for x in lists if len(x[0])]
    low = np.zeros(len(ids), np.int64)
    unseen = np.ones((len(lists), len(ids)), bool)
    at, step = 0, _FIRST_READ
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for k, (docs, parts) in enumerate(lists):
            read = docs[at : at + step]
            low[read] += parts[at : at + step]
            unseen[k, read] = False
            if at + step < len(docs):
                ahead[k] = parts[at + step]
        at, step = at + step, step * 2
        floor = max(np.partition(low, -top)[-top], 1) if len(low) > top else 1
        # Only documents that could reach the floor if all unread terms were theirs.
        open_docs = np.flatnonzero(low + ahead.sum() >= floor)
        rest = np.flatnonzero(ahead)
        high = low[open_docs] + ahead[rest] @ unseen[np.ix_(rest, open_docs)]
        open_docs, high = open_docs[high >= floor], high[high >= floor]
        if (high == low[open_docs]).all():
            order = np.lexsort((ids[open_docs], -high))[:top]
            return open_docs[order], high[order]


def _search(items: np.ndarray, firsts: np.ndarray, terms: np.ndarray, weights: np.ndarray, docs: int, total: int, top: int):
    """Function from indexed documents to the best of each stretch for every item.

    Item k has the terms ``terms[firsts[k]:firsts[k + 1]]``.
    """

    def best_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        doc_ids = table["doc_id"].combine_chunks()
        ids = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        lengths = table["n"].to_numpy()
        held = table["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
        term = held.flatten().to_numpy()
        count = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        damping = 10 + 90 * lengths * docs // max(total, 1)
        part = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[owner]))
        order = np.lexsort((-part, term))
        owner, part = owner[order], part[order]
        begin = np.searchsorted(term[order], np.arange(len(weights) + 1))
        found = []
        for k in range(len(items)):
            of_item = terms[firsts[k] : firsts[k + 1]]
            lists = [(owner[begin[t] : begin[t + 1]], part[begin[t] : begin[t + 1]]) for t in of_item if weights[t]]
            places, scores = best_documents(lists, ids, top)
            found.append((np.full(len(places), items[k]), places, scores))
        item, place, score = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int64)), doc_ids.take(pa.array(place.astype(np.int64))), pa.array(score)],
            ["item", "doc_id", "score"],
        )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, entries = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            entries += len(batch.column(2).flatten())
            if rows >= STRETCH_DOCS or entries >= STRETCH_ENTRIES:
                yield best_of(waiting)
                waiting, rows, entries = [], 0, 0
        if rows:
            yield best_of(waiting)

    return search


def _search_block(spark: SparkSession, docs: DataFrame, searches: DataFrame, top: int) -> DataFrame:
    """Rank all ``docs`` for the ``searches`` (``item_id``, ``terms``) of one block."""
    rows = searches.collect()
    known, terms = np.unique(
        np.concatenate([np.asarray(r["terms"], np.int64) for r in rows]).view(np.uint64), return_inverse=True
    )
    firsts = np.cumsum([0, *(len(r["terms"]) for r in rows)])
    postings = materialize(docs.select("doc_id", "text").mapInArrow(_index(known), _POSTINGS), scratch_path(spark, "postings"))
    n_docs, total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    frequency = np.zeros(len(known))
    frequency[held["term"].to_numpy(int)] = held["count"].to_numpy()
    weights = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], "item long, item_id long")
    found = postings.mapInArrow(
        _search(np.arange(len(rows)), firsts, terms, weights, n_docs, total, top), "item long, doc_id long, score long"
    )
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = found.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, searches: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring ``docs`` (``doc_id``, ``text``) for each of ``searches`` (``item_id``, ``text``).

    A document's score adds up, over the distinct terms of the search, the
    term's weight times a saturated count that long documents reach later.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by smaller ``doc_id``.  Only scores above 0 are returned.

    Null and empty texts have no terms: such documents are never found, such
    searches find nothing.  A null ``doc_id`` ranks behind others of equal
    score.  Repeated documents are ranked each; searches with the same
    ``item_id``, null included, are one search for all their terms.  Other
    columns are not looked at.  Searches are taken in blocks of bounded size,
    each against all documents.
    """
    spark = docs.sparkSession
    items = materialize(
        searches.select("item_id", "text")
        .mapInArrow(_item_terms, "item_id long, term long")
        .groupBy("item_id")
        .agg(F.collect_set("term").alias("terms")),
        scratch_path(spark, "search-terms"),
    )
    pairs = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-pairs // BLOCK_TERMS)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        if blocks == 1:
            return _search_block(spark, docs, part, top)
        if not part.isEmpty():
            out = out.union(_search_block(spark, docs, part, top))
    return out
