"""Pack tokenized documents into fixed-length training sequences.

Only the number of pieces of each length matters for packing, and there are at
most as many lengths as a sequence has tokens.  So the plan is made on that
histogram: a bin stands for all sequences filled with the same lengths, and a
single exchange acts on all of them at once.  Best-fit decreasing gives the
start; a local search then exchanges one piece for one, two for one, or moves
a piece between underfull bins, always so that the sum of squared fills grows,
until bins run empty or no exchange helps.  The plan's size does not depend on
the number of documents, and each piece finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kiln.llm.ranks import stored_parts, with_rank
from kiln.llm.tokens import default_ranks, token_ids

END_OF_DOCUMENT = 2

Bin = tuple[int, ...]


def tokenized_pieces(docs: DataFrame, capacity: int, ranks_path: str) -> DataFrame:
    """Token pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document is its ids and one closing id 2.  Only documents longer than
    ``capacity`` are cut; all their pieces but the first are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(ranks_path)
        for batch in batches:
            doc, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                head = len(ids) % capacity or capacity
                for k, end in enumerate(range(head, len(ids) + 1, capacity)):
                    begin = max(0, end - capacity) if k else 0
                    doc.append(row)
                    piece.append(k)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(ids[begin:end].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_bins(counts: dict[int, int], capacity: int) -> Counter[Bin]:
    """Best-fit decreasing over a histogram of lengths: bins and how many of each."""
    by_room: dict[int, Counter[Bin]] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                fit = min(capacity // length, left)
                made = left // fit
                by_room[capacity - fit * length][(length,) * fit] += made
                left -= made * fit
                continue
            bins, number = by_room[room].popitem()
            used = min(number, left)
            if number > used:
                by_room[room][bins] += number - used
            if not by_room[room]:
                del by_room[room]
            by_room[room - length][(*bins, length)] += used
            left -= used
    return sum(by_room.values(), Counter())


def improve_bins(bins: Counter[Bin], capacity: int) -> Counter[Bin]:
    """Exchange pieces between underfull bins while the sum of squared fills grows.

    The fullest open bin is served first.  It gets the exchange that fills it
    most and is closed when none is left.
    """
    done = Counter({b: n for b, n in bins.items() if sum(b) == capacity})
    open_bins = Counter({b: n for b, n in bins.items() if sum(b) < capacity})
    holders: dict[int, set[Bin]] = defaultdict(set)
    lengths = 0  # bit n is set if an open bin holds a piece of length n
    queue = [(-sum(b), b) for b in open_bins]
    heapq.heapify(queue)

    def add(b: Bin, n: int) -> None:
        nonlocal lengths
        if not b or not n:
            return
        if sum(b) == capacity:
            done[b] += n
            return
        if b not in open_bins:
            heapq.heappush(queue, (-sum(b), b))
            for x in set(b):
                holders[x].add(b)
                lengths |= 1 << x
        open_bins[b] += n

    def take(b: Bin, n: int) -> None:
        nonlocal lengths
        open_bins[b] -= n
        if not open_bins[b]:
            del open_bins[b]
            for x in set(b):
                holders[x].discard(b)
                if not holders[x]:
                    lengths &= ~(1 << x)

    for b in open_bins:
        for x in set(b):
            holders[x].add(b)
            lengths |= 1 << x
    while queue:
        _, b = heapq.heappop(queue)
        if not (n := open_bins[b]):
            del open_bins[b]
            continue
        take(b, n)
        gap = capacity - sum(b)
        best = (0, 0, ())
        for out in [(), *((x,) for x in set(b)), *set(combinations(b, 2))]:
            given = sum(out)
            found = (lengths & ((1 << (given + gap + 1)) - 1)).bit_length() - 1
            if found - given > best[0]:
                best = (found - given, found, out)
        gain, found, out = best
        if not gain:
            done[b] += n
            continue
        other = next(iter(holders[found]))
        number = min(n, open_bins[other])
        take(other, number)
        fuller, rest = list(b), list(other)
        rest.remove(found)
        for x in out:
            fuller.remove(x)
        add(b, n - number)
        add(tuple(sorted((*fuller, found), reverse=True)), number)
        add(tuple(sorted((*rest, *out), reverse=True)), number)
    return done


def places(bins: Counter[Bin]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset) in order of rank."""
    out: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: Counter[int] = Counter()
    sequence = 0
    for b, number in sorted(bins.items(), reverse=True):
        offset = 0
        for length in b:
            out[length].append((ranks[length], sequence, offset))
            ranks[length] += number
            offset += length
        sequence += number
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def pack(docs: DataFrame, capacity: int = 1024, ranks_path: str | None = None) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there, without gaps).  Null and empty texts hold only
    the closing id; repeated rows are packed as often as they occur.
    """
    pieces = stored_parts(tokenized_pieces(docs, capacity, ranks_path or default_ranks()), "pieces")
    # At most ``capacity`` rows: one for each length.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    where = places(improve_bins(best_fit_bins(counts, capacity), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            length, rank = (table[c].to_numpy() for c in ("length", "rank"))
            spot = np.zeros((len(length), 2), np.int64)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                slots = where[int(n)]
                slot = slots[np.searchsorted(slots[:, 0], rank[rows], side="right") - 1]
                spot[rows, 0] = slot[:, 1] + rank[rows] - slot[:, 0]
                spot[rows, 1] = slot[:, 2]
            out = table.drop_columns(["rank"]).append_column("sequence_id", pa.array(spot[:, 0]))
            yield from out.append_column("offset", pa.array(spot[:, 1])).to_batches()

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return with_rank(pieces, "length", "rank").select(*columns, "rank").mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
