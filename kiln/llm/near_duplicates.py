"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct five-word shingles.  One hash per shingle
fills a fixed number of bins with their minima; each empty bin takes the value
of the first filled bin in a random order of its own (optimal densification).
Bands of bins give bucket keys.  Equal sets are collapsed to one node first.
In each bucket every node is paired with one centre only, the node that shares
most buckets with others, so pairs grow with the bucket and not with its
square.  Pairs count only if the full sets confirm them.  Two documents may be
alike though both differ from the centre; so in each bucket whose nodes are not
yet in one component, all pairs across components are compared as well.  That
is done on bit sketches, in blocks of limited size.  A sketch bounds how much
two sets differ from below, so it only rules out pairs that cannot be links.

Pages that share a long common part, but are no near duplicates, can fill a
bucket with very many nodes that no link joins.  Such a bucket is divided by the
rarest shingles of its nodes first: two sets that are alike enough always share
one of these, so no link is lost, and pages without links part at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.llm.words import gram_hashes, mix, text_slices, word_hashes
from kiln.session import materialize, scratch_path

SHINGLE_WORDS = 5
#: Texts hashed at once; small, because tasks hold their shingles beside them.
SLICE_BYTES = 1 << 18
BANDS = 64
BINS_PER_BAND = 6
#: Remainders of doc_ids told apart when texts are picked for confirmation; a power of two.
ID_SLOTS = 1 << 20
#: Bits of a set's sketch; a multiple of 64.
SKETCH_BITS = 2048
#: Nodes of a bucket on each side of one block of comparisons.
BLOCK = 1024
#: Nodes outside a bucket's largest component beyond which the bucket is divided by rare shingles.
CROWD = 4 * BLOCK
#: Remainders of shingle hashes whose nodes are counted to tell rare shingles; a power of two.
COUNT_SLOTS = 1 << 20
_BINS = BANDS * BINS_PER_BAND
_RNG = np.random.default_rng(11)
#: For each bin, its own random order of all bins.
_ORDER = np.argsort(_RNG.random((_BINS, _BINS)), axis=1).astype(np.int16)
_COEFFICIENTS = _RNG.integers(1, 2**63, (BANDS, BINS_PER_BAND), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    Texts of one to four words have one shingle, their whole word sequence;
    texts without words have none.
    """
    for _, data, offsets in text_slices(texts, SLICE_BYTES):
        words, firsts = word_hashes(data, offsets)
        grams = gram_hashes(words, SHINGLE_WORDS)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield gram_hashes(words[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash values of a non-empty sorted set, densified."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # sorted: a bin's first value is its minimum
    full = bins[first]
    out = np.zeros(_BINS, np.uint64)
    out[full] = shingles[first]
    if len(full) < _BINS:
        empty = np.setdiff1d(np.arange(_BINS), full, assume_unique=True)
        out[empty] = out[full[_ORDER[np.ix_(empty, full)].argmin(axis=1)]]
    return out


def _node(shingles: np.ndarray) -> int:
    """A key that is equal for equal sets."""
    return int(mix(shingles * np.uint64(5)).sum(dtype=np.uint64).astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """For each remainder of the hashes, whether an odd number of them has it.

    Two sketches differ in at most as many bits as their sets have unshared shingles.
    """
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    lengths = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat.view(np.int64)))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(_node(shingles))
            bands.append(
                mix((signature(shingles).reshape(BANDS, BINS_PER_BAND) * _COEFFICIENTS).sum(axis=1, dtype=np.uint64))
                if len(shingles)
                else np.zeros(0, np.uint64)
            )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(2),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()),
                _lists(bands),
            ],
            names=["doc_id", "text_key", "n_shingles", "node", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of the candidate nodes; where a doc_id is repeated with other texts, those are passed over."""
    for batch in batches:
        nodes, sets, sketches = [], [], []
        for node, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)), strict=True):
            if _node(shingles) == node:
                nodes.append(node)
                sets.append(shingles.view(np.int64))
                sketches.append(sketch(shingles))
        sizes = pa.array([len(x) for x in sets], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), _lists(sets), sizes, pa.array(sketches, pa.binary())],
            names=["node", "shingles", "n", "sketch"],
        )


def _possible_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pass over most rows of ``docs`` whose doc_id is not in ``wanted``, so that their texts are not shuffled.

    The table of id remainders has a fixed size; the join that follows is exact.
    """
    held = np.zeros(ID_SLOTS, bool)
    held[[row[0] for row in wanted.select(F.pmod("doc_id", F.lit(ID_SLOTS))).distinct().collect()]] = True

    def pass_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(held[ids & (ID_SLOTS - 1)]))

    return docs.where("doc_id IS NOT NULL").mapInArrow(pass_over, "doc_id long, text string")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets have a Jaccard similarity of ``percent`` or more."""
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    )
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * union).select("a", "b")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each node of ``sets`` that a set alike to it can share first: ``bucket``, ``node``.

    In any one order of all shingles, two sets of m and n with a similarity of p
    or more share one of the first m - pm + 1 of the one and n - pn + 1 of the
    other.  The order here goes from rare to frequent, by counts in a table of
    fixed size; shingles that share a place in it make the order less sharp, not wrong.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            seen += np.bincount(batch.column(0).flatten().to_numpy() & (COUNT_SLOTS - 1), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], names=["slot", "n"])

    counts = sets.select("shingles").mapInArrow(count, "slot long, n long")
    counted = counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNT_SLOTS, np.int64)
    frequency[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = shingles.values.to_numpy()
                often = frequency[values & (COUNT_SLOTS - 1)]
                first = np.lexsort((values, often))[: len(values) - (percent * len(values) + 99) // 100 + 1]
                shared = values[first[often[first] > 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared), pa.array(np.full(len(shared), node, np.int64))], names=["bucket", "node"]
                )

    return sets.select("node", "shingles").mapInArrow(choose, "bucket long, node long")


def _divided(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members with their components, and the buckets that hold several components."""
    placed = members.join(found, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    parts = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
    return placed, parts.where("size > main.n")


def _part_crowds(members: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``members`` with smaller buckets in place of those with over ``CROWD`` nodes outside their largest component.

    Any two nodes of such a bucket that may be a link meet in a smaller one.
    """
    spark = members.sparkSession
    _, divided = _divided(members, found)
    crowds = materialize(
        divided.where(F.col("size") - F.col("main.n") > CROWD).select("bucket"), scratch_path(spark, "minhash-crowds")
    )
    if crowds.isEmpty():
        return members
    nodes = members.join(crowds, "bucket", "left_semi").select("node").distinct()
    crowded = materialize(sets.join(nodes, "node", "left_semi"), scratch_path(spark, "minhash-crowd-sets"))
    rare = materialize(_rare_shingles(crowded, percent), scratch_path(spark, "minhash-rare-shingles"))
    shared = rare.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    smaller = rare.join(shared, "bucket", "left_semi")
    others = members.join(crowds, "bucket", "left_anti").select("bucket", "node")
    return materialize(others.union(smaller), scratch_path(spark, "minhash-buckets"))


def _blocks(members: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Deal the nodes of each bucket with several components to blocks of comparisons.

    Every node outside the bucket's largest component (``outer``) meets every
    node of the bucket in exactly one block.
    """
    placed, divided = _divided(members, found)
    divided = divided.select(
        "bucket",
        F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("rows"),
        F.ceil(F.col("size") / BLOCK).alias("columns"),
    )
    spot = F.xxhash64("node")
    row, column = F.pmod(spot, F.col("rows")), F.pmod(spot, F.col("columns"))
    inner = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("rows") - 1),
        lambda k: F.struct(k.alias("row"), column.alias("column"), F.lit(False).alias("outer")),
    )
    outer = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("columns") - 1),
        lambda k: F.struct(row.alias("row"), k.alias("column"), F.lit(True).alias("outer")),
    )
    places = F.when(F.col("component") == F.col("main"), inner).otherwise(F.concat(inner, outer))
    return (
        placed.join(divided, "bucket")
        .join(sets.select("node", "n", "sketch"), "node")
        .select("bucket", F.explode(places).alias("place"), "node", "component", "n", "sketch")
        .select("bucket", "place.*", "node", "component", "n", "sketch")
    )


def _possible_links(block: pa.RecordBatch, percent: int, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs across components that the sketches do not rule out, or only each outer node's nearest."""
    outer = block.column("outer").to_numpy(zero_copy_only=False)
    node, component, n = (block.column(name).to_numpy() for name in ("node", "component", "n"))
    bits = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
    a, b = np.flatnonzero(outer), np.flatnonzero(~outer)
    apart = np.zeros((len(a), len(b)), np.int64)
    for word in range(bits.shape[1]):
        apart += np.bitwise_count(bits[a, word][:, None] ^ bits[b, word])
    np.maximum(apart, np.abs(n[a][:, None] - n[b]), out=apart)
    # J >= p for sets of sizes m and n with d unshared shingles if and only if d (1 + p) <= (m + n) (1 - p).
    excess = (100 + percent) * apart - (100 - percent) * (n[a][:, None] + n[b])
    possible = (excess <= 0) & (component[a][:, None] != component[b])
    if nearest and len(b):
        best = np.where(possible, excess, 1).argmin(axis=1)
        rows = np.flatnonzero(possible[np.arange(len(a)), best])
        columns = best[rows]
    else:
        rows, columns = np.nonzero(possible)
    first, second = node[a[rows]], node[b[columns]]
    return np.minimum(first, second), np.maximum(first, second)


def _pairs_across(blocks: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may be links."""
    keys = ["bucket", "row", "column"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(block: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in _possible_links(block, percent, nearest)], names=["a", "b"]
            )

        held: list[pa.RecordBatch] = []  # the last block may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            if held:
                batch = pa.concat_batches([*held, batch])
            key = np.stack([batch.column(name).to_numpy() for name in keys])
            borders = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1)]
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                yield pairs(batch.slice(start, end - start))
            held = [batch.slice(borders[-1])]
        for block in held:
            yield pairs(block)

    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links), ``kept``
    (doc_id = component_id), ``group_key`` (equal within a group, different
    between groups, null where there is nothing to link) and ``text_key``.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without a doc_id cannot be named in a group: they stay on their own
    with a null component_id and are kept.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    prints = materialize(
        docs.withColumn("text_key", text_key()).mapInArrow(
            _fingerprints, "doc_id long, text_key long, n_shingles long, node long, bands array<long>"
        ),
        scratch_path(spark, "minhash"),
    )
    linkable = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    keys = linkable.join(nodes, ["node", "doc_id"], "left_semi").select("node", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keys.join(shared, "bucket").distinct(), scratch_path(spark, "minhash-buckets"))

    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    centres = (
        members.join(company, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node"))["node"].alias("centre"))
    )
    stars = (
        members.join(centres, "bucket")
        .where("node <> centre")
        .select(F.col("node").alias("a"), F.col("centre").alias("b"))
        .distinct()
    )
    wanted = materialize(nodes.join(company, "node", "left_semi"), scratch_path(spark, "minhash-candidates"))
    sets = materialize(
        _possible_rows(docs, wanted)
        .join(wanted, "doc_id")
        .select("node", "text")
        .mapInArrow(_sets, "node long, shingles array<long>, n long, sketch binary")
        .dropDuplicates(["node"]),
        scratch_path(spark, "minhash-sets"),
    )
    links = materialize(confirmed_links(stars, sets, percent), scratch_path(spark, "minhash-links"))

    found = connected_components(links)
    members = _part_crowds(members, sets, found, percent)
    nearest = True  # joins most components with few pairs, before all pairs that are left are confirmed
    while True:
        pairs = materialize(
            _pairs_across(_blocks(members, sets, found), percent, nearest), scratch_path(spark, "minhash-pairs")
        )
        if pairs.isEmpty():
            break
        more = materialize(confirmed_links(pairs, sets, percent), scratch_path(spark, "minhash-links"))
        joined = not more.isEmpty()
        if joined:
            links = links.union(more)
            found = connected_components(links)
        if not nearest:
            break
        nearest = joined

    groups = nodes.join(found, "node", "left").withColumn("group_key", F.coalesce("component", "node"))
    firsts = groups.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(firsts, "group_key").select("node", "group_key", "component_id")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (
        prints.select("doc_id", "text_key", "n_shingles", F.when(~alone, F.col("node")).alias("node"))
        .join(named, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
            "group_key",
            "text_key",
        )
    )


def text_key() -> Column:
    """Hash of the column ``text``, which tells rows with the same doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def one_per_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns: that of the smallest doc_id."""
    found = near_duplicates(docs, percent).where("kept")
    alone = found.where("group_key IS NULL").select("doc_id", "text_key")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    grouped = found.where("group_key IS NOT NULL").groupBy("group_key").agg(first).select("first.*")
    chosen = materialize(alone.union(grouped).distinct(), scratch_path(docs.sparkSession, "chosen"))
    keyed = docs.select(F.struct("*").alias("document"), "doc_id", text_key().alias("text_key"))
    same = (keyed["doc_id"].eqNullSafe(chosen["doc_id"])) & (keyed["text_key"] == chosen["text_key"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("document.*")
