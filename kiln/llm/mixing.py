"""A training mix that draws its sources in stated proportions.

The documents of a source, in an order given by a hash, form one long run of
words, which is cut into blocks of fixed length.  The mix is a row of slots,
dealt over output shards.  How many slots of a shard each source gets is a
multinomial draw; the k-th slot of a source takes the block to which a
pseudorandom permutation of the source's blocks maps k.  A source that is
taken more than once runs through all its blocks before any comes again, each
time in another order.  Slots and blocks meet in one join on the block's
index, so no source gathers in one task however large it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.words import mix
from kiln.session import materialize, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block.
BLOCK_WORDS = 256
#: Slots in an output shard, and shards whose source counts one task draws.
SHARD_SLOTS, TASK_SHARDS = 1024, 64
#: Documents of a source that are numbered together, about.
_PART_ROWS = 10_000

_SLOTS = "shard long, slot int, source_no int, block long, take int"


@dataclass(frozen=True)
class Source:
    """One source of a mix: its words, the words wanted of it, and its place among the sources."""

    name: str | None
    number: int
    size: int
    target: float


def source_targets(sizes: dict, weights: Sequence[float], share: float, repeats: float) -> list[Source]:
    """Divide ``share`` times all words over the sources by weight.

    Sources are taken by name in code point order, null last, and ``weights``
    repeat.  A target stops at ``repeats`` times the source's words; what is
    above goes to the others by weight, until none is above.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), set(names), {}
    while open_names:
        total = sum(weight[name] for name in names if name in open_names)
        full = [name for name in names if name in open_names and left * weight[name] / total > repeats * sizes[name]]
        if not full:
            targets |= {name: left * weight[name] / total for name in open_names}
            break
        for name in full:
            targets[name] = float(repeats * sizes[name])
        left -= sum(targets[name] for name in full)
        open_names -= set(full)
    return [Source(name, k, sizes[name], targets[name]) for k, name in enumerate(names)]


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` below its ``count`` to another such index, one to one for equal ``key`` and ``count``.

    A Feistel network shuffles the next larger power of four; values that fall
    outside are mapped again until they fall inside.
    """
    half = np.array([max(int(n - 1).bit_length() + 1, 2) // 2 for n in np.unique(count)], np.uint64)
    half = half[np.searchsorted(np.unique(count), count)]
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] + np.uint64(turn << 56)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= count[todo].astype(np.uint64)]
    return out.astype(np.int64)


def shard_counts(quota: np.ndarray, slots: int, draw: np.random.Generator) -> Iterator[np.ndarray]:
    """Deal ``quota`` slots of each source over shards of ``slots`` slots.

    Each shard's counts are a multinomial draw with the chances that the slots
    still to be dealt give; a source without slots left is passed over.
    """
    left = quota.copy()
    while left.sum():
        counts = np.zeros_like(left)
        while counts.sum() < slots and left.sum():
            need = min(slots - counts.sum(), left.sum())
            drawn = np.minimum(draw.multinomial(need, left / left.sum()), left)
            counts += drawn
            left -= drawn
        yield counts


def _slot_batches(sources: list[Source], block_words: int, seed: int, tasks: int):
    """Function from task numbers to slots: shard, slot, source, block, and words to take of the block."""
    sizes = np.array([s.size for s in sources], np.int64)
    wanted = np.array([round(s.target) for s in sources], np.int64)
    full, blocks = sizes // block_words, -(-sizes // block_words)
    rounds, rest = np.divmod(wanted, np.maximum(sizes, 1))
    # Slots per source; the last one takes only the words that the target still lacks.
    slots = rounds * blocks + -(-rest // block_words)
    last_take = np.where(rest % block_words, rest % block_words, block_words)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.column(0).to_pylist():
                draw = np.random.default_rng([seed, task])
                at = slots * task // tasks
                quota = slots * (task + 1) // tasks - at
                for k, counts in enumerate(shard_counts(quota, SHARD_SLOTS, draw)):
                    source = np.repeat(np.arange(len(counts)), counts)
                    turn = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + at[source]
                    at = at + counts
                    pass_no, index = np.divmod(turn, blocks[source])
                    # The words after a source's last full block come at the end of each pass.
                    inner = np.flatnonzero(index < full[source])
                    key = mix((source[inner] << 32 | pass_no[inner]).astype(np.uint64) + np.uint64(seed))
                    index[inner] = permuted(index[inner], full[source[inner]], key)
                    take = np.where(turn == slots[source] - 1, last_take[source], block_words)
                    order = draw.permutation(len(source))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(source), (task << 20) + k)),
                            pa.array(np.arange(len(source), dtype=np.int32)),
                            pa.array(source[order].astype(np.int32)),
                            pa.array(index[order]),
                            pa.array(take[order].astype(np.int32)),
                        ],
                        ["shard", "slot", "source_no", "block", "take"],
                    )

    return deal, int(slots.sum())


@dataclass(frozen=True)
class Mix:
    """A drawn mix.

    ``documents``: one row per input row with ``row`` (its number), ``doc_id``, ``source``, ``size`` (words).
    ``pieces``: the mix itself, one row per stretch of a document in a slot: ``shard`` (not gapless), ``slot``,
    ``place`` (words before it in the slot), ``row``, ``doc_id``, ``first_word`` (from 0) and ``n_words``.
    ``sources``: the sources with their sizes and targets.
    """

    documents: DataFrame
    pieces: DataFrame
    sources: list[Source]


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 1,
) -> Mix:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) so that every source meets its target to the word.

    The mix holds ``share`` times all words, divided as ``source_targets``
    says; no word is taken more than ``repeats`` times.  Equal tables give
    equal mixes, whatever the order of their rows.  The list of sources, one
    row each, passes through the driver; documents never do.

    Null and empty texts have no words and no pieces.  Rows without a source
    form a source of their own.  Repeated rows are documents of their own.
    Very long texts fill many blocks.  Other columns are not looked at, and
    an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    rows = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("order"),
        ),
        scratch_path(spark, "mix-documents"),
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources = source_targets({t["source"]: t["size"] for t in totals}, weights, share, repeats)

    deal, n_slots = _slot_batches(sources, block_words, seed, 1)
    tasks = -(-n_slots // (SHARD_SLOTS * TASK_SHARDS)) or 1
    deal, _ = _slot_batches(sources, block_words, seed, tasks)
    slots = spark.range(tasks, numPartitions=min(tasks, 100_000)).mapInArrow(deal, _SLOTS)

    numbers = spark.createDataFrame([(s.name, s.number) for s in sources], "source string, source_no int")
    # Parts are ranges of the ordering hash, so that their number does not change the order.
    bits = max(max((t["rows"] for t in totals), default=0) // _PART_ROWS, 1).bit_length()
    placed = (
        rows.where("size > 0")
        .join(numbers, rows["source"].eqNullSafe(numbers["source"]))
        .select("row", "doc_id", "source_no", "size", "order", F.shiftright("order", 64 - bits).alias("part"))
    )
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("source_no", "part")
        .agg(F.sum("size").alias("size"))
        .select("source_no", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("source_no", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    block = F.col("block")
    start = F.greatest(F.col("begin"), block * block_words)
    pieces = (
        placed.withColumn("end", F.sum("size").over(within))
        .join(before, ["source_no", "part"])
        .withColumn("end", F.col("end") + F.col("before"))
        .withColumn("begin", F.col("end") - F.col("size"))
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
        .select(
            "source_no",
            "block",
            "row",
            "doc_id",
            (start - F.col("begin")).alias("first_word"),
            (start - block * block_words).cast("int").alias("place"),
            (F.least("end", (block + 1) * block_words) - start).cast("int").alias("n_words"),
        )
    )
    # The planner takes the slots for as few as the tasks that make them, and would broadcast them.
    mixed = (
        slots.hint("merge")
        .join(pieces, ["source_no", "block"])
        .where("place < take")
        .select(
            "shard",
            "slot",
            "place",
            "row",
            "doc_id",
            "first_word",
            F.least("n_words", F.col("take") - F.col("place")).alias("n_words"),
        )
    )
    return Mix(rows.drop("order"), mixed, sources)


def slot_texts(mixed: Mix, docs: DataFrame) -> DataFrame:
    """The text of every slot of the mix: ``shard``, ``slot``, ``text`` with single spaces between words.

    ``docs`` is the table that was mixed; its ``doc_id`` values must be unique.
    """
    piece = F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), F.col("first_word") + 1, F.col("n_words"))
    return (
        mixed.pieces.join(docs.select("doc_id", "text"), "doc_id")
        .select("shard", "slot", F.struct("place", F.array_join(piece, " ").alias("text")).alias("piece"))
        .groupBy("shard", "slot")
        .agg(F.array_join(F.sort_array(F.collect_list("piece"))["text"], " ").alias("text"))
    )


def taken_words(mixed: Mix) -> DataFrame:
    """How much of every document a mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken`` (words in the mix, repeats counted), one row per input row.
    """
    spark = mixed.documents.sparkSession
    targets = spark.createDataFrame(
        [(s.name, s.size, float(s.target)) for s in mixed.sources], "source string, source_size long, target double"
    )
    taken = mixed.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    docs = mixed.documents
    return (
        docs.join(targets, docs["source"].eqNullSafe(targets["source"]))
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
