"""Source mixes against their stated targets.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from kiln.llm import mixing

SCHEMA = "doc_id long, text string, source string, row string, block int, size int"


def corpus(seed=3, n=300):
    draw = random.Random(seed)
    out = []
    for k in range(n):
        size = draw.choice([0, 1, 7, 40, 300])
        source = draw.choice(["b"] * 8 + ["a", "é", "c c", "", None])
        out.append((k, " ".join(f"d{k}w{j}" for j in range(size)) or draw.choice([None, "", " \t "]), source, "x", 1, 9))
    out.append((n, "\n".join(f"d{n}w{j}" for j in range(20_000)), "a", "x", 1, 9))
    return out


def test_targets_share_what_is_above_the_limit():
    sizes = {"a": 100, "c": 1000, "b": 1000, None: 900}
    got = {s.name: s.target for s in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2)}
    # a stops at 200; the other 4300 words go to b, c and null by 2 : 1 : 5, where null stops at 1800.
    assert got == {"a": 200.0, None: 1800.0, "b": 2500 * 2 / 3, "c": 2500 / 3}
    assert mixing.source_targets({}, (1,), 1.5, 2) == []
    assert [s.target for s in mixing.source_targets({"a": 0}, (1,), 1.5, 2)] == [0.0]


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 5, 64, 1000):
        index = np.arange(n)
        got = mixing.permuted(index, np.full(n, n), np.full(n, 77, np.uint64))
        assert sorted(got) == list(range(n))
    other = mixing.permuted(np.arange(1000), np.full(1000, 1000), np.full(1000, 78, np.uint64))
    assert (other != got).mean() > 0.9


def test_shard_counts_are_random_and_use_up_the_quota():
    quota = np.array([5000, 300, 0, 1])
    counts = np.array(list(mixing.shard_counts(quota, 100, np.random.default_rng(1))))
    assert (counts.sum(axis=0) == quota).all()
    assert (counts.sum(axis=1)[:-1] == 100).all()
    assert 1.5 < counts[:40, 1].std() < 3.5 and counts[:40, 1].mean() > 4


def test_mix_meets_every_target(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, block_words=64)
    found = {r["doc_id"]: r for r in mixing.taken_words(mixed).collect()}
    sizes = {d: len(re.findall(mixing.WORD, t or "")) for d, t, *_ in rows}
    assert {d: r["size"] for d, r in found.items()} == sizes
    by_source = defaultdict(lambda: [0, 0, 0.0])
    for d, _, source, *_ in rows:
        by_source[source][0] += sizes[d]
        by_source[source][1] += found[d]["taken"]
        by_source[source][2] = found[d]["target"]
        assert found[d]["taken"] <= 2 * sizes[d]
    for source, (size, taken, target) in by_source.items():
        assert {found[d]["source_size"] for d, _, s, *_ in rows if s == source} == {size}
        assert abs(taken - target) <= 0.5
    assert abs(sum(t for _, _, t in by_source.values()) - 1.5 * sum(sizes.values())) < 1e-6

    again = mixing.taken_words(mixing.mix_sources(docs.orderBy(F.desc("doc_id")).repartition(5), block_words=64))
    assert {r["doc_id"]: r["taken"] for r in again.collect()} == {d: r["taken"] for d, r in found.items()}


def test_slots_hold_the_words_they_name(spark):
    docs = spark.createDataFrame(corpus(5, 60), SCHEMA)
    mixed = mixing.mix_sources(docs, block_words=64)
    texts = mixing.slot_texts(mixed, docs).collect()
    words = Counter(w for r in texts for w in r["text"].split(" "))
    taken = {r["doc_id"]: r["taken"] for r in mixing.taken_words(mixed).collect()}
    per_doc = Counter()
    for w, n in words.items():
        assert n <= 2
        per_doc[int(w[1 : w.index("w")])] += n
    assert per_doc == Counter({d: n for d, n in taken.items() if n})
    assert max(len(r["text"].split(" ")) for r in texts) == 64
    assert len({(r["shard"], r["slot"]) for r in texts}) == len(texts)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c", "s", "", 1, 1)] * 3 + [(None, "d e", None, "", 1, 1), (None, None, None, "", 1, 1)]
    found = mixing.taken_words(mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(r["size"] for r in found) == [0, 2, 3, 3, 3]
    assert sum(r["taken"] for r in found if r["doc_id"] == 1) == round(11 * 1.5 * 5 / 7)
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.taken_words(mixing.mix_sources(empty)).count() == 0
