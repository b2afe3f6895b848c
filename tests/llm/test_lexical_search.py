"""Ranked search against the score computed for every pair.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kiln.llm import lexical_search

DOCS = "doc_id long, text string, n int, item_id int, score string"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=10):
    held = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for d, c in held:
            m = 10 + 90 * c.total() * n_docs // total if total else 0
            score = 0
            for t in set(terms(text)):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, math.inf if d is None else d, d))
        out |= {(item, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scores, key=lambda x: x[:2])[:top])}
    return out


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(6)
    words = [f"{w}{k}" for k in range(300) for w in ("the", "Éa")]
    chances = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(draw.choices(words, chances, k=draw.choice([3, 30, 300]))) for _ in range(400)]
    odd = [None, "", "!?\t", "THE0 the0-the0_éA0", "the0", texts[0], " ".join(draw.choices(words, k=60_000))]
    return [*enumerate(texts + odd), (5, texts[5]), (None, texts[6]), (None, None)]


def test_ranks_equal_brute_force(spark, docs, monkeypatch):
    items = {k: docs[k * 11][1] for k in range(12)} | {90: None, 91: "", 92: "no such words", 93: "the0", None: "the1 éa0"}
    rows = [(i, t, "x") for i, t in items.items()] + [(3, items[3], "x"), (93, "THE2", "x")]
    searches = spark.createDataFrame(rows, "item_id long, text string, rank string")
    items[93] = "the0 the2"
    table = spark.createDataFrame([(*d, 1, 2, "x") for d in docs], DOCS).repartition(3)
    want = ranked(docs, items)
    got = [tuple(r) for r in lexical_search.rank_documents(table, searches).collect()]
    assert len(got) == len(want) and set(got) == want
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 300)
    assert {tuple(r) for r in lexical_search.rank_documents(table, searches).collect()} == want


def test_reading_stops_before_the_end_of_long_lists():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.read = max(Counted.read, key.stop)
            return super().__getitem__(key)

    n = 100_000
    order = np.random.default_rng(1).permutation(n)
    parts = np.arange(n, 0, -1) * 3
    found, scores = lexical_search.best_documents([(order.view(Counted), parts)], np.arange(n), 10)
    assert (found == order[:10]).all() and (scores == parts[:10]).all()
    assert Counted.read < 1000


def test_empty_tables(spark, docs):
    table = spark.createDataFrame([(*d, 1, 2, "x") for d in docs[:5]], DOCS)
    none, some = (spark.createDataFrame(r, "item_id long, text string") for r in ([], [(1, "the0")]))
    assert lexical_search.rank_documents(table, none).count() == 0
    assert lexical_search.rank_documents(table.limit(0), some).count() == 0
