"""Property tests: tokenizers against Python's splitting, and algebraic laws."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from kiln.operators import matrix as M
from kiln.operators import text as X

# Letters, marks, an emoji, and white space of several kinds (plain, tab,
# newline, no-break, ideographic), plus a zero-width space, which is not white space.
ALPHABET = ["a", "B", "é", "é", "ß", "1", ",", "😀", " ", " ", "\t", "\n", " ", "　", "​"]

texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join), min_size=1, max_size=40)


def _jvm_split(line: str) -> list[str]:
    """What a JVM ``String.split(" ")`` returns: trailing empty pieces dropped."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=5, deadline=None)
@given(texts)
def test_word_counts_sum_to_total(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value STRING")
    counted = sum(r["count"] for r in X.word_count(df, "value").collect())
    assert counted == X.total_words(df, "value").first()["total"] == sum(len(v.split()) for v in lines)
    chars = sum(r["count"] for r in X.char_count(df, "value").collect())
    assert chars == sum(1 for v in lines for ch in v if not ch.isspace())


cells = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=25
)


@settings(max_examples=5, deadline=None)
@given(cells)
def test_product_with_identity_keeps_matrix(spark, entries):
    rows = [("M", i, j, float(v)) for i, j, v in entries] + [("N", k, k, 1.0) for k in range(6)]
    df = spark.createDataFrame(rows, "tag STRING, i BIGINT, j BIGINT, v DOUBLE")
    m, n = M.split_tagged(df)
    got = {(r["i"], r["j"]): r["v"] for r in M.matrix_multiply(m, n).collect()}
    want = {}
    for i, j, v in entries:
        want[(i, j)] = want.get((i, j), 0.0) + v
    assert got == {k: v for k, v in want.items() if v != 0}
