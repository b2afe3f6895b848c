"""Text, matrix and friend-list operators: fixture cases, edge cases and SQL statements."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from kiln.functions import parse as P
from kiln.operators import matrix as M
from kiln.operators import text as X
from kiln.plans import friends as FR
from kiln.plans import matrix as MP
from tests.helpers import assert_same_rows


def _lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_word_count_fixture_and_total(spark):
    df = _lines(spark, "Deer Bear River", "Car Car River", "Deer Car River")
    got = {r["word"]: r["count"] for r in X.word_count(df, "value").collect()}
    assert got == {"Bear": 1, "Car": 3, "Deer": 2, "River": 3}
    assert X.total_words(df, "value").first()["total"] == 9


def test_char_count_fixture(spark):
    df = _lines(spark, "Dear Bear River", "Car  Car  River", "Dear Car Bear")
    got = {r["ch"]: r["count"] for r in X.char_count(df, "value").collect()}
    assert got == {"B": 2, "C": 3, "D": 2, "R": 2, "a": 7, "e": 6, "i": 2, "r": 9, "v": 2}


def test_char_count_code_points(spark):
    # An emoji outside the basic plane is one code point; e + combining accent is two.
    df = _lines(spark, "a\U0001F600 é\t")
    got = {r["ch"]: r["count"] for r in X.char_count(df, "value").collect()}
    assert got == {"a": 1, "\U0001F600": 1, "e": 1, "́": 1}


def test_parity_fixture_and_odd_tokens(spark):
    df = _lines(spark, *[str(i) for i in range(1, 11)], "07", " 7", "-3", "0", "x7", "3.5", "")
    tokens = X.integer_tokens(df, "value")
    got = {r["number"]: (r["parity"], r["count"]) for r in X.parity_count(tokens).collect()}
    assert got[7] == ("odd", 3) and got[-3] == ("odd", 1) and got[0] == ("even", 1)
    assert got[10] == ("even", 1) and len(got) == 12
    assert {r["token"] for r in X.rejected_tokens(tokens).collect()} == {"x7", "3.5"}


def test_secondary_sort_fixture(spark):
    # Name lines made up for the test.
    df = spark.createDataFrame(
        [("names", "juno", "orvel"), ("names", "juno", "tamsin"), ("names", "lumi", "dara"),
         ("names", "lumi", "dalen"), ("Names", "lumi", "b"), ("names", "lumi", "dara"), ("names", "solo", None)],
        "k1 STRING, k2 STRING, value STRING",
    )
    got = {(r["k1"], r["k2"]): r["values"] for r in X.secondary_sort(df, ["k1", "k2"], "value").collect()}
    assert got == {("names", "juno"): ["orvel", "tamsin"], ("names", "lumi"): ["dalen", "dara", "dara"],
                   ("Names", "lumi"): ["b"], ("names", "solo"): []}


def test_inverted_index_keeps_repeats(spark):
    df = _lines(spark, "d2 a b a", "d1 a", "d3", "d1 c")
    got = {r["term"]: r["doc_ids"] for r in X.inverted_index(df, "value").collect()}
    assert got == {"a": ["d1", "d2", "d2"], "b": ["d2"], "c": ["d1"]}


def test_words_per_row_examples(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "é1ß"), (3, "x-y z"), (4, None), (5, ""), (6, "end.a")], "id INT, t STRING")
    got = {r["id"]: r["n_words"] for r in X.words_per_row(df, "t", ["id"]).collect()}
    assert got == {1: 2, 2: 1, 3: 3, 4: 0, 5: 0, 6: 2}


def test_words_per_row_matches_python(spark, root_small):
    emp = spark.read.parquet(f"{root_small}/employees.parquet")
    got = sorted((r["emp_id"], r["updated_at"], r["n_words"]) for r in X.words_per_row(emp, "all_lines", ["emp_id", "updated_at"]).collect())
    want = sorted((r["emp_id"], r["updated_at"], len(re.findall(r"[^\W_]+", r["all_lines"] or ""))) for r in emp.collect())
    assert got == want


def test_matrix_fixture_and_laws(spark):
    cells = [("M", 0, 0, 1.0), ("M", 0, 1, 2.0), ("M", 0, 2, 3.0), ("M", 1, 0, 4.0), ("M", 1, 1, 5.0), ("M", 1, 2, 6.0),
             ("N", 0, 0, 1.0), ("N", 0, 1, 2.0), ("N", 1, 0, 3.0), ("N", 1, 1, 4.0), ("N", 2, 0, 5.0), ("N", 2, 1, 6.0)]
    df = spark.createDataFrame(cells, "tag STRING, i BIGINT, j BIGINT, v DOUBLE")
    m, n = M.split_tagged(df)
    got = {(r["i"], r["j"]): r["v"] for r in M.matrix_multiply(m, n).collect()}
    assert got == {(0, 0): 22.0, (0, 1): 28.0, (1, 0): 49.0, (1, 1): 64.0}
    # Repeated cells add up; cancelling products are omitted; inner index over 99 counts.
    extra = spark.createDataFrame([("M", 5, 150, 2.0), ("M", 5, 150, 1.0), ("N", 150, 9, 1.0),
                                   ("M", 6, 1, 1.0), ("M", 6, 2, -1.0), ("N", 1, 7, 1.0), ("N", 2, 7, 1.0)], df.schema)
    m2, n2 = M.split_tagged(extra)
    got2 = {(r["i"], r["j"]): r["v"] for r in M.matrix_multiply(m2, n2).collect()}
    assert got2 == {(5, 9): 3.0}


def test_matrix_rejects_unknown_tag(spark):
    df = spark.createDataFrame([("M", 0, 0, 1.0), ("Q", 0, 0, 1.0)], "tag STRING, i BIGINT, j BIGINT, v DOUBLE")
    with pytest.raises(ValueError, match="unknown matrix tag"):
        M.split_tagged(df)


def test_money_and_integer_parsing(spark):
    df = spark.createDataFrame([("$957.70",), ("$1,204.55",), (" 957.70 ",), ("n/a",), ("",), (None,), ("12,34",), ("7.",)], "m STRING")
    got = [r[0] for r in df.select(P.parse_money("m").cast("string")).collect()]
    assert got == ["957.70", "1204.55", "957.70", None, None, None, None, "7.00"]
    ints = spark.createDataFrame([(" 42 ",), ("-29",), ("99999999999",), ("thirty",), ("",), (None,), ("99999999999999999999",)], "a STRING")
    assert [r[0] for r in ints.select(P.parse_long("a")).collect()] == [42, -29, 99999999999, None, None, None, None]


def test_parse_id_list(spark):
    df = spark.createDataFrame([("3,1, 2,1,",), ("",)], "s STRING")
    assert [r[0] for r in df.select(F.array_sort(P.parse_id_list("s"))).collect()] == [[1, 1, 2, 3], []]


@pytest.mark.parametrize(
    "job,sql",
    [
        (MP.matrix_multiply, MP.MATRIX_MULTIPLY_SQL),
        (FR.sort_friend_lists, FR.SORT_FRIEND_LISTS_SQL),
        (FR.friend_bfs_layers, FR.FRIEND_BFS_LAYERS_SQL),
        (FR.mutual_friends, FR.MUTUAL_FRIENDS_SQL),
    ],
)
def test_text_jobs_match_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


def test_row_shaped_index_and_sort(spark):
    df = _lines(spark, "d2 a b a", "d1 a", "d3")
    got = sorted(tuple(r) for r in X.inverted_postings(df, "value").collect())
    assert got == [("a", "d1", 1), ("a", "d2", 2), ("b", "d2", 1)]
    names = spark.createDataFrame([("g", "k", "z"), ("g", "k", "a"), ("h", "k", "m")], "k1 STRING, k2 STRING, value STRING")
    parts = X.secondary_sort_rows(names, ["k1", "k2"], "value", partitions=2).rdd.glom().collect()
    for part in parts:
        keys = [(r["k1"], r["k2"], r["value"]) for r in part]
        assert keys == sorted(keys)
    assert sorted(r for p in parts for r in p) == sorted(names.collect())


def test_registered_functions(spark):

    from kiln.functions.udf import register_pandas_function, register_sql_function

    register_sql_function(spark, "double_it", "x BIGINT", "BIGINT", "x * 2")
    register_pandas_function(spark, "shout", lambda s: s.str.upper() + "!", "string")
    row = spark.sql("SELECT double_it(21) AS d, shout('hi') AS s").first()
    assert (row["d"], row["s"]) == (42, "HI!")
