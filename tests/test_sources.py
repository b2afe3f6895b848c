"""File readers and writers on small files the tests write themselves."""

from __future__ import annotations

import pytest

from kiln.plans import cars, matrix
from kiln.session import scratch_path
from kiln.sources import files


def _write_text(spark, path, lines):
    spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(1).write.text(path)


def test_read_delimited_is_positional_and_quote_blind(spark):
    path = scratch_path(spark, "delimited")
    _write_text(spark, path, ["M,0,1,2.5", 'N,"1",2,3', "M,4,5,"])
    df = files.read_delimited(spark, path, "tag STRING, i STRING, j BIGINT, v DOUBLE")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("M", "0", 1, 2.5), ("M", "4", 5, None), ("N", '"1"', 2, 3.0)]


def test_read_csv_keeps_text_and_inferred_types(spark):
    path = scratch_path(spark, "csv")
    _write_text(spark, path, ["name,age,score", "a,30,1.5", "b,,2"])
    text = files.read_csv(spark, path)
    assert dict(text.dtypes) == {"name": "string", "age": "string", "score": "string"}
    typed = files.read_csv_inferred(spark, path)
    assert dict(typed.dtypes) == {"name": "string", "age": "int", "score": "double"}
    assert sorted(tuple(r) for r in typed.collect()) == [("a", 30, 1.5), ("b", None, 2.0)]


def test_routed_and_line_writers(spark):
    base = scratch_path(spark, "routed")
    df = spark.createDataFrame([("even", 2, 1), ("odd", 3, 2), ("even", 4, 1)], "parity STRING, number BIGINT, count BIGINT")
    files.write_routed(df, "parity", base)
    even = sorted(r["value"] for r in spark.read.text(f"{base}/parity=even").collect())
    odd = sorted(r["value"] for r in spark.read.text(f"{base}/parity=odd").collect())
    assert even == ["2\t1", "4\t1"] and odd == ["3\t2"]
    lines = scratch_path(spark, "lines")
    files.write_lines(df.select("number", "count"), lines, sep=",")
    assert sorted(r["value"] for r in files.read_text(spark, lines).collect()) == ["2,1", "3,2", "4,1"]


def test_types_come_from_all_values(spark):
    path = scratch_path(spark, "listings")
    rows = [("1", "3000000000", "1.5", "?", "", "1e3", 'a, "b"\nc', "7"), ("-2", "4", "2", "5", None, ".5", "6", "+8")]
    names = ["small", "large", "price", "marked", "nothing", "exponent", "text", "signed"]
    files.write_csv(spark.createDataFrame(rows, ", ".join(f"{n} STRING" for n in names)).repartition(2), path)
    found = [tuple(r) for r in cars.listing_types(spark, path).collect()]
    kinds = ["int", "bigint", "double", "string", "string", "double", "string", "int"]
    assert found == [(k + 1, n, t, int(n == "marked")) for k, (n, t) in enumerate(zip(names, kinds, strict=True))]


@pytest.mark.parametrize("bad", ["M,1,2,NaN", "M,1,2,Infinity", "M,1,2,5d", "M,1,2", "M,1,2,", "M,1.5,2,3", "M,1,x,3"])
def test_matrix_load_fails_on_what_is_no_number(spark, bad):
    path = scratch_path(spark, "cells")
    _write_text(spark, path, ["M,0,1,2.5", "N,1,2,1.0E10", bad])
    with pytest.raises(Exception, match="malformed line"):
        matrix.load_cells(spark, path).collect()


def test_every_token_survives_escaped_lines(spark):
    # Made-up tokens with all kinds of line breaks, tabs and things that look like codes.
    tokens = ["", "a\tb", "c\rd", "e\u2028f", "g\x85h", "\\", "\\t", "\\s\\", "i\nj", "\r", "\\\\n", "k\x0bl"]
    df = spark.createDataFrame([(t, n) for n, t in enumerate(tokens)], "word STRING, count BIGINT")
    path = scratch_path(spark, "escaped")
    files.write_lines(df, path, escape=True)
    assert sorted(map(tuple, files.read_escaped_lines(spark, path, df.schema).collect())) == sorted(zip(tokens, range(12)))
