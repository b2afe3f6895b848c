"""Warehouse tables, latest-version merges, validation quarantine and file appends."""

from __future__ import annotations

import datetime as dt

import pytest

from kiln.operators.validate import write_validated
from kiln.plans import employees as EM
from kiln.plans import trips as TR
from kiln.session import scratch_path, unique_name
from kiln.sources import files, warehouse as W
from tests.helpers import assert_same_rows, bag


def _t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_merge_latest_laws(spark):
    schema = "k BIGINT, v STRING, at TIMESTAMP_NTZ"
    a = spark.createDataFrame([(1, "old", _t(1)), (2, "b", _t(1)), (2, "b", _t(1))], schema)
    b = spark.createDataFrame([(1, "new", _t(3)), (3, None, _t(2)), (1, "late", _t(2))], schema)
    want = [(1, "new", _t(3)), (2, "b", _t(1)), (3, None, _t(2))]
    name, base = unique_name("m"), scratch_path(spark, "merge-test")
    W.merge_latest(spark, name, a, ["k"], "at", base)
    out = W.merge_latest(spark, name, b, ["k"], "at", base)
    assert bag(out.collect()) == bag(want)
    again = W.merge_latest(spark, name, a.union(b), ["k"], "at", base)
    assert bag(again.collect()) == bag(want)
    other, base2 = unique_name("m"), scratch_path(spark, "merge-test")
    W.merge_latest(spark, other, b, ["k"], "at", base2)
    assert bag(W.merge_latest(spark, other, a, ["k"], "at", base2).collect()) == bag(want)


def test_merge_rewrites_only_touched_parts(spark):
    schema = "k BIGINT, v STRING, at TIMESTAMP_NTZ"
    rows = [(k, "old", _t(1)) for k in range(1000)]
    name, base = unique_name("m"), scratch_path(spark, "merge-parts")
    W.merge_latest(spark, name, spark.createDataFrame(rows, schema), ["k"], "at", base, part_rows=100)
    before = set(spark.table(name).inputFiles())
    assert len(before) == 10
    out = W.merge_latest(spark, name, spark.createDataFrame([(7, "new", _t(2))], schema), ["k"], "at", base)
    after = set(spark.table(name).inputFiles())
    assert len(after) == 10 and len(before - after) == 1
    assert bag(out.collect()) == bag([(7, "new", _t(2)), *(r for r in rows if r[0] != 7)])


def test_history_does_not_depend_on_batches(spark):
    schema = "k BIGINT, v STRING, since TIMESTAMP_NTZ"
    rows = [(1, "a", _t(1)), (1, None, _t(3)), (1, "a", _t(5)), (2, "b", _t(2)), (None, "c", _t(2)), (None, "d", _t(4))]
    ends = [_t(3), _t(5), None, None, _t(4), None]
    want = bag((*r, end) for r, end in zip(rows, ends, strict=True))
    for batches in ([rows], [rows[::-1], rows], [rows[2:4], rows[:1], rows[1:2] * 2, rows[4:], rows[:3]]):
        name, base = unique_name("h"), scratch_path(spark, "history")
        for batch in batches:
            out = W.merge_history(spark, name, spark.createDataFrame(batch, schema), ["k"], "since", "until", base, part_rows=1)
        assert out.columns == ["k", "v", "since", "until"] and bag(out.collect()) == want


def test_save_new_table_refuses_existing(spark):
    df = spark.createDataFrame([(1, "x")], "a INT, b STRING")
    name = unique_name("t")
    W.save_new_table(df, name, scratch_path(spark, "t"))
    with pytest.raises(Exception):
        W.save_new_table(df.union(df), name, scratch_path(spark, "t"))
    assert spark.table(name).count() == 1


def test_table_statistics_counts_rows(spark, root_small, duck_small):
    row = EM.table_statistics(spark, root_small).first()
    assert row["num_rows"] == duck_small.execute("SELECT count(*) FROM employees").fetchone()[0]
    assert row["num_files"] > 0 and row["size_bytes"] > 0


def test_validated_split_accounts_for_every_row(spark):
    rows = [(1, 10, _t(1), _t(1, 1)), (2, None, _t(1), _t(1, 1)), (3, -5, _t(1), _t(1, 1)), (4, 3, _t(2), _t(1))]
    df = spark.createDataFrame(rows, "trip_id BIGINT, duration BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ")
    clean, quarantine = write_validated(df, TR.trip_rules(), scratch_path(spark, "validate-test"))
    assert [r["trip_id"] for r in clean.collect()] == [1]
    reasons = {r["trip_id"]: r["reject_reason"] for r in quarantine.collect()}
    assert reasons == {2: "duration_null", 3: "duration_negative", 4: "ends_before_start"}


def test_append_keeps_target_lines(spark):
    base = scratch_path(spark, "append-test")
    spark.createDataFrame([("b", 1, " x "), ("b", 2, "")], "path STRING, line_no INT, value STRING").write.parquet(f"{base}/t")
    spark.createDataFrame([("a", 1, " x ")], "path STRING, line_no INT, value STRING").write.parquet(f"{base}/s")
    out = files.append_files(spark, f"{base}/s", f"{base}/t")
    assert bag(out.collect()) == bag([("b", 1, " x "), ("b", 2, ""), ("a", 1, " x ")])


def test_load_names_keeps_fields_exactly(spark):
    from kiln.sources.warehouse import create_table, load_into_table
    from kiln.functions.parse import split_fields

    lines = spark.createDataFrame([(" names,a ,b",), ("Names,c",), ("x,y,z,w",)], "value STRING")
    name = unique_name("names")
    create_table(spark, name, "grp STRING, first_name STRING, last_name STRING", scratch_path(spark, "names"))
    g, f, l = split_fields("value", 3, ",")
    out = load_into_table(spark, name, lines.select(g, f, l))
    assert bag(out.collect()) == bag([(" names", "a ", "b"), ("Names", "c", None), ("x", "y", "z")])


@pytest.mark.parametrize(
    "job,sql",
    [
        (TR.load_trips_validated, TR.LOAD_TRIPS_VALIDATED_SQL),
        (TR.trips_upsert_latest, TR.TRIPS_UPSERT_LATEST_SQL),
        (EM.employees_latest_merge, EM.EMPLOYEES_LATEST_MERGE_SQL),
        (EM.employee_note_history, EM.EMPLOYEE_NOTE_HISTORY_SQL),
    ],
)
def test_jobs_match_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


def test_trip_schema_is_enforced(spark):
    bad = spark.createDataFrame([("x",)], "trip_id STRING")
    path = scratch_path(spark, "bad-trips")
    bad.write.parquet(path)
    with pytest.raises(Exception):
        spark.read.schema(TR.TRIPS_SCHEMA).parquet(path).collect()
