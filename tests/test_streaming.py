"""Per-batch stream operators on inline rows, and stream plans that open nothing."""

from __future__ import annotations

import datetime as dt
import os

from kiln.plans.trips import TRIP_COLUMNS, TRIPS_SCHEMA, trip_rules
from kiln.sources.jdbc import contains_ignoring_case_query
from kiln.streaming import files as S
from kiln.streaming import socket as K
from kiln.streaming import trips as ST
from kiln.session import scratch_path


def _lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_batch_top_words_ranks_by_count_then_word(spark):
    words = " ".join(["b"] * 3 + ["a"] * 3 + ["c"] * 2 + [f"w{i:02d}" for i in range(12)])
    rows = S.batch_top_words(_lines(spark, words, "")).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in rows[:3]] == [(1, "a", 3), (2, "b", 3), (3, "c", 2)]
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert [r["word"] for r in rows[3:]] == [f"w{i:02d}" for i in range(7)]


def test_batch_words_by_length_keeps_empty_pieces(spark):
    got = {r["length"]: r["words"] for r in S.batch_words_by_length(_lines(spark, " ab  c ab", "", "é😀")).collect()}
    assert got == {0: ",,", 1: "c", 2: "ab,ab,é😀"}


def test_word_counts_per_second(spark):
    t = dt.datetime(2026, 2, 3, 22, 52, 47)
    lines = spark.createDataFrame(
        [(t.replace(microsecond=1), "a b"), (t.replace(microsecond=999999), " a"), (t + dt.timedelta(seconds=1), "")],
        "arrived_at TIMESTAMP_NTZ, value STRING",
    )
    got = {(r["batch_start"], r["word"]): r["count"] for r in K.word_counts_per_second(lines, "value", "arrived_at").collect()}
    assert got == {(t, "a"): 2, (t, "b"): 1, (t, ""): 1, (t + dt.timedelta(seconds=1), ""): 1}


def test_socket_source_is_declared_lazily(spark):
    # Declaring the source builds a plan only; no connection is made until a query starts.
    df = K.socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value", "timestamp"]


TRIPS = "trip_id BIGINT, loaded_at TIMESTAMP_NTZ, start_date TIMESTAMP_NTZ, start_station STRING, end_station STRING"


def test_hourly_routes_follow_corrections(spark, tmp_path):
    source, checkpoint, sink = (str(tmp_path / x) for x in ("in", "checkpoint", "out"))
    t = dt.datetime(2026, 1, 1, 8, 20)
    hour, day = dt.datetime(2026, 1, 1, 8), dt.timedelta(days=1)

    def deliver(*rows):
        spark.createDataFrame(rows, TRIPS).coalesce(1).write.mode("append").parquet(source)
        routes = ST.hourly_routes(spark, source, TRIPS, checkpoint, sink, partitions=2)
        assert all(sink in name for name in routes.inputFiles())
        return sorted((tuple(r) for r in routes.collect()), key=str)

    first = [(1, t, t, "A", "B"), (2, t, t, "A", "B"), (3, t + 3 * day, t, "A", None)]
    assert deliver(*first, first[0]) == [(hour, "A", "B", 2), (hour, "A", None, 1)]
    # A correction moves trip 1; an older version of trip 3 and repeated rows change nothing.
    moved = deliver((1, t + day, t, "A", "C"), (3, t, t, "X", "Y"), first[1])
    assert moved == [(hour, "A", "B", 1), (hour, "A", "C", 1), (hour, "A", None, 1)]
    # The record of the last batch is lost, so it runs again together with a new file.
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    assert deliver((1, t + 2 * day, t, "A", "B"), (4, t, t + day, "A", "B")) == [
        (hour, "A", "B", 2),
        (hour, "A", None, 1),
        (hour + day, "A", "B", 1),
    ]


def test_trip_streams_without_files_give_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    args = [str(tmp_path / "in"), TRIPS_SCHEMA]
    routes = ST.hourly_routes(spark, *args, str(tmp_path / "c1"), str(tmp_path / "s1"))
    assert routes.columns == ["start_hour", "start_station", "end_station", "trips"] and routes.count() == 0
    clean, rejected = ST.land_trips(spark, *args, trip_rules(), str(tmp_path / "c2"), str(tmp_path / "s2"))
    assert clean.columns == TRIP_COLUMNS and clean.count() == rejected.count() == 0
    bikes = ST.bikes_at_stations(spark, *args, trip_rules(), str(tmp_path / "c3"), str(tmp_path / "s3"))
    assert bikes.columns == ["station", "bikes"] and bikes.count() == 0


def test_file_batches_one_file_each(spark):
    base = scratch_path(spark, "batches-test")
    for i, text in enumerate(["x y x", "y", ""]):
        _lines(spark, text).coalesce(1).write.text(f"{base}/source/f{i}")
    out = S.stream_word_count(spark, f"{base}/source", f"{base}/ckpt", f"{base}/sink")
    per_batch = sorted((r["batch_id"], r["word"], r["count"]) for r in out.collect())
    assert sorted(c for _, _, c in per_batch) == [1, 1, 2]
    assert len({b for b, _, _ in per_batch}) == 2


def _two_logs(folder):
    (folder / "in").mkdir()
    for place, text in enumerate(["b aa b\n", "b aa\n"]):
        (folder / "in" / f"{place}.txt").write_text(text)
        os.utime(folder / "in" / f"{place}.txt", (1_700_000_000 + place,) * 2)


def test_many_files_share_a_trigger_and_keep_their_own_counts(spark, tmp_path):
    source, checkpoint, sink = (tmp_path / x for x in ("in", "checkpoint", "out"))
    source.mkdir()

    def deliver(*texts):
        for text in texts:
            place = len(list(source.iterdir()))
            (source / f"{9 - place}.txt").write_text(text)
            os.utime(source / f"{9 - place}.txt", (1_700_000_000 + place,) * 2)
        args = (spark, str(source), str(checkpoint), str(sink))
        out = S.stream_word_count(*args, partitions=2, batches_per_trigger=3)
        return sorted(tuple(row) for row in out.collect())

    first = [(0, "x", 2), (0, "y", 1), (1, "y", 1), (3, "x", 1)]
    assert deliver("x y\nx\n", "y\n", "\n", "x\n") == first
    assert {x.name for x in (checkpoint / "commits").iterdir() if x.name.isdigit()} == {"0", "1"}
    # The record of the last trigger is lost, so it runs again before the new file.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink()
    assert deliver("z\n") == [*first, (4, "z", 1)]


def test_top_words_of_files_in_one_trigger_are_ranked_apart(spark, tmp_path):
    _two_logs(tmp_path)
    args = (spark, *(str(tmp_path / x) for x in ("in", "checkpoint", "out")))
    out = S.stream_preview_top_words(*args, partitions=2, batches_per_trigger=2)
    assert sorted(tuple(row) for row in out.collect()) == [(0, 1, "b", 2), (0, 2, "aa", 1), (1, 1, "aa", 1), (1, 2, "b", 1)]


def test_words_by_length_of_files_in_one_trigger_stay_apart(spark, tmp_path):
    _two_logs(tmp_path)
    args = (spark, *(str(tmp_path / x) for x in ("in", "checkpoint", "out")))
    out = S.stream_words_by_length(*args, partitions=2, batches_per_trigger=2)
    assert sorted(tuple(row) for row in out.collect()) == [(0, 1, "b,b"), (0, 2, "aa"), (1, 1, "b"), (1, 2, "aa")]


def _bundle(spark, folder, name, rows):
    """Add a bundle of ``(file, minute of arrival, line)`` rows that arrives after the ones before it."""
    place = len(list(folder.glob("*")))
    rows = [(file, dt.datetime(2026, 1, 1, 0, minute), line) for file, minute, line in rows]
    spark.createDataFrame(rows, S.BUNDLE_SCHEMA).coalesce(1).write.parquet(str(folder / name))
    for part in (folder / name).glob("part-*"):
        os.utime(part, (1_700_000_000 + place,) * 2)


def test_top_words_of_bundled_files_are_ranked_for_each_file(spark, tmp_path):
    args = (spark, *(str(tmp_path / x) for x in ("in", "checkpoint", "out")))
    _bundle(spark, tmp_path / "in", "z", [("b", 1, "x y"), ("a", 2, "x"), ("b", 1, "y"), ("c", 2, " ")])
    _bundle(spark, tmp_path / "in", "y", [("d", 3, "y")])
    want = [(0, 1, "y", 2), (0, 2, "x", 1), (1, 1, "x", 1), (3, 1, "y", 1)]
    assert sorted(map(tuple, S.stream_preview_top_words(*args, partitions=2, bundled=True).collect())) == want
    _bundle(spark, tmp_path / "in", "x", [("e", 4, "z")])
    again = S.stream_preview_top_words(*args, partitions=2, bundled=True)
    assert sorted(map(tuple, again.collect())) == [*want, (4, 1, "z", 1)]


def test_words_by_length_of_bundled_files_stay_apart(spark, tmp_path):
    _bundle(spark, tmp_path / "in", "z", [("b", 1, "cc a"), ("a", 2, "b"), ("b", 1, "bb")])
    args = (spark, *(str(tmp_path / x) for x in ("in", "checkpoint", "out")))
    out = S.stream_words_by_length(*args, partitions=2, bundled=True)
    assert sorted(map(tuple, out.collect())) == [(0, 1, "a"), (0, 2, "bb,cc"), (1, 1, "b")]


def test_contains_ignoring_case_query_escapes():
    q = contains_ignoring_case_query("employees", "all_lines", "he'n_%")
    assert q == "SELECT * FROM employees WHERE UPPER(all_lines) LIKE '%HE''N\\\\_\\\\%%'"


def test_command_line_resolves_jobs():
    import pytest

    from kiln.__main__ import resolve
    from kiln.plans import stations

    assert resolve("stations.top_routes") is stations.top_routes
    with pytest.raises(SystemExit):
        resolve("stations.read_table")
