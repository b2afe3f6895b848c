"""Stream jobs must not depend on the order or age of the files that arrive."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from kiln.functions.times import wall_clock_hour, wall_clock_second
from kiln.streaming.files import stream_word_count
from kiln.streaming.trips import land_trips

SCHEMA = "trip_id BIGINT, duration BIGINT, loaded_at TIMESTAMP_NTZ"


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_older_trip_file_lands_after_a_newer_one(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    rules = {"negative": F.col("duration") < 0}
    may = [(k, 5, datetime(2026, 5, 1, k)) for k in range(3)]
    january = [(k, 5, datetime(2026, 1, 1, 2)) for k in range(10, 14)] + [(99, -1, datetime(2026, 1, 1))]
    for rows in (may, january, may + may[:1]):  # the last is a delivery repeated
        _deliver(spark, source, rows)
        clean, quarantine = land_trips(spark, source, SCHEMA, rules, checkpoint, sink)
    assert sorted(r["trip_id"] for r in clean.collect()) == [0, 1, 2, 10, 11, 12, 13]
    assert [r["trip_id"] for r in quarantine.collect()] == [99]


def test_file_with_an_old_modification_time_is_counted(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    (source / "new.txt").write_text("new\n")
    args = (spark, str(source), str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    stream_word_count(*args)
    (source / "old.txt").write_text("old\n")
    os.utime(source / "old.txt", (1_600_000_000, 1_600_000_000))
    assert sorted(r["word"] for r in stream_word_count(*args).collect()) == ["new", "old"]


def test_wall_clock_truncation_ignores_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, 15, 250000),)], "t TIMESTAMP_NTZ")
        row = times.select(wall_clock_hour("t").alias("h"), wall_clock_second("t").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["h"], row["s"]) == (datetime(2026, 3, 8, 2), datetime(2026, 3, 8, 2, 30, 15))
