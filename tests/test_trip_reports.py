"""Reports over trips and friend lists against SQL, strict text loads, and the readmission estimate."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kiln.functions.parse import parse_double
from kiln.plans import friends, hospital, matrix, stations, trips
from tests.helpers import assert_same_rows, bag


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (trips.route_duration_stats, trips.ROUTE_DURATION_STATS_SQL),
        (trips.bike_relocations, trips.BIKE_RELOCATIONS_SQL),
        (friends.friend_suggestions, friends.FRIEND_SUGGESTIONS_SQL),
        (stations.triangle_cycles_top, stations.TRIANGLE_CYCLES_TOP_SQL),
    ],
)
def test_reports_match_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


def test_plain_decimals_only(spark):
    texts = [" 12 ", "-.5", "+3.", "?", "", "1e3", "NaN", "1,200", ".", "1.2.3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(parse_double("t")).collect()
    assert [r[0] for r in rows] == [12.0, -0.5, 3.0] + [None] * 8


@pytest.mark.parametrize("line", ["M,1,2", "M,1,x,3.0", "M,1,2,", "", "M,1,2,3,4"])
def test_malformed_matrix_line_fails_the_load(spark, tmp_path, line):
    (tmp_path / "cells.txt").write_text(f"M,1,2,3.0\n{line}\nN,2,2,0.0\n")
    with pytest.raises(PySparkException, match="malformed line"):
        matrix.load_cells(spark, str(tmp_path)).collect()


def test_readmission_risk_holds_out_whole_patients_and_beats_no_knowledge(spark, root_small):
    rows = hospital.readmission_risk(spark, root_small).collect()
    held = {r["patient_nbr"] for r in rows if r["held_out"]}
    assert held and not held & {r["patient_nbr"] for r in rows if not r["held_out"]}

    learnt = [r["returned"] for r in rows if not r["held_out"]]
    share = sum(learnt) / len(learnt)

    def loss(risk):
        tested = [r for r in rows if r["held_out"]]
        return -sum(math.log(risk(r) if r["returned"] else 1 - risk(r)) for r in tested) / len(tested)

    assert loss(lambda r: r["risk"]) <= 1.03 * loss(lambda r: share)


def test_suggestions_do_not_depend_on_how_friends_are_dealt_to_tasks(spark, root_small):
    whole = friends.friend_suggestions(spark, root_small)
    split = friends.friend_suggestions(spark, root_small, per_task=200)
    assert bag(split.collect()) == bag(whole.collect())


def test_tasks_follow_the_number_of_introductions(spark):
    links = spark.createDataFrame([(u, 0) for u in range(1, 41)] + [(0, a) for a in range(100, 150)], "src BIGINT, dst BIGINT")
    introduced, tasks = friends._introductions(links, 100)
    assert tasks == 20 and introduced.distinct().count() == 2000
    assert introduced.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 1000
