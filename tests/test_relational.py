"""Survey, ledger and sketch jobs, and the relational building blocks."""

from __future__ import annotations

import math

import pytest

from kiln.operators import relational as R
from kiln.plans import ledger as L
from kiln.plans import survey as SV
from kiln.plans import trips as TR
from kiln.sources import files
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (SV.survey_first_rows, SV.SURVEY_FIRST_ROWS_SQL),
        (SV.survey_nth_row, SV.SURVEY_NTH_ROW_SQL),
        (SV.survey_union_sorted, SV.SURVEY_UNION_SORTED_SQL),
        (SV.survey_country_join, SV.SURVEY_COUNTRY_JOIN_SQL),
        (SV.treatment_counts, SV.TREATMENT_COUNTS_SQL),
        (SV.survey_distinct, SV.SURVEY_DISTINCT_SQL),
        (SV.survey_age_stats, SV.SURVEY_AGE_STATS_SQL),
        (SV.survey_csv_export, SV.SURVEY_CSV_EXPORT_SQL),
        (L.read_fuel_ledger, L.READ_FUEL_LEDGER_SQL),
    ],
)
def test_jobs_match_sql(spark, root_small, duck_small, job, sql):
    assert_same_rows(job(spark, root_small), duck_small, sql)


def test_ordered_results_keep_order(spark, root_small):
    rows = SV.survey_union_sorted(spark, root_small).collect()
    keys = [(r["country"], r["response_id"]) for r in rows]
    assert keys == sorted(keys) and len(rows) == 15
    first = [r["response_id"] for r in SV.survey_first_rows(spark, root_small).collect()]
    assert first == sorted(first) and len(first) == 13


def test_nth_row_empty_when_short(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "id INT")
    assert R.nth_row(df, 13, "id").count() == 0
    assert R.nth_row(df, 2, "id").first()["id"] == 1


def test_self_join_many_to_many_and_null_keys(spark):
    left = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "id INT, country STRING")
    right = spark.createDataFrame([(1, "A"), (1, "A"), (4, None)], "id INT, country STRING")
    rows = R.self_join(left, right, "country").collect()
    assert len(rows) == 4 and set(rows[0].asDict()) == {"l_id", "l_country", "r_id", "r_country"}


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows for the test: NULL against empty text, blanks, quotes, commas, newlines.
    rows = [(1, None, "", "  padded  "), (2, 'say "hi", ok', "line1\nline2", "é,\"q\""), (3, "\\\"", " ", None)]
    df = spark.createDataFrame(rows, "id BIGINT, a STRING, b STRING, c STRING")
    out = spark.sparkContext.getCheckpointDir() + "/csv-round-trip-test-" + str(id(df))
    files.write_csv(df, out)
    back = sorted(tuple(r) for r in files.read_csv_exact(spark, out, df.schema).collect())
    assert back == sorted(rows)


def test_survey_register_function(spark, root_small):
    rows = SV.survey_register_function(spark, root_small).collect()
    assert len(rows) == spark.read.parquet(f"{root_small}/survey.parquet").count()
    assert {r["age_band"] for r in rows} <= {"unknown", "15-24", "25-34", "35-44", "45-54", "55+"}
    assert spark.sql("SELECT survey_age(' 41 '), survey_age('thirty'), yes_no('Yes')").first() == (41, None, True)


def test_approx_distinct_bikes_bounds(spark, root_small, duck_small):
    got = {r["start_station"]: r["bikes"] for r in TR.approx_distinct_bikes(spark, root_small).collect()}
    exact = dict(duck_small.execute("SELECT start_station, count(DISTINCT bike_id) FROM trips GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, root_small, duck_small):
    got = {r["start_station"]: r for r in TR.approx_duration_quantiles(spark, root_small).collect()}
    per = duck_small.execute(
        "SELECT start_station, list(duration ORDER BY duration) FROM trips WHERE duration >= 0 GROUP BY 1"
    ).fetchall()
    assert set(got) == {k for k, _ in per}
    for k, values in per:
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        r = got[k]
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ok = {values[i - 1] for i in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert r[col] in ok


def test_group_count_null_group(spark):
    df = spark.createDataFrame([("Yes",), (None,), ("Yes",), ("yes",)], "t STRING")
    got = {r["t"]: r["count"] for r in R.group_count(df, "t").collect()}
    assert got == {"Yes": 2, None: 1, "yes": 1}
