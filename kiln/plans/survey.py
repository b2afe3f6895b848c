"""Jobs over the workplace mental-health ``survey`` table (every field is text)."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import relational as R
from kiln.session import read_table, scratch_path, unique_name
from kiln.sources import files

SURVEY_COLUMNS = [
    "response_id", "submitted_at", "age", "gender", "country", "state", "self_employed",
    "family_history", "treatment", "work_interfere", "no_employees", "remote_work",
    "tech_company", "comments",
]


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey").select(*SURVEY_COLUMNS)


#: Answers that may go together with seeking treatment.
FACTORS = [
    "gender", "country", "state", "self_employed", "family_history", "work_interfere", "no_employees", "remote_work",
    "tech_company",
]


def chi_squared_tail(value: float, degrees: int) -> float:
    """Chance that a chi-squared variable with ``degrees`` degrees of freedom is at least ``value``."""
    if degrees <= 0 or value <= 0:
        return 1.0
    half = value / 2
    # The tail of a variable with two degrees more is larger by one term; the series starts at 2 or at 1.
    total, power = (0.0, 0.0) if degrees % 2 == 0 else (math.erfc(math.sqrt(half)), 0.5)
    while power < degrees / 2:
        total += math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        power += 1
    return min(total, 1.0)


def treatment_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which survey answers go together with seeking treatment, by a chi-squared test for each factor.

    Each response counts once, and answers are compared without case and outer
    spaces.  ``strength`` is Cramer's V, from 0 (independent) to 1.  Responses are
    first counted by pair of answers; all else works on these counts.
    """
    answer = {name: F.lower(F.trim(name)) for name in [*FACTORS, "treatment"]}
    rows = _survey(spark, root).dropDuplicates(["response_id"]).select(*[value.alias(name) for name, value in answer.items()])
    cells = (
        rows.unpivot("treatment", FACTORS, "factor", "answer")
        .where("answer IS NOT NULL")
        .groupBy("factor", "answer", "treatment")
        .agg(F.count("*").alias("seen"))
    )
    n, by_answer, by_treatment = (
        F.sum("seen").over(Window.partitionBy("factor", *more)) for more in ([], ["answer"], ["treatment"])
    )
    cells = cells.withColumns({"n": n, "expected": by_answer * by_treatment / n})
    tested = cells.groupBy("factor").agg(
        F.max("n").alias("n"),
        # Pairs that never occur add what was expected of them.
        (F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")) + F.max("n") - F.sum("expected")).alias("chi2"),
        (F.count_distinct("answer") - 1).alias("rows"),
        (F.count_distinct("treatment") - 1).alias("columns"),
    )
    degrees = F.coalesce(F.col("rows") * F.col("columns"), F.lit(0))
    some = degrees > 0
    tail = F.pandas_udf(lambda x, k: pd.Series(map(chi_squared_tail, x, k), dtype=float), "double")
    strength = F.sqrt(F.col("chi2") / (F.col("n") * F.least("rows", "columns")))
    return (
        spark.createDataFrame([(name,) for name in FACTORS], "factor string")
        .join(tested, "factor", "left")
        .select(
            "factor",
            F.coalesce("n", F.lit(0)).alias("n"),
            F.when(some, F.round("chi2", 6)).otherwise(0.0).alias("chi2"),
            degrees.alias("degrees"),
            tail(F.when(some, F.col("chi2")).otherwise(0.0), degrees).alias("p_value"),
            F.when(some, F.round(strength, 6)).otherwise(0.0).alias("strength"),
        )
    )


def survey_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 13 responses by ``response_id`` (repeated rows counted each time)."""
    return R.first_n(_survey(spark, root), 13, "response_id")


def survey_nth_row(spark: SparkSession, root: str) -> DataFrame:
    """Exactly the 13th response by ``response_id``."""
    return R.nth_row(_survey(spark, root), 13, "response_id")


def survey_union_sorted(spark: SparkSession, root: str) -> DataFrame:
    """First five plus first ten responses as a bag, ordered by country then id."""
    s = _survey(spark, root)
    both = R.union_all(R.first_n(s, 5, "response_id"), R.first_n(s, 10, "response_id"))
    return R.sort_rows(both, "country", "response_id")


def survey_country_join(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a first-five and a first-ten response with equal country."""
    s = _survey(spark, root).select("response_id", "age", "gender", "country")
    return R.self_join(R.first_n(s, 5, "response_id"), R.first_n(s, 10, "response_id"), "country")


def treatment_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.group_count(_survey(spark, root), "treatment")


def survey_distinct(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_rows(_survey(spark, root))


AGE_STATS_QUERY = """
SELECT max(age_n) AS max_age, min(age_n) AS min_age, avg(age_n) AS avg_age, sum(age_n) AS sum_age
FROM (
  SELECT CASE WHEN regexp_replace(age, '(?U)^\\\\s+|\\\\s+\\\\z', '') RLIKE '^[+-]?[0-9]+\\\\z'
              THEN try_cast(regexp_replace(age, '(?U)^\\\\s+|\\\\s+\\\\z', '') AS BIGINT) END AS age_n
  FROM {view}
)
"""


def survey_age_stats(spark: SparkSession, root: str) -> DataFrame:
    """Max, min, mean and sum of the parsed ages, queried in SQL over a named view.

    Age text is read as a number only when it is an optionally signed run of
    digits (surrounding spaces ignored) that fits 64 bits; numbers compare as
    numbers, so 100 exceeds 9.
    """
    view = unique_name("survey")
    return R.sql_query(spark, {view: _survey(spark, root)}, AGE_STATS_QUERY.format(view=view))


# SQL functions registered for survey analysis; they run inside the JVM.
SURVEY_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION survey_age(age STRING) RETURNS BIGINT
       RETURN CASE WHEN regexp_replace(age, '(?U)^\\\\s+|\\\\s+\\\\z', '') RLIKE '^[+-]?[0-9]+\\\\z'
                   THEN try_cast(regexp_replace(age, '(?U)^\\\\s+|\\\\s+\\\\z', '') AS BIGINT) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION age_band(age STRING) RETURNS STRING
       RETURN CASE WHEN survey_age(age) IS NULL OR survey_age(age) < 15 OR survey_age(age) > 100 THEN 'unknown'
                   WHEN survey_age(age) < 25 THEN '15-24'
                   WHEN survey_age(age) < 35 THEN '25-34'
                   WHEN survey_age(age) < 45 THEN '35-44'
                   WHEN survey_age(age) < 55 THEN '45-54'
                   ELSE '55+' END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION yes_no(answer STRING) RETURNS BOOLEAN
       RETURN CASE lower(trim(answer)) WHEN 'yes' THEN true WHEN 'no' THEN false END""",
]


def register_functions(spark: SparkSession, statements: list[str] = SURVEY_FUNCTIONS) -> None:
    """Register named SQL scalar functions for later SQL queries in this session."""
    for stmt in statements:
        spark.sql(stmt)


def survey_register_function(spark: SparkSession, root: str) -> DataFrame:
    """Register survey SQL functions and apply them to every response.

    ``survey_age`` parses the age text, ``age_band`` buckets plausible ages and
    ``yes_no`` turns Yes/No answers into booleans.
    """
    register_functions(spark)
    view = unique_name("survey")
    _survey(spark, root).createOrReplaceTempView(view)
    return spark.sql(
        f"""SELECT response_id, survey_age(age) AS age_years, age_band(age) AS age_band,
                   yes_no(treatment) AS treated, yes_no(family_history) AS family_history
            FROM {view}"""
    )


def survey_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Save the survey as CSV files with a header and read them back unchanged."""
    s = _survey(spark, root)
    out = scratch_path(spark, "survey-csv")
    files.write_csv(s, out)
    return files.read_csv_exact(spark, out, s.schema)


_SURVEY = "SELECT * FROM survey"

SURVEY_FIRST_ROWS_SQL = "SELECT * FROM survey ORDER BY response_id LIMIT 13"
SURVEY_NTH_ROW_SQL = "SELECT * FROM survey ORDER BY response_id LIMIT 1 OFFSET 12"
SURVEY_UNION_SORTED_SQL = """
SELECT * FROM ((SELECT * FROM survey ORDER BY response_id LIMIT 5)
               UNION ALL (SELECT * FROM survey ORDER BY response_id LIMIT 10))
ORDER BY country, response_id
"""
SURVEY_COUNTRY_JOIN_SQL = """
WITH l AS (SELECT response_id, age, gender, country FROM survey ORDER BY response_id LIMIT 5),
     r AS (SELECT response_id, age, gender, country FROM survey ORDER BY response_id LIMIT 10)
SELECT l.response_id AS l_response_id, l.age AS l_age, l.gender AS l_gender, l.country AS l_country,
       r.response_id AS r_response_id, r.age AS r_age, r.gender AS r_gender, r.country AS r_country
FROM l JOIN r ON l.country = r.country
"""
TREATMENT_COUNTS_SQL = "SELECT treatment, count(*) AS count FROM survey GROUP BY treatment"
SURVEY_DISTINCT_SQL = "SELECT DISTINCT * FROM survey"
SURVEY_CSV_EXPORT_SQL = "SELECT * FROM survey"
SURVEY_AGE_STATS_SQL = r"""
WITH a AS (
  SELECT CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS BIGINT) END AS n
  FROM survey
)
SELECT max(n) AS max_age, min(n) AS min_age, avg(n) AS avg_age, CAST(sum(n) AS BIGINT) AS sum_age FROM a
"""
