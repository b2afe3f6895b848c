"""Staff-note jobs over the ``employees`` table (one row per note version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.relational import filter_like
from kiln.operators.text import words_per_row as count_words
from kiln.session import read_table, scratch_path, unique_name
from kiln.sources.warehouse import merge_history, merge_latest, save_new_table
from kiln.sources.warehouse import table_statistics as stats


def words_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Number of letter-and-digit runs in each note row; NULL or empty text gives 0."""
    emp = read_table(spark, root, "employees")
    return count_words(emp, "all_lines", keep=["emp_id", "updated_at"])


EMPLOYEE_COLUMNS = ["emp_id", "emp_name", "all_lines", "updated_at"]


def employees_latest_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all note versions into a warehouse table holding each employee's latest version."""
    emp = read_table(spark, root, "employees").select(*EMPLOYEE_COLUMNS)
    return merge_latest(
        spark, unique_name("employees_latest"), emp, ["emp_id"], "updated_at", scratch_path(spark, "employees-latest")
    )


def employee_note_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge all note versions into a warehouse table that tells when each was the valid one."""
    emp = read_table(spark, root, "employees").select("emp_id", "emp_name", "all_lines", F.col("updated_at").alias("valid_from"))
    return merge_history(
        spark, unique_name("employee_history"), emp, ["emp_id"], "valid_from", "valid_to", scratch_path(spark, "employee-history")
    )


EMPLOYEE_NOTE_HISTORY_SQL = """
SELECT emp_id, emp_name, all_lines, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY emp_id ORDER BY updated_at) AS valid_to
FROM (SELECT DISTINCT * FROM employees)
"""


def table_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Save all note rows as a warehouse table, then compute and report its catalog statistics."""
    name = unique_name("employee_notes")
    save_new_table(read_table(spark, root, "employees"), name, scratch_path(spark, "employee-notes"))
    return stats(spark, name)


EMPLOYEES_LATEST_MERGE_SQL = """
SELECT emp_id, emp_name, all_lines, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC) AS rn FROM employees
) WHERE rn = 1
"""

TABLE_STATISTICS_ROWS_SQL = "SELECT count(*) AS num_rows FROM employees"


def notes_with_hen(spark: SparkSession, root: str) -> DataFrame:
    """Every note row whose text contains ``hen`` in any letter case, evaluated by Spark.

    The same selection a database import would push to the source, here run
    over the stored notes; NULL text never matches.
    """
    emp = read_table(spark, root, "employees").select(*EMPLOYEE_COLUMNS)
    return filter_like(emp, "all_lines", "%hen%", ignore_case=True)


NOTES_WITH_HEN_SQL = "SELECT emp_id, emp_name, all_lines, updated_at FROM employees WHERE all_lines ILIKE '%hen%'"
