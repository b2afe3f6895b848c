"""Clustering of diabetic inpatient visits by admission and stay measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import ml
from kiln.session import read_table

FEATURES = [
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "time_in_hospital",
    "num_lab_procedures",
]


def _fit(spark: SparkSession, root: str):
    visits = read_table(spark, root, "hospital_visits").select("encounter_id", *FEATURES)
    return visits, ml.kmeans_fit(visits, FEATURES, k=2, seed=1, max_iter=20)


def visit_kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each visit's cluster (0 or 1) under two-means on unscaled features."""
    visits, model = _fit(spark, root)
    return ml.kmeans_assign(model, visits, FEATURES, keep=["encounter_id"])


def visit_kmeans_centers(spark: SparkSession, root: str) -> DataFrame:
    """The two cluster centres as ``cluster, feature, value`` rows."""
    _, model = _fit(spark, root)
    return ml.kmeans_centers(model, FEATURES)


#: What the readmission risk is estimated from; unknown values count as -1.
RISK_FEATURES = [*FEATURES, "num_procedures", "num_medications", "number_diagnoses", "age_from", "diagnosis"]


def readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    """Estimated probability that each visit is followed by a readmission within 30 days.

    About 15% of patients, chosen by a hash of their number, are held out with
    all their visits; the model learns from the others.
    """
    visits = read_table(spark, root, "hospital_visits").withColumns(
        {
            "returned": F.coalesce(F.col("readmitted") == "<30", F.lit(False)),
            "held_out": ml.hash_fraction("patient_nbr", seed=3) < 0.15,
            "age_from": F.regexp_extract("age", "[0-9]+", 0).try_cast("double"),
            "diagnosis": F.regexp_extract("diag_1", "[0-9]+", 0).try_cast("double"),
        }
    )
    known = visits.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in RISK_FEATURES})
    return ml.event_risk(known, "returned", ~F.col("held_out"), RISK_FEATURES).select(
        "encounter_id", "patient_nbr", "held_out", "returned", "risk"
    )
