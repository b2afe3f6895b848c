"""Age-class prediction on the ``census`` table and evaluation of the predictions.

Label: ``age`` (each distinct value a class); features ``education_num`` and
``hours_per_week``.  Splits are reproducible: a record's side depends only on
the seed and its ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import ml
from kiln.session import read_table

LABEL = "age"
FEATURES = ["education_num", "hours_per_week"]
KEY = "record_id"
SPLIT_SEED = 20240601


def _census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census").select(KEY, LABEL, *FEATURES)


def census_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """``record_id, side`` with an 85/15 train/test split."""
    return ml.split_sides(_census(spark, root), KEY, [0.85, 0.15], SPLIT_SEED).select(KEY, "side")


def census_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) predictions for the 15% test rows."""
    train, test = ml.train_test_split(_census(spark, root), KEY, [0.85, 0.15], SPLIT_SEED)
    return ml.naive_bayes(train, test, LABEL, FEATURES, keep=[KEY], smoothing=1.0)


def census_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 Gini tree predictions (32 bins) for the 15% test rows."""
    train, test = ml.train_test_split(_census(spark, root), KEY, [0.85, 0.15], SPLIT_SEED)
    return ml.decision_tree(train, test, LABEL, FEATURES, keep=[KEY], max_depth=5, max_bins=32)


def census_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """20-tree, depth-5 random forest predictions on a 60/40 split."""
    train, test = ml.train_test_split(_census(spark, root), KEY, [0.6, 0.4], SPLIT_SEED)
    return ml.random_forest(train, test, LABEL, FEATURES, keep=[KEY], num_trees=20, max_depth=5, max_bins=32)


def classifier_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted F1 and accuracy of the decision-tree predictions."""
    return ml.classifier_score(census_decision_tree(spark, root))


def classifier_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the decision-tree predictions, rows by true label."""
    return ml.confusion_matrix(census_decision_tree(spark, root))


def classifier_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class, weighted and micro precision/recall/F1 of the decision-tree predictions."""
    return ml.classification_report(census_decision_tree(spark, root))
