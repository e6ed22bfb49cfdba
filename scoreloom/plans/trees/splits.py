"""Jobs that analyse individual decision tree splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.models.trees.splits import (
    gini_curves,
    find_approximate_splits,
    rank_by_target_rate,
)
from scoreloom.operators.profile import class_histograms
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    APPROVED,
    load_applications,
    filter_approval_labelled,
)
from scoreloom.plans.trees.categorical import MUSHROOMS
from scoreloom.sources.schemas import LOAN_NUMERIC_COLUMNS, STUDENT_FEATURES
from scoreloom.sources.tables import DataSource, load


@job
def student_gini_curves(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the Gini score at every threshold of each student feature, and flag the best split per feature."""
    return gini_curves(_load_labelled_students(spark, data), STUDENT_FEATURES, "uns")


@job
def student_class_histograms(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute per-class histograms of each student feature to show how well it separates the two classes."""
    return class_histograms(
        _load_labelled_students(spark, data), STUDENT_FEATURES, "uns"
    )


@job
def approx_best_splits(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find a provably near-optimal approval split for each numeric feature without sorting its values."""
    return find_approximate_splits(
        filter_approval_labelled(load_applications(spark, data)),
        LOAN_NUMERIC_COLUMNS,
        APPROVED,
    )


@job
def category_target_rate_rank(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the categories of each mushroom feature by their fraction of poisonous specimens."""
    ranks = rank_by_target_rate(
        MUSHROOMS.labelled(spark, data),
        MUSHROOMS.features,
        F.col(MUSHROOMS.label) == "p",
    )
    return ranks.withColumnsRenamed(
        {"n_positive": "n_poisonous", "positive_share": "poisonous_share"}
    )


def _load_labelled_students(spark: SparkSession, data: DataSource) -> DataFrame:
    return load(spark, data, "students").filter("uns IN (0, 1)")
