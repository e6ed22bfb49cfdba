"""Shallow, interpretable trees for loan applications. Node 1 is the root, and node k has children 2k and 2k + 1."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from scoreloom.features.base import SelectFeatures
from scoreloom.features.categories import ConstantImputer
from scoreloom.features.numbers import MedianImputer
from scoreloom.models.trees.tree import CATEGORICAL, REAL, DecisionTree
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    APPROVED,
    RISK,
    load_applications,
    filter_approval_labelled,
    filter_plausible_risk,
)
from scoreloom.runtime import spread
from scoreloom.sources.schemas import LOAN_NUMERIC_COLUMNS, LOAN_CATEGORICAL_COLUMNS
from scoreloom.sources.tables import DataSource


@job
def mixed_feature_tree(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit a depth-5 approval tree on mixed feature types, with minimum split and leaf sizes, and return its nodes."""
    features = dict.fromkeys(LOAN_NUMERIC_COLUMNS, REAL) | dict.fromkeys(
        LOAN_CATEGORICAL_COLUMNS, CATEGORICAL
    )
    tree_params = {
        "max_depth": 5,
        "min_split": 50,
        "min_leaf": 10,
        "veto_small_leaves": True,
    }
    estimator = DecisionTree(
        features, APPROVED, classes=[0, 1], threshold_goes_left=False, **tree_params
    )
    return _fit_and_describe_tree(
        estimator, filter_approval_labelled(load_applications(spark, data))
    ).selectExpr(
        "node_id",
        "n_rows",
        "class_counts[1] AS n_approved",
        "feature",
        "threshold",
        "left_levels",
        "if(is_leaf, prediction, NULL) AS prediction",
    )


@job
def risk_regression_tree(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit a depth-3 squared-error regression tree for the risk score and return its nodes."""
    estimator = DecisionTree(
        dict.fromkeys(LOAN_NUMERIC_COLUMNS, REAL), RISK, regression=True, max_depth=3
    )
    nodes = _fit_and_describe_tree(
        estimator, filter_plausible_risk(load_applications(spark, data))
    )
    return nodes.selectExpr(
        "node_id", "n_rows", "prediction AS mean_risk", "feature", "threshold"
    )


def _fit_and_describe_tree(estimator: DecisionTree, loans: DataFrame) -> DataFrame:
    selector = SelectFeatures(list(estimator.features), [estimator.label])
    preprocessor = Pipeline(stages=[selector, MedianImputer(), ConstantImputer()]).fit(
        loans
    )
    return estimator.fit(preprocessor.transform(spread(loans))).describe()
