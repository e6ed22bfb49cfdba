"""Evaluate external models against ground truth labels. Scores are not deduplicated.

Joins are salted to handle skew: a hot loan's scores are split across tasks, and its application is replicated to each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.numeric import is_finite
from scoreloom.models import stock
from scoreloom.operators import metrics
from scoreloom.operators.columns import replace_non_finite
from scoreloom.operators.joins import salted_join
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    APPROVED,
    KEY,
    RISK,
    load_applications,
    filter_approval_labelled,
    filter_plausible_risk,
)
from scoreloom.runtime import checkpoint, side_by_side, create_small_dataframe
from scoreloom.sources.tables import DataSource, load

PROBABILITY = "approval_prob"
PREDICTED_RISK = "predicted_risk"


@job
def regression_metrics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute MSE, MAE, R-squared and MAPE for each external model's risk predictions."""
    scores = metrics.regression_scores(
        _join_risk_labels(spark, data), RISK, PREDICTED_RISK, ["model_name"]
    )
    return scores.withColumnRenamed("n_rows", "n_pairs")


@job
def classification_metrics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC and PR AUC for each external model."""
    scores = metrics.classification_scores(
        _join_approval_labels(spark, data), APPROVED, PROBABILITY, ["model_name"]
    )
    return scores.withColumnRenamed("n_rows", "n_pairs")


@job
def score_threshold_curve(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each external model's full ROC and precision-recall curves, with one point per distinct probability."""
    return metrics.threshold_curve(
        _join_approval_labels(spark, data), APPROVED, PROBABILITY, ["model_name"]
    )


@job
def approx_roc_auc(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate ROC AUC per model and branch, with guaranteed lower and upper bounds at most 0.01 apart."""
    labelled_scores = _join_approval_labels(spark, data).filter("branch_id IS NOT NULL")
    return metrics.bounded_roc_auc(
        labelled_scores, APPROVED, PROBABILITY, ["model_name", "branch_id"]
    )


@job
def metric_parity_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare this library's metrics with Spark ML's on the pooled external scores.

    The two agree except for ``pr_auc``, where Spark ML starts the curve at the first point's precision instead of 1.
    """
    risk_rows, approval_rows = side_by_side(
        spark,
        lambda: _compare_implementations(
            _join_risk_labels(spark, data).select(RISK, PREDICTED_RISK),
            metrics.regression_scores,
            stock.regression_scores,
            ["mse", "mae", "r2"],
        ),
        lambda: _compare_implementations(
            _join_approval_labels(spark, data).select(APPROVED, PROBABILITY),
            metrics.classification_scores,
            stock.classification_scores,
            ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"],
        ),
    )
    report = create_small_dataframe(
        spark,
        risk_rows + approval_rows,
        "metric string, own_value double, stock_value double",
    )
    return replace_non_finite(report).selectExpr(
        "*", "abs(own_value - stock_value) AS difference"
    )


def _join_approval_labels(spark: SparkSession, data: DataSource) -> DataFrame:
    scores = load(spark, data, "outside_scores").filter(is_finite(PROBABILITY))
    return salted_join(
        scores, filter_approval_labelled(load_applications(spark, data)), [KEY]
    )


def _join_risk_labels(spark: SparkSession, data: DataSource) -> DataFrame:
    scores = load(spark, data, "outside_scores").filter(is_finite(PREDICTED_RISK))
    return salted_join(
        scores, filter_plausible_risk(load_applications(spark, data)), [KEY]
    )


def _compare_implementations(
    df: DataFrame,
    library_fn: Callable,
    spark_ml_fn: Callable,
    metric_names: Sequence[str],
) -> list[tuple]:
    """Compute metrics on a ``(label, score)`` DataFrame with both implementations."""
    df = checkpoint(df)
    if df.isEmpty():
        return [(name, None, None) for name in metric_names]
    library_values, spark_ml_values = side_by_side(
        df.sparkSession,
        lambda: library_fn(df, *df.columns).first(),
        lambda: spark_ml_fn(df, *df.columns),
    )
    return [
        (name, library_values[name], spark_ml_values.get(name)) for name in metric_names
    ]
