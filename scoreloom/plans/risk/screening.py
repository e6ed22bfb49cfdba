"""Outlier screening and feature selection for risk models."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.selection import redundant
from scoreloom.operators.correlation import (
    correlation_matrix,
    level_correlations,
    strongest,
    target_correlations,
)
from scoreloom.operators.filters import (
    count_rows,
    in_fences,
    in_quantiles,
    in_range,
    is_complete,
)
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    DATE,
    EXPLORATION_RISK_RANGE,
    KEY,
    RISK,
    VALID_RISK_RANGE,
    load_applications,
    has_plausible_risk,
    filter_plausible_risk,
)
from scoreloom.plans.risk.features import (
    COLLINEAR_NEAR_TARGET,
    INNER_QUANTILES,
    has_trimmed_risk,
)
from scoreloom.runtime import side_by_side, create_small_dataframe
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import LOAN_NUMERIC_COLUMNS, LOAN_CATEGORICAL_COLUMNS
from scoreloom.sources.tables import DataSource

COLLINEARITY_THRESHOLD = 0.95


@job
def target_outlier_flags(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Flag which row filters each application passes, and report how many rows each filter would drop."""
    loans = load_applications(spark, data)
    in_trimmed_range, in_inner_quantiles, in_outlier_fences = side_by_side(
        spark,
        lambda: has_trimmed_risk(loans),
        lambda: in_quantiles(loans, RISK, *INNER_QUANTILES, inclusive=False),
        lambda: in_fences(loans, RISK),
    )
    filters = {
        "in_wide_range": in_range(RISK, *EXPLORATION_RISK_RANGE, keep_missing=True),
        "in_valid_range": in_range(RISK, *VALID_RISK_RANGE, keep_missing=True),
        "in_open_range": has_plausible_risk(),
        "in_trimmed_range": in_trimmed_range,
        "in_inner_quantiles": in_inner_quantiles,
        "in_fences": in_outlier_fences,
        "is_complete": is_complete(
            loans, [RISK, DATE, *LOAN_NUMERIC_COLUMNS, *LOAN_CATEGORICAL_COLUMNS]
        ),
    }
    counts = count_rows(loans, filters)
    dropped_counts = {name: counts["rows"] - counts[name] for name in filters}
    Output(spark, "target_outlier_flags", output_dir).summary(
        rows=counts["rows"], dropped=dropped_counts
    )
    return loans.select(
        KEY,
        *(
            F.coalesce(predicate, F.lit(False)).alias(name)
            for name, predicate in filters.items()
        ),
    )


@job
def correlated_feature_pruning(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flag collinear numeric features using a pairwise correlation threshold and, separately, a target-aware rule."""
    loans = load_applications(spark, data).filter(in_range(RISK, *VALID_RISK_RANGE))
    abs_corr = np.abs(correlation_matrix(loans, [*LOAN_NUMERIC_COLUMNS, RISK]))
    feature_corr = abs_corr[:-1, :-1]
    target_corr = abs_corr[-1, :-1]
    max_preceding_corr = [
        np.fmax.reduce(row[:index], initial=np.nan)
        for index, row in enumerate(feature_corr)
    ]
    rows = zip(
        LOAN_NUMERIC_COLUMNS,
        *(
            [None if math.isnan(r) else r for r in column]
            for column in (max_preceding_corr, target_corr)
        ),
        redundant(feature_corr, COLLINEARITY_THRESHOLD).tolist(),
        redundant(feature_corr, COLLINEAR_NEAR_TARGET, target_corr).tolist(),
    )
    schema = (
        "feature string, max_earlier_strength double, target_strength double, "
        "dropped_plain boolean, dropped_by_target boolean"
    )
    return create_small_dataframe(spark, rows, schema)


@job
def top_correlated_features(
    spark: SparkSession, data: DataSource, count: int = 30
) -> DataFrame:
    """Return the numeric features and category indicators most strongly correlated with the risk score."""
    loans = filter_plausible_risk(load_applications(spark, data))
    numeric_corr = target_correlations(loans, LOAN_NUMERIC_COLUMNS, RISK)
    categorical_corr = level_correlations(loans, LOAN_CATEGORICAL_COLUMNS, RISK)
    return strongest(numeric_corr.unionByName(categorical_corr), count)
