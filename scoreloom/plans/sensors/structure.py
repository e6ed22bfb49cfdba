"""Scaling, correlation and PCA jobs for the sensor feature vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.features.numbers import VectorScaler
from scoreloom.models.pca import PrincipalComponents
from scoreloom.operators.moments import moments
from scoreloom.operators.profile import scatter_density
from scoreloom.plans import job
from scoreloom.plans.sensors.windows import (
    ACTIVITY,
    EXPLAINED_VARIANCE,
    KEY,
    load_valid_windows,
)
from scoreloom.runtime import checkpoint
from scoreloom.sources.schemas import SENSOR_FEATURE_COUNT
from scoreloom.sources.tables import DataSource


@job
def sensor_standard_scale(spark: SparkSession, data: DataSource) -> DataFrame:
    """Standardise the windows of every split using the training split's mean and standard deviation."""
    windows = load_valid_windows(spark, data)
    scaler = VectorScaler("standard").fit(windows.filter("split_name = 'train'"))
    return scaler.transform(windows).selectExpr(KEY, "split_name", "features AS scaled")


@job
def sensor_correlation_matrix(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute pairwise feature correlations in a single pass over the windows."""
    stats = moments(load_valid_windows(spark, data), "features")
    row_idx, col_idx = (
        indices.astype(np.int32)
        for indices in np.triu_indices(SENSOR_FEATURE_COUNT, k=1)
    )
    r = stats.correlation[row_idx, col_idx] if stats else np.full(len(row_idx), np.nan)
    n_windows = np.full(len(row_idx), stats.count if stats else 0)
    pairs = {
        "position_a": row_idx,
        "position_b": col_idx,
        "n_windows": n_windows,
        "r": pa.array(r, mask=np.isnan(r)),
    }
    return spark.createDataFrame(pa.table(pairs))


@job
def sensor_pca_variance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the explained variance ratio of each component needed to reach 90% of the standardised variance."""
    return (
        PrincipalComponents(EXPLAINED_VARIANCE)
        .fit(load_valid_windows(spark, data))
        .describe(spark)
    )


@job
def sensor_pca_projection(spark: SparkSession, data: DataSource) -> DataFrame:
    """Project each window onto the principal components that explain 90% of the standardised variance."""
    windows = load_valid_windows(spark, data)
    pca_model = PrincipalComponents(EXPLAINED_VARIANCE).fit(windows)
    return pca_model.transform(windows).selectExpr(KEY, ACTIVITY, "features AS scores")


@job
def sensor_component_scatter(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count windows per activity on a grid over the first two principal components. Null activities become 0."""
    windows = load_valid_windows(spark, data).fillna({ACTIVITY: 0})
    scores = PrincipalComponents(2).fit(windows).transform(windows)
    points = checkpoint(
        scores.selectExpr(
            ACTIVITY, "get(features, 0) AS first", "get(features, 1) AS second"
        )
    )
    return scatter_density(points, "first", "second", label=ACTIVITY)
