"""Imputation, clipping and scaling for numeric features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import (
    Learner,
    Step,
    numeric_features,
    filter_existing_columns,
)
from scoreloom.functions.numeric import clip
from scoreloom.functions.sql import literal, quoted
from scoreloom.functions.vectors import rescale_vector
from scoreloom.operators.moments import Moments
from scoreloom.operators.profile import ColumnStats, column_stats, position_stats
from scoreloom.operators.quantiles import quantiles

SCALING_METHODS = ("z_score", "min_max", "standard", "none")
# Added to the z_score and min_max denominators to avoid division by zero.
SCALE_EPSILON = 1e-8


def validate_scaling_method(method: str) -> None:
    """Raise ``ValueError`` if the scaling method is not supported."""
    if method not in SCALING_METHODS:
        raise ValueError(
            f"Unknown scaling method {method!r}; choose from {', '.join(SCALING_METHODS)}."
        )


def compute_center_and_scale(
    method: str, stats: ColumnStats | Moments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameters for ``(x - center) / scale``. All methods except ``none`` map constant columns to zero."""
    validate_scaling_method(method)
    if method == "z_score":
        return stats.mean, stats.std + SCALE_EPSILON
    if method == "min_max":
        return stats.minimum, stats.maximum - stats.minimum + SCALE_EPSILON
    if method == "standard":
        return stats.mean, np.where(stats.std > 0, stats.std, 1.0)
    return np.zeros_like(stats.mean), np.ones_like(stats.mean)


@dataclass(eq=False)
class FillNulls(Step):
    """Replace nulls with a per-column fill value."""

    values: Mapping[str, float | str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = filter_existing_columns(dataset, self.values)
        return dataset.withColumns(
            {
                c: F.expr(f"coalesce({quoted(c)}, {literal(v)})")
                for c, v in values.items()
            }
        )


@dataclass(eq=False)
class MedianImputer(Learner):
    """Fill nulls with the exact training median, or with 0 where a column has no values."""

    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> FillNulls:
        return _build_median_fill(
            quantiles(dataset, numeric_features(dataset, self.columns), [0.5])
        )


@dataclass(eq=False)
class Clip(Step):
    """Clip each column to its ``(low, high)`` bounds."""

    bounds: Mapping[str, Sequence[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: clip(name, *bounds)
                for name, bounds in filter_existing_columns(
                    dataset, self.bounds
                ).items()
            }
        )


@dataclass(eq=False)
class Winsorizer(Learner):
    """Clip to two exact training quantiles so that outliers cannot dominate a fit.

    With ``impute``, this is equivalent to a :class:`MedianImputer` followed by a winsorizer, in half as many passes.
    """

    low: float = 0.01
    high: float = 0.99
    columns: Sequence[str] | None = None
    impute: bool = False

    def _fit(self, dataset: DataFrame) -> Transformer:
        column_quantiles = quantiles(
            dataset,
            numeric_features(dataset, self.columns),
            [0.5, self.low, self.high],
            self.impute,
        )
        clip_step = Clip(
            {name: bounds for name, (_, *bounds) in column_quantiles.items()}
        )
        return (
            PipelineModel([_build_median_fill(column_quantiles), clip_step])
            if self.impute
            else clip_step
        )


@dataclass(eq=False)
class Rescale(Step):
    """Scale each column as ``(x - center) / scale``. Columns with no training values become null."""

    terms: Mapping[str, Sequence[float | None]]

    @classmethod
    def of(cls, method: str, stats: Mapping[str, ColumnStats]) -> Rescale:
        """Build the transformer for a scaling method from precomputed statistics."""
        return cls(
            {
                name: _get_scaling_params(method, col_stats)
                for name, col_stats in stats.items()
            }
        )

    def columns(self) -> dict[str, Column]:
        """Return the scaling expression for each column."""
        params = self.terms.items()
        return {
            c: F.expr(f"({quoted(c)} - {literal(center)}) / {literal(scale)}")
            for c, (center, scale) in params
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(filter_existing_columns(dataset, self.columns()))


@dataclass(eq=False)
class Scaler(Learner):
    """Scale columns using one of the ``SCALING_METHODS``. Values outside the training range are not clipped."""

    method: str = "z_score"
    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> Rescale:
        validate_scaling_method(self.method)
        return Rescale.of(
            self.method, column_stats(dataset, numeric_features(dataset, self.columns))
        )


@dataclass(eq=False)
class RescaleVector(Step):
    """Scale a vector column element-wise. The vector becomes null if there were no training rows."""

    center: Sequence[float]
    scale: Sequence[float]
    column: str = "features"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = (
            rescale_vector(self.column, self.center, self.scale)
            if len(self.center)
            else F.lit(None)
        )
        return dataset.withColumn(self.column, scaled.cast("array<double>"))


@dataclass(eq=False)
class VectorScaler(Learner):
    """A :class:`Scaler` that scales each dimension of a vector column."""

    method: str = "standard"
    column: str = "features"

    def _fit(self, dataset: DataFrame) -> RescaleVector:
        validate_scaling_method(self.method)
        stats = position_stats(dataset, F.col(self.column))
        params = [
            _get_scaling_params(self.method, stats.get(index, ColumnStats()))
            for index in range(max(stats, default=-1) + 1)
        ]
        return RescaleVector(
            [center for center, _ in params],
            [scale for _, scale in params],
            self.column,
        )


def _build_median_fill(
    column_quantiles: Mapping[str, Sequence[float | None]],
) -> FillNulls:
    return FillNulls(
        {name: median or 0.0 for name, (median, *_) in column_quantiles.items()}
    )


def _get_scaling_params(method: str, stats: ColumnStats) -> list[float | None]:
    return (
        [float(param) for param in compute_center_and_scale(method, stats)]
        if stats.count
        else [None, None]
    )
