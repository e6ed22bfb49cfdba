"""Single-pass computation of vector means and centred cross products.

These are sufficient statistics for linear models, PCA and feature scaling. Their size depends only on the number of
features, and moments computed on separate partitions can be merged (Chan et al., 1979).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from scoreloom.functions.vectors import to_matrix
from scoreloom.operators.summaries import summarise

MAX_GROUPS = 1_000
_ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Count, mean, min, max and scatter matrix (sum of centred outer products) of vectors with no missing values."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows. Shifting by the first row centres constant columns at exactly 0."""
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(
            len(matrix),
            matrix[0] + offset,
            shifted.T @ shifted,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.minimum, other.minimum),
            np.maximum(self.maximum, other.maximum),
        )

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation of each feature."""
        return np.sqrt(np.diag(self.scatter) / self.count)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN for constant features."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)

    def without(self, vector: np.ndarray) -> Moments:
        """Return the moments with one vector removed. Requires at least two vectors; min and max are not updated."""
        delta = vector - self.mean
        scatter = self.scatter - np.outer(delta, delta) * (
            self.count / (self.count - 1)
        )
        has_variance = np.diag(scatter) > _ROUNDING_NOISE * np.diag(self.scatter)
        mean = self.mean - delta / (self.count - 1)
        return Moments(
            self.count - 1,
            mean,
            scatter * np.outer(has_variance, has_variance),
            self.minimum,
            self.maximum,
        )

    def select(self, positions: Sequence[int]) -> Moments:
        """Return the moments of the features at the given positions."""
        indices = list(positions)
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            self.count,
            self.mean[indices],
            scatter,
            self.minimum[indices],
            self.maximum[indices],
        )


def moments(df: DataFrame, vectors: str | Column) -> Moments | None:
    """Compute the moments of a vector column, or return ``None`` if ``df`` is empty."""
    return summarise(df.select(vectors), lambda batch: Moments.of(to_matrix(batch[0])))


def grouped_moments(
    df: DataFrame, vectors: str | Column, group: str | Column
) -> dict[int, Moments]:
    """Compute moments for a small number of integer-keyed groups, such as folds, in one pass without shuffling rows."""

    def summarise_batch(batch: pa.RecordBatch) -> dict[int, Moments]:
        matrix = to_matrix(batch[0])
        groups = batch[1].to_numpy()
        return {
            int(key): Moments.of(matrix[groups == key])
            for key in _check_group_limit(np.unique(groups))
        }

    def merge(
        left: dict[int, Moments], right: dict[int, Moments]
    ) -> dict[int, Moments]:
        return _check_group_limit(
            left
            | right
            | {key: left[key] + right[key] for key in left.keys() & right.keys()}
        )

    return summarise(df.select(vectors, group), summarise_batch, merge) or {}


def _check_group_limit(groups):
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"Moments are kept for at most {MAX_GROUPS:,} groups.")
    return groups
