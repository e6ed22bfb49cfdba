"""PCA whitening: center embeddings and scale their principal components to unit variance.

The first pass sums the vectors, and the second sums their centered outer products. Tasks emit only partial sums, which
are merged by tree aggregation, so no vectors are shuffled and the driver holds a single covariance matrix. The tasks
also drop invalid vectors, because a filter in the query plan would recompute a derived vector column per condition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.vectors import map_vectors, to_matrix
from scoreloom.llm.eigen import compute_eigenpairs
from scoreloom.llm.tiles import has_finite_entries
from scoreloom.operators.summaries import summarise

# A variance below this fraction of the largest is mostly rounding error, which whitening would amplify.
_MIN_VARIANCE_RATIO = 1e-11

# Maps vector length to [count, *sums], stored as Python numbers so that integer sums stay exact.
_TotalsByDimension = dict[int, np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """The ``count`` and ``sums`` of the fitted vectors, and the retained unit ``axes [dimension, component]``."""

    count: int
    sums: list[int | float]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def accepts(self, vectors: pa.Array) -> np.ndarray:
        """Return a mask of the vectors that are finite and match the fitted dimension."""
        return _valid_vector_lengths(vectors) == len(self.sums)

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the fitted mean from each row."""
        return _center_vectors(vectors, self.count, self.sums)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Center each row, project it onto the principal axes and scale to unit variance."""
        return self.centre(vectors) @ (self.axes / np.sqrt(self.variances))

    def transform(
        self, df: DataFrame, vector_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add or replace ``output_col`` with whitened vectors, keeping only finite vectors of the fitted dimension."""
        whitened = map_vectors(
            df.sparkSession, vector_col, self.whiten, "array<double>"
        )
        is_valid = (
            has_finite_entries(vector_col)
            & (F.size(vector_col) == len(self.sums))
            & F.lit(self.count > 0)
        )
        return df.filter(is_valid).withColumn(output_col, whitened)

    def identity_error(
        self, df: DataFrame, vector_col: str = "embedding"
    ) -> float | None:
        """Return the whitened covariance's maximum absolute deviation from the identity, or ``None`` if it is empty."""
        covariance = _compute_covariance(
            df.select(vector_col), len(self.sums), self.whiten
        )
        return (
            float(np.abs(covariance - np.eye(len(covariance))).max())
            if covariance.size
            else None
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit the top ``components`` principal components (default: all) from the population covariance of valid vectors.

    A vector is invalid if it is null or empty, contains a null, NaN or infinity, or does not have the most common
    length (ties go to the shorter). Duplicate rows are counted each time, and only ``vector_col`` is read. Integer
    vectors are summed and centered exactly. Zero-variance directions cannot be whitened and are dropped, so an empty
    table or identical vectors yield no components. Equal variances get an arbitrary orthonormal basis of their subspace.
    """
    vectors = df.select(vector_col)
    totals = summarise(vectors, _compute_batch_totals, _merge_totals)
    if not totals:
        return WhiteningModel(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    count, *sums = totals[max(sorted(totals), key=lambda dim: totals[dim][0])]
    covariance = _compute_covariance(
        vectors, len(sums), partial(_center_vectors, count=count, sums=sums)
    )
    variances, axes = compute_eigenpairs(covariance)
    selected = np.flatnonzero(variances > _MIN_VARIANCE_RATIO * variances[0])[
        :components
    ]
    return WhiteningModel(
        count, sums, axes[:, selected], variances[selected], float(covariance.trace())
    )


def _valid_vector_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or -1 if it is null, empty or contains a null or non-finite value."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    is_finite = (
        pc.is_finite(vectors.flatten()).fill_null(False).to_numpy(zero_copy_only=False)
    )
    dims = np.where(lengths > 0, lengths, -1)
    dims[lengths.cumsum().searchsorted(np.flatnonzero(~is_finite), side="right")] = -1
    return dims


def _compute_batch_totals(batch: pa.RecordBatch) -> _TotalsByDimension:
    dims, totals = _valid_vector_lengths(batch[0]), {}
    for dim in np.unique(dims[dims > 0]).tolist():
        matrix = to_matrix(batch[0].filter(dims == dim))
        if matrix.dtype.kind == "i":
            high, low = (
                half.sum(axis=0).astype(object)
                for half in np.divmod(matrix.astype(np.int64), 2**32)
            )
            sums = high * 2**32 + low
        else:
            sums = matrix.sum(axis=0, dtype=float)
        totals[dim] = np.array([len(matrix), *sums.tolist()], object)
    return totals


def _merge_totals(
    left: _TotalsByDimension, right: _TotalsByDimension
) -> _TotalsByDimension:
    return {dim: left.get(dim, 0) + right.get(dim, 0) for dim in left | right}


def _center_vectors(
    vectors: np.ndarray, count: int, sums: list[int | float]
) -> np.ndarray:
    if vectors.dtype.kind == "i" and isinstance(sums[0], int):
        quotient, remainder = np.array([divmod(total, count) for total in sums]).T
        return (vectors - quotient) - remainder / count
    return vectors - np.array(sums, float) / count


def _compute_covariance(
    vectors: DataFrame, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the covariance of the valid vectors of length ``dim`` after applying ``transform``.

    Any residual mean left by rounding is subtracted.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray | int:
        valid_vectors = batch[0].filter(_valid_vector_lengths(batch[0]) == dim)
        if not len(valid_vectors):
            return 0
        augmented = np.column_stack(
            [np.ones(len(valid_vectors)), transform(to_matrix(valid_vectors))]
        )
        return augmented.T @ augmented

    sums = summarise(vectors, compute_gram_matrix)
    moments = sums / sums[0, 0] if isinstance(sums, np.ndarray) else np.ones((1, 1))
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
