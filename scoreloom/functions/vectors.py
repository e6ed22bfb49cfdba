"""Feature vectors, held as ``array<double>`` columns of one length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.sql import array_literal, as_double, literal, quoted
from scoreloom.runtime import ship_package

_TERMS_PER_GROUP = 16


def vector(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    return F.expr(f"CAST(array({', '.join(map(as_double, columns))}) AS ARRAY<DOUBLE>)")


def is_complete_vector(name: str, size: int) -> Column:
    """Return whether the array contains exactly ``size`` elements, all finite. The result is never null."""
    x = quoted(name)
    # array_contains returns null, not false, when the value is absent and the array contains a null.
    all_finite = (
        f"NOT array_contains({x}, double('-inf')) AND array_max({x}) < double('inf')"
    )
    return F.expr(f"coalesce(size({x}) = {size} AND {all_finite}, false)")


def rescale_vector(
    name: str, center: Sequence[float], scale: Sequence[float]
) -> Column:
    """Apply ``(x - center) / scale`` element-wise."""
    return F.expr(
        f"transform({quoted(name)}, (x, i) -> (x - {array_literal(center)}[i]) / {array_literal(scale)}[i])"
    )


def dot(name: str, weights: Sequence[float]) -> Column:
    """Compute the dot product with constant weights, using a shallow expression tree that supports codegen."""
    terms = [
        f"{quoted(name)}[{i}] * {literal(weight)}"
        for i, weight in enumerate(weights)
        if weight != 0
    ]
    groups = [
        " + ".join(terms[i : i + _TERMS_PER_GROUP])
        for i in range(0, len(terms), _TERMS_PER_GROUP)
    ]
    return F.expr(" + ".join(f"({group})" for group in groups) or "0D")


def vector_mean(name: str) -> Column:
    """Compute the element-wise mean of a group's vectors, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.mean(array_to_vector(F.col(name))))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a NumPy matrix. Null elements become NaN."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if vectors.null_count or (lengths != lengths[0]).any():
        raise ValueError("Feature vectors must be present and of one length.")
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), lengths[0])
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(
    spark: SparkSession,
    vector_col: str | Column,
    func: Callable[..., np.ndarray],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply a NumPy function to each Arrow batch of a vector column.

    ``func`` receives the batch as a matrix, plus any numeric ``extra_cols``, and returns a scalar or vector per row.
    """
    ship_package(spark)

    def apply(*columns):
        result = func(
            to_matrix(columns[0]), *(column.to_numpy() for column in columns[1:])
        )
        return pa.array(result) if result.ndim == 1 else from_matrix(result)

    return F.arrow_udf(apply, return_type)(vector_col, *extra_cols)
