"""Exact quantiles and equal-depth buckets without sorting or shuffling the table.

Spark's exact ``percentile`` keeps every distinct value in one task. This module uses radix selection instead: the
first pass counts values by their leading bits, and later passes refine only the relevant buckets. The output of a
pass is bounded by the number of buckets rather than the data size, and a heavily skewed value collapses into a single
bucket. A million rows take two passes and a trillion about four, regardless of partitioning.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.vectors import to_matrix, vector
from scoreloom.operators.ordering import running_sums
from scoreloom.operators.summaries import summarise

# The first pass reads the sign, the exponent and seven mantissa bits, which makes buckets less than 1% wide.
_INITIAL_SHIFT_BITS = 45
_BITS_PER_PASS = 11
_VALUES_LISTED_PER_PASS = 2_000_000


class Buckets(NamedTuple):
    """Ascending, disjoint ranges of a column's finite values. Values in a bucket share the leading bits ``prefix``."""

    prefix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n: np.ndarray
    n_positive: np.ndarray

    def take(self, indexer: np.ndarray) -> Buckets:
        """Select buckets by index array or boolean mask."""
        return Buckets(*(field[indexer] for field in self))

    def merge(self, other: Buckets) -> Buckets:
        """Merge two histograms, combining buckets with the same prefix."""
        combined = Buckets(*map(np.concatenate, zip(self, other)))
        combined = combined.take(np.argsort(combined.prefix, kind="stable"))
        starts = _run_starts(combined.prefix)
        reducers = (np.minimum, np.minimum, np.maximum, np.add, np.add)
        return Buckets(
            *(
                reducer.reduceat(field, starts)
                for reducer, field in zip(reducers, combined)
            )
        )

    def holders(self, places: np.ndarray) -> np.ndarray:
        """Return the indices of the buckets containing the floor and ceiling of each 0-based fractional rank."""
        return np.searchsorted(
            self.n.cumsum(), [np.floor(places), np.ceil(places)], side="right"
        )

    def midpoints(self) -> np.ndarray:
        """Return the midpoint between each pair of adjacent buckets."""
        return self.high[:-1] / 2 + self.low[1:] / 2


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    missing_as_median: bool = False,
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles of each column's finite values; ``None`` if there are none.

    With ``missing_as_median``, null and non-finite values are treated as if imputed with the column median.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Quantile probabilities must lie from 0 to 1.")
    if not columns:
        return {}
    full_precision_limit = _VALUES_LISTED_PER_PASS // (
        len(columns) * len(probabilities)
    )

    def get_bounding_ranks(
        buckets: Buckets, rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper rank of each quantile, and the interpolation weight of the upper one."""
        n_finite = int(buckets.n.sum())
        n_imputed = rows - n_finite if missing_as_median else 0
        target_ranks = [
            Fraction(str(probability)) * (n_finite + n_imputed - 1)
            for probability in probabilities
        ]
        ranks = np.array(
            [
                [math.floor(rank) for rank in target_ranks],
                [math.ceil(rank) for rank in target_ranks],
            ]
        )
        return np.clip((n_finite - 1) / 2, ranks - n_imputed, ranks), np.array(
            [float(rank % 1) for rank in target_ranks]
        )

    def get_refinement_bits(buckets: Buckets, rows: int) -> np.ndarray:
        is_target = np.isin(
            np.arange(len(buckets.n)),
            buckets.holders(get_bounding_ranks(buckets, rows)[0]),
        )
        return is_target * np.where(
            buckets.n <= full_precision_limit, 64, _BITS_PER_PASS
        )

    def interpolate_quantiles(buckets: Buckets, rows: int) -> list[float]:
        ranks, weights = get_bounding_ranks(buckets, rows)
        return _interpolate(
            *_interpolate(*buckets.low[buckets.holders(ranks)], ranks % 1), weights
        ).tolist()

    n_rows, histograms = _build_histograms(
        df.select(vector(columns), F.lit(False)), get_refinement_bits
    )
    return {
        name: (
            interpolate_quantiles(histograms[position], n_rows)
            if position in histograms
            else [None] * len(probabilities)
        )
        for position, name in enumerate(columns)
    }


def column_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute :func:`quantiles` for a single column."""
    return quantiles(df, [column], probabilities)[column]


def equal_depth_histograms(
    df: DataFrame,
    columns: Sequence[str] | Column,
    max_fraction: float,
    label: str | None = None,
) -> dict[int, Buckets]:
    """Build an equal-depth histogram for each non-empty column or vector position.

    Each bucket holds a single distinct value or at most ``max_fraction`` of the values. With a 0/1 ``label`` column,
    the buckets also count positive rows.
    """

    def get_refinement_bits(buckets: Buckets, _: int) -> np.ndarray:
        size_ratio = buckets.n / (max_fraction * buckets.n.sum())
        return np.where(size_ratio > 1, np.ceil(np.log2(8 * size_ratio)), 0).astype(int)

    values = columns if isinstance(columns, Column) else vector(columns)
    return _build_histograms(
        df.select(values, F.col(label).eqNullSafe(1) if label else F.lit(False)),
        get_refinement_bits,
    )[1]


def grouped_quantiles(
    counts_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for any number of groups, given each distinct ``value`` and its count ``n``."""
    cumulative_df = running_sums(counts_df, ["value"], {"n": F.col("n")}, by)
    quantile_cols = []
    for name, probability in probabilities.items():
        rank = f"{probability}BD * (n_total - 1)"
        low, high = (
            f"min(value) FILTER (WHERE n_so_far > {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        quantile_cols.append(
            F.expr(f"{low} + ({high} - {low}) * double(max({rank}) % 1)").alias(name)
        )
    return cumulative_df.groupBy(*by).agg(F.sum("n").alias("n_rows"), *quantile_cols)


class _ScanRanges(NamedTuple):
    """A column's value ranges to scan in one pass, and the number of trailing bits to mask in each."""

    start: np.ndarray
    stop: np.ndarray
    unread_bits: np.ndarray


_FULL_FINITE_RANGE = _ScanRanges(
    *map(np.atleast_1d, (-sys.float_info.max, sys.float_info.max, _INITIAL_SHIFT_BITS))
)


def _build_histograms(
    rows: DataFrame, get_refinement_bits: Callable[[Buckets, int], np.ndarray]
) -> tuple[int, dict[int, Buckets]]:
    """Return the row count and a histogram per vector position for rows of ``(vector, is_positive)``.

    Each bucket is refined until it holds one distinct value or ``get_refinement_bits`` returns 0 for it.
    """

    def merge(left: tuple, right: tuple) -> tuple[int, list[Buckets]]:
        return left[0] + right[0], [
            a.merge(b) for a, b in zip(left[1], right[1], strict=True)
        ]

    n_rows, initial_histograms = summarise(
        rows, partial(_count_batch, None), merge
    ) or (0, [])
    histograms = {
        position: buckets
        for position, buckets in enumerate(initial_histograms)
        if len(buckets.n)
    }
    while True:
        spans = {}
        for position, buckets in histograms.items():
            bits = get_refinement_bits(buckets, n_rows) * (buckets.low < buckets.high)
            if bits.any():
                to_refine, histograms[position] = buckets.take(bits > 0), buckets.take(
                    bits == 0
                )
                _, differing_bits = np.frexp(
                    _sortable_bits(to_refine.high) - _sortable_bits(to_refine.low)
                )
                spans[position] = _ScanRanges(
                    to_refine.low,
                    to_refine.high,
                    np.maximum(differing_bits - bits[bits > 0], 0),
                )
        if not spans:
            return n_rows, histograms
        for position, refined in zip(
            spans, summarise(rows, partial(_count_batch, spans), merge)[1]
        ):
            histograms[position] = histograms[position].merge(refined)


def _count_batch(
    spans: dict[int, _ScanRanges] | None, batch: pa.RecordBatch
) -> tuple[int, list[Buckets]]:
    columns = to_matrix(batch[0]).T
    positive_indices = np.flatnonzero(batch[1].to_numpy(zero_copy_only=False))
    spans = spans or dict.fromkeys(range(len(columns)), _FULL_FINITE_RANGE)
    return batch.num_rows, [
        _count_buckets(columns[position], positive_indices, ranges)
        for position, ranges in spans.items()
    ]


def _count_buckets(
    values: np.ndarray, positive_indices: np.ndarray, spans: _ScanRanges
) -> Buckets:
    # Adding 0 normalises -0 to 0, since their bit patterns differ.
    sorted_values = np.sort(values + 0.0)
    sorted_positives = np.sort(values[positive_indices])
    offsets = np.searchsorted(sorted_values, spans.start)
    sizes = np.searchsorted(sorted_values, spans.stop, side="right") - offsets
    values_in_range = sorted_values[
        np.arange(sizes.sum()) + np.repeat(offsets + sizes - sizes.cumsum(), sizes)
    ]
    prefix = _sortable_bits(values_in_range) & np.repeat(-1 << spans.unread_bits, sizes)
    starts = _run_starts(prefix)
    n = np.diff(starts, append=len(values_in_range))
    low = values_in_range[starts]
    high = values_in_range[starts + n - 1]
    n_positive = np.searchsorted(
        sorted_positives, high, side="right"
    ) - np.searchsorted(sorted_positives, low)
    return Buckets(prefix[starts], low, high, n, n_positive)


def _sortable_bits(values: np.ndarray) -> np.ndarray:
    """Reinterpret doubles as order-preserving integers, inverting the magnitude bits of negative values."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def _interpolate(low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return low + (high - low) * weight
