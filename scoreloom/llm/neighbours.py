"""Exact nearest neighbour search using a block matrix join on int8-quantised vectors.

Multiplying two blocks of codes estimates all their pairwise scores. The norms of the quantisation residuals bound the
error of each estimate, so most pairs can be pruned safely. Only the remaining pairs are rescored with the original
vectors. The search needs no training, covers every row, and has a recall of 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.tiles import (
    QUERIES_PER_STRIP,
    TopKLists,
    Tiling,
    limit_duplicate_rows,
    has_finite_entries,
    to_padded_matrix,
    pair_sums,
)

MEASURES = ("inner_product", "cosine", "euclidean")

_INT8_MAX = 127
# Up to this width, dot products of codes are integers that float32 represents exactly.
_MAX_FLOAT32_WIDTH = 2**24 // _INT8_MAX**2
# Tolerance, relative to the vector norms, that covers all float64 rounding error.
_MARGIN = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    measure: str = "inner_product",
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``(query_id, rank, neighbour_id, score)``.

    Both tables need an integer ``key`` and a ``vector``; other columns are ignored. A query never matches the row with
    its own key. ``score`` is the ``measure`` in double precision. Results are ranked by descending inner product or
    cosine similarity, or by ascending Euclidean distance. Ties are broken by the smaller key.

    Rows are dropped if the key or vector is null, or if the vector contains a null, NaN or infinity. Zero and empty
    vectors are also dropped, except for Euclidean distance. Shorter vectors are zero-padded. Rows that share a key are
    treated as duplicates and count once. If either table is empty, the result is empty.
    """
    if measure not in MEASURES or k < 1:
        raise ValueError(
            f"k must be positive and the measure one of {', '.join(MEASURES)}."
        )

    def select_valid_rows(df: DataFrame) -> DataFrame:
        rows = df.select(
            F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
        )
        rows = rows.filter(F.isnotnull("id") & has_finite_entries("vector"))
        return (
            rows
            if measure == "euclidean"
            else rows.filter("array_max(vector) > 0 OR array_min(vector) < 0")
        )

    queries = select_valid_rows(queries)
    candidates = select_valid_rows(candidates)
    tiling = Tiling.of(queries, candidates, k)
    top_k = tiling.search(
        queries,
        candidates,
        partial(_search_tile, k, measure, tiling.width),
        k,
        "double",
    )
    hits = top_k.selectExpr("id", "scores", "posexplode(ids) AS (place, neighbour_id)")
    score_expr = (
        "sqrt(abs(scores[place]))" if measure == "euclidean" else "scores[place]"
    )
    return hits.selectExpr(
        "id AS query_id", "place + 1 AS rank", "neighbour_id", f"{score_expr} AS score"
    )


class QuantisedVectors(NamedTuple):
    """Vectors as int8 ``codes`` with a per-vector ``scale``, norm (``length``) and residual norm (``error``)."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise each vector to int8, scaling its largest absolute value to 127."""
        scale = np.maximum(
            np.abs(vectors).max(axis=1) / _INT8_MAX, np.finfo(float).tiny
        )
        scaled = vectors / scale[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = scale * np.linalg.norm(scaled, axis=1)
        return cls(
            codes,
            scale,
            norms,
            scale * np.linalg.norm(scaled - codes, axis=1) + _MARGIN * norms,
        )


def estimate_scores(
    queries: QuantisedVectors, rows: QuantisedVectors, is_distance: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimates and error bounds for all pairwise inner products or negated squared distances.

    With ``q = a + e`` and ``x = b + f``, the estimate ``ab`` has error ``ex + af``, bounded using Cauchy-Schwarz.
    """
    # NumPy matrix multiplication is fast only for floats, so cast the integer codes.
    float_dtype = (
        np.float32 if rows.codes.shape[1] <= _MAX_FLOAT32_WIDTH else np.float64
    )
    estimates = (
        queries.codes.astype(float_dtype) @ rows.codes.astype(float_dtype).T
    ) * rows.scale
    estimates *= queries.scale[:, None]
    max_error = np.column_stack(
        [queries.error, queries.length + queries.error]
    ) @ np.array([rows.length, rows.error])
    if is_distance:
        squared_norm_sums = np.add.outer(
            np.square(queries.length), np.square(rows.length)
        )
        return (
            2 * estimates - squared_norm_sums,
            2 * max_error + _MARGIN * squared_norm_sums,
        )
    return estimates, max_error


def _search_tile(
    k: int,
    measure: str,
    width: int,
    queries: pa.RecordBatch,
    blocks: Iterator[pa.RecordBatch],
) -> TopKLists:
    def read_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = to_padded_matrix(batch["vector"], width, np.float64)
        if measure == "cosine":
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return batch["id"].to_numpy(), vectors

    is_distance = measure == "euclidean"
    term_fn = (
        (lambda left, right: -np.square(left - right)) if is_distance else np.multiply
    )
    (query_ids, query_vectors), top_k = read_vectors(queries), TopKLists(
        len(queries), k, np.float64(-np.inf)
    )
    strips = [
        slice(start, start + QUERIES_PER_STRIP)
        for start in range(0, len(queries), QUERIES_PER_STRIP)
    ]
    quantised_strips = [QuantisedVectors.of(query_vectors[strip]) for strip in strips]
    for ids, vectors in map(read_vectors, blocks):
        # Ids ascend and break ties, so only the first k + 1 copies of a vector matter (one may be the query itself).
        retained = limit_duplicate_rows(vectors, k + 1)
        ids, vectors = ids[retained], vectors[retained]
        quantised_block = QuantisedVectors.of(vectors)
        for strip, quantised_strip in zip(strips, quantised_strips):
            estimates, max_error = estimate_scores(
                quantised_strip, quantised_block, is_distance
            )
            query_idx, row_idx = _prune_candidates(
                estimates, max_error, top_k.floors[strip], k
            )
            query_idx += strip.start
            is_not_self = query_ids[query_idx] != ids[row_idx]
            query_idx = query_idx[is_not_self]
            row_idx = row_idx[is_not_self]
            top_k.offer(
                query_idx,
                ids[row_idx],
                pair_sums(term_fn, query_vectors, vectors, (query_idx, row_idx)),
            )
    return top_k


def _prune_candidates(
    estimates: np.ndarray, max_error: np.ndarray, cutoffs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of pairs whose upper bound reaches a lower bound on the k-th best score."""
    cutoffs, unfilled = cutoffs.copy(), np.flatnonzero(np.isneginf(cutoffs))
    if estimates.shape[1] > k:
        # Use the top k + 1 because the query's own row may be among them.
        cutoffs[unfilled] = np.partition(
            estimates[unfilled] - max_error[unfilled], -k - 1, axis=1
        )[:, -k - 1]
    return np.divmod(
        np.flatnonzero(~(estimates + max_error < cutoffs[:, None])), estimates.shape[1]
    )
