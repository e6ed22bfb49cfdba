"""Mine hard negatives for contrastive training: rows with a different label that score slightly below a positive.

Positives and negatives are both found by a top-k search within a score window. The k-th score is not known in advance,
so each anchor starts with a threshold near the top of its windows, where a threshold join is cheap, and lowers it until
its top-k lists are full. After that, the threshold is the minimum score that could still enter one of the lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.threshold_join import SuffixNormVectors, threshold_join
from scoreloom.llm.tiles import (
    QUERIES_PER_STRIP,
    TopKLists,
    Tiling,
    limit_duplicate_rows,
    has_finite_entries,
    to_padded_matrix,
)

_INT64_MAX = 2**63 - 1
# Successive thresholds, as fractions of an anchor's maximum possible score. Once exhausted, no threshold is imposed.
_THRESHOLD_FRACTIONS = np.array([0.7, 0.5, 0.3, 0.15, 0.0])

_Quantiser = Callable[[pa.Array], np.ndarray]


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return training triples as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Each vector entry ``x`` is quantised to ``floor(scale * x)``, and a candidate's score is its exact inner product
    with the anchor. Candidates are ranked by descending score, with ties broken by the smaller key. An anchor's
    positives are the top ``n_positives`` candidates with the same label, excluding itself. Each positive's negatives
    are the top ``n_negatives`` candidates with a different label that score between ``window[0]`` and ``window[1]``
    times the positive's score, inclusive. If fewer qualify, all are used. A positive with an empty window, including
    any that scores below 0, produces no triples.

    Both inputs need an integer ``key``, a ``vector`` and a ``label`` column; other columns are not read. A row is
    dropped if any of these is null or its vector contains a null, NaN or infinity. Short and empty vectors are
    zero-padded. Rows with the same key are duplicates and count once. If either input is empty, the result is empty.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] < window[1] <= 1:
        raise ValueError(
            "Both counts must be positive, and the window must rise within 0 to 1."
        )

    def select_valid_rows(df: DataFrame) -> DataFrame:
        projected = df.select(F.col(key).cast("bigint"), label, vector).toDF(
            "id", "label", "vector"
        )
        return projected.filter(
            F.isnotnull("id") & F.isnotnull("label") & has_finite_entries("vector")
        )

    def search_windows(
        query_anchors: DataFrame,
        lower_bounds: Column,
        upper_bounds: Column,
        count: int,
        same_label: bool,
    ) -> DataFrame:
        queries = query_anchors.select(
            *anchors.columns, lower_bounds.alias("lows"), upper_bounds.alias("highs")
        )
        search_tile = partial(
            _search_tile,
            count,
            same_label,
            partial(_quantise_vectors, tiling.width, scale),
        )
        return tiling.search(queries, candidates, search_tile, count, "bigint")

    anchors, candidates = select_valid_rows(anchors), select_valid_rows(candidates)
    tiling = Tiling.of(anchors, candidates, n_positives * (n_negatives + 1))
    positives = search_windows(
        anchors, F.lit([-_INT64_MAX]), F.lit([_INT64_MAX]), n_positives, same_label=True
    )
    positives = positives.selectExpr(
        "id", "ids AS positive_ids", "scores AS positive_scores"
    )
    # Scores are sorted descending, so those below 0 come last and dropping them keeps windows aligned with positives.
    query_anchors = anchors.join(
        positives.filter("positive_scores[0] >= 0").hint("merge"), "id"
    )
    negatives = search_windows(
        query_anchors,
        _scale_positive_scores(window[0], round_up=True),
        _scale_positive_scores(window[1]),
        n_negatives,
        same_label=False,
    )
    return (
        negatives.join(positives.hint("merge"), "id")
        .selectExpr("*", "posexplode(ids) AS (place, negative_id)")
        .selectExpr(
            "id AS anchor_id",
            "positive_ids[list_no] AS positive_id",
            "place + 1 AS rank",
            "negative_id",
            "positive_scores[list_no] AS positive_score",
            "scores[place] AS negative_score",
        )
    )


def _scale_positive_scores(factor: float, round_up: bool = False) -> Column:
    """Multiply the non-negative ``positive_scores`` by a decimal factor and round to integers, in exact arithmetic."""
    numerator, denominator = Fraction(str(factor)).as_integer_ratio()
    scaled_expr = f"(CAST(score AS DECIMAL(19, 0)) * {numerator} + {denominator - 1 if round_up else 0}) DIV {denominator}"
    return F.expr(
        f"transform(filter(positive_scores, score -> score >= 0), score -> {scaled_expr})"
    )


def _quantise_vectors(width: int, scale: float, vectors: pa.Array) -> np.ndarray:
    """Quantise vectors to int64. This runs within each tile so that float32 vectors are shuffled at half the size."""
    scaled = scale * to_padded_matrix(
        vectors.cast(pa.list_(pa.float64()), safe=False), width, np.float64
    )
    return np.floor(scaled).clip(-(2**62), 2**62).astype(np.int64)


def _search_tile(
    count: int,
    same_label: bool,
    rounded: _Quantiser,
    anchors: pa.RecordBatch,
    blocks: Iterator[pa.RecordBatch],
) -> TopKLists:
    windows = _ScoreWindows(anchors, count, same_label, rounded)
    for block in blocks:
        windows.fill_from(block)
    return windows.best


class _ScoreWindows:
    """Score windows for a tile's anchors. ``best`` holds the top-k candidates found so far in each window."""

    def __init__(
        self, anchors: pa.RecordBatch, count: int, same_label: bool, rounded: _Quantiser
    ):
        self._known_labels = anchors["label"].unique()
        self._same_label = same_label
        self._rounded = rounded
        self._ids, self._labels, vectors = self._read(anchors)
        self._anchors = SuffixNormVectors.of(vectors)
        n_windows = anchors["lows"].value_lengths().to_numpy()
        window_mask = np.arange(n_windows.max()) < n_windows[:, None]
        self._lows = np.where(
            window_mask,
            to_padded_matrix(anchors["lows"], window_mask.shape[1], np.int64),
            _INT64_MAX,
        )
        self._highs = np.where(
            window_mask,
            to_padded_matrix(anchors["highs"], window_mask.shape[1], np.int64),
            -_INT64_MAX,
        )
        self._times_lowered = np.zeros(len(anchors), np.intp)
        self.best = TopKLists(window_mask.size, count, np.int64(-_INT64_MAX))

    def fill_from(self, block: pa.RecordBatch) -> None:
        """Update each window's top-k list with the qualifying candidates in a block."""
        ids, labels, vectors = self._read(block)
        # Ids ascend within a label, so duplicates after the first k + 1 lose the tie-break even if one is the anchor.
        retained = limit_duplicate_rows(
            np.column_stack([labels, vectors]), self.best.length + 1
        )
        ids = ids[retained]
        labels = labels[retained]
        candidates = SuffixNormVectors.of(vectors[retained])
        eligible_anchors = np.flatnonzero(
            np.isin(self._labels, labels) | (not self._same_label)
        )
        for start in range(0, len(eligible_anchors), QUERIES_PER_STRIP):
            active = eligible_anchors[start : start + QUERIES_PER_STRIP]
            upper_bounds = self._highs[active].max(axis=1)
            while len(active):
                thresholds = self._thresholds(
                    active, candidates.suffix_norms[:, 0].max()
                )
                anchor_idx, candidate_idx, scores = threshold_join(
                    self._anchors.take(active), candidates, thresholds, upper_bounds
                )
                self._offer(
                    active[anchor_idx],
                    ids[candidate_idx],
                    labels[candidate_idx],
                    scores,
                )
                is_incomplete = self._least_wanted(active) < thresholds
                active = active[is_incomplete]
                upper_bounds = thresholds[is_incomplete] - 1
                self._times_lowered[active] += 1

    def _read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = (
            pc.index_in(batch["label"], self._known_labels).fill_null(-1).to_numpy()
        )
        return batch["id"].to_numpy(), labels, self._rounded(batch["vector"])

    def _least_wanted(self, anchors: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._lows[anchors], self.best.floors.reshape(self._lows.shape)[anchors]
        ).min(axis=1)

    def _thresholds(self, anchors: np.ndarray, max_candidate_norm: float) -> np.ndarray:
        max_scores = np.minimum(
            self._highs[anchors].max(axis=1),
            self._anchors.suffix_norms[anchors, 0] * max_candidate_norm,
        )
        steps = self._times_lowered[anchors]
        thresholds = (
            max_scores * _THRESHOLD_FRACTIONS.take(steps, mode="clip")
        ).astype(np.int64)
        return np.maximum(
            np.where(steps < len(_THRESHOLD_FRACTIONS), thresholds, -_INT64_MAX),
            self._least_wanted(anchors),
        )

    def _offer(
        self,
        anchors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        is_eligible = ((self._labels[anchors] == labels) == self._same_label) & (
            self._ids[anchors] != ids
        )
        is_in_window = (self._lows[anchors] <= scores[:, None]) & (
            scores[:, None] <= self._highs[anchors]
        )
        pair_idx, window_idx = np.nonzero(is_in_window & is_eligible[:, None])
        self.best.offer(
            anchors[pair_idx] * self._lows.shape[1] + window_idx,
            ids[pair_idx],
            scores[pair_idx],
        )
