"""Find all anchor-row pairs whose inner product meets a threshold (based on L2AP; Anastasiu and Karypis, 2014).

Anchors are stored in an inverted index, omitting each anchor's suffix whose norm is too small to reach its threshold
alone. Rows accumulate partial scores from the index. The omitted dimensions contribute at most the product of the two
suffix norms, which prunes most pairs; only the remaining candidates are fully scored. All scores are exact integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from scoreloom.llm.tiles import pair_sums

# Dimensions per band. Each band shares a posting list, so accumulating a list is a single matrix product.
BAND_WIDTH = 32
# Norms are scaled up by this factor so that rounding error never prunes a valid pair.
_MARGIN = 1 + 1e-9


class SuffixNormVectors(NamedTuple):
    """Integer ``vectors`` and their ``suffix_norms``: the L2 norm from each dimension onward, with a trailing 0."""

    vectors: np.ndarray
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> SuffixNormVectors:
        """Compute the suffix norms of ``vectors``, whose inner products must fit in 64 bits."""
        squared_norms = np.zeros((len(vectors), vectors.shape[1] + 1))
        squared_norms[:, :-1] = np.square(vectors[:, ::-1], dtype=float).cumsum(axis=1)[
            :, ::-1
        ]
        if squared_norms[:, 0].max(initial=0) * _MARGIN >= 2.0**63:
            raise ValueError(
                "A vector is too long for its inner products to fit 64 bits."
            )
        return cls(vectors, np.sqrt(squared_norms) * _MARGIN)

    def take(self, rows: np.ndarray) -> SuffixNormVectors:
        """Return the vectors and suffix norms selected by ``rows``."""
        return SuffixNormVectors(self.vectors[rows], self.suffix_norms[rows])


class Postings(NamedTuple):
    """Posting list for a ``band`` of dimensions: the ``anchors`` with an indexed entry in it, and their ``weights``."""

    band: slice
    anchors: np.ndarray
    weights: np.ndarray


class PrefixIndex(NamedTuple):
    """Inverted index of anchor prefixes. ``cuts`` holds the prefix lengths and ``omitted`` the unindexed suffixes."""

    postings: list[Postings]
    cuts: np.ndarray
    omitted: np.ndarray

    @classmethod
    def of(
        cls, anchors: SuffixNormVectors, thresholds: np.ndarray, max_row_norm: float
    ) -> PrefixIndex:
        """Build the index, omitting each anchor's longest suffix that cannot reach its threshold with any row."""
        num_dims = anchors.vectors.shape[1]
        cuts = np.sum(
            anchors.suffix_norms[:, :-1] * max_row_norm >= thresholds[:, None], axis=1
        )
        prefixes = anchors.vectors * (np.arange(num_dims) < cuts[:, None])
        postings = []
        for start in range(0, cuts.max(), BAND_WIDTH):
            band = slice(start, min(start + BAND_WIDTH, cuts.max()))
            anchor_idx = np.flatnonzero(prefixes[:, band].any(axis=1))
            postings.append(Postings(band, anchor_idx, prefixes[anchor_idx, band]))
        return cls(postings, cuts, anchors.vectors - prefixes)

    def partial_scores(self, rows: np.ndarray, max_score: float) -> np.ndarray:
        """Return prefix inner products indexed ``[anchor, row]``, in the fastest dtype exact up to ``max_score``."""
        dtype = (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**53 else np.int64
        )
        scores = np.zeros((len(self.cuts), len(rows)), dtype)
        for band, anchors, weights in self.postings:
            anchor_idx = anchors if len(anchors) < len(scores) else slice(None)
            scores[anchor_idx] += weights.astype(dtype) @ rows[:, band].astype(dtype).T
        return scores


def threshold_join(
    anchors: SuffixNormVectors,
    rows: SuffixNormVectors,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return ``(anchor, row, score)`` for every pair scoring between its anchor's ``low`` and ``high``, inclusive."""
    max_row_norm = rows.suffix_norms[:, 0].max()
    max_scores = anchors.suffix_norms[:, 0] * max_row_norm
    index = PrefixIndex.of(anchors, low, max_row_norm)
    partial_scores = index.partial_scores(rows.vectors, max_scores.max())

    # Prune most pairs in one comparison using the maximum row suffix norm, then refine with each row's own norm.
    anchor_suffix_norms = anchors.suffix_norms[np.arange(len(low)), index.cuts]
    tolerance = max_scores * (_MARGIN - 1)
    suffix_bound = (
        anchor_suffix_norms * rows.suffix_norms.max(axis=0)[index.cuts] + tolerance
    )
    anchor, row = np.divmod(
        np.flatnonzero(partial_scores >= (low - suffix_bound)[:, None]),
        partial_scores.shape[1],
    )
    scores = partial_scores[anchor, row].astype(np.int64)
    suffix_bound = (
        anchor_suffix_norms[anchor] * rows.suffix_norms[row, index.cuts[anchor]]
        + tolerance[anchor]
    )
    candidates = np.flatnonzero(
        (scores + suffix_bound >= low[anchor]) & (scores - suffix_bound <= high[anchor])
    )
    anchor = anchor[candidates]
    row = row[candidates]
    scores = scores[candidates]

    suffixes = (
        np.ascontiguousarray(vectors[:, index.cuts.min() :])
        for vectors in (index.omitted, rows.vectors)
    )
    scores += pair_sums(np.multiply, *suffixes, (anchor, row))
    is_match = (scores >= low[anchor]) & (scores <= high[anchor])
    return anchor[is_match], row[is_match], scores[is_match]
