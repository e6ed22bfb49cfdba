"""Trainable word vectors that combine a whole-word embedding with character n-gram embeddings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from scoreloom.llm.arrays import lengths_to_offsets, concat_ranges
from scoreloom.llm.words import Words

NGRAM_BYTES = (4, 6, 8)
EMBEDDING_SIZE = 6
MIN_COUNT = 3

_PRIOR_COUNT = 4
_INIT_SCALE = 0.02
_LEARNING_RATE = 0.04
# An embedding keeps its initial value until its accumulated gradient is this many standard errors from 0.
_L1_THRESHOLD = 1.2


class SubwordFeatures(NamedTuple):
    """Features for a batch of words. Word ``i`` has one entry in ``whole`` and ``sizes[i]`` entries in ``grams``."""

    whole: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_distinct(cls, words: Words) -> tuple[SubwordFeatures, np.ndarray]:
        """Return the features of the distinct words and the inverse index. N-grams include word boundaries."""
        codes, word_hashes = pd.factorize(words.hashes)
        representatives = np.empty(len(word_hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        starts = words.starts[representatives]
        ends = words.ends[representatives]
        positions = concat_ranges(starts - 1, ends - starts)
        # Mask out bytes outside the word so that its features do not depend on adjacent words.
        windows = words.load(positions, np.repeat(ends, ends - starts) - positions)
        windows[lengths_to_offsets(ends - starts)[:-1]] &= ~np.uint64(255)
        ngrams = np.stack(
            [windows | np.uint64(2**64 - 256**n) for n in NGRAM_BYTES], axis=1
        )
        return (
            cls(word_hashes, ngrams.ravel(), len(NGRAM_BYTES) * (ends - starts)),
            codes,
        )

    def take(self, indices: np.ndarray) -> SubwordFeatures:
        """Return the features of the words at the given indices."""
        sizes = self.sizes[indices]
        return SubwordFeatures(
            self.whole[indices],
            self.grams[concat_ranges(lengths_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )


@dataclass(frozen=True)
class Embeddings:
    """An embedding ``table`` with one column per known feature and a final zero column for unknown features."""

    features: pd.Index
    table: np.ndarray

    @classmethod
    def initial(
        cls,
        subwords: SubwordFeatures,
        doc_counts: np.ndarray,
        warm_start: bool,
        rng: np.random.Generator,
    ) -> Embeddings:
        """Randomly initialise embeddings for frequent features, given each word's document counts in classes 0 and 1.

        With ``warm_start``, the class log-count ratio (Wang and Manning, 2012) is added to the first dimension where
        it is positive and significant after correcting for the number of features.
        """
        codes, features = pd.factorize(
            np.concatenate([subwords.whole, subwords.grams]), size_hint=2**16
        )
        counts = np.array(
            [
                np.bincount(codes, np.append(row, np.repeat(row, subwords.sizes)))
                for row in doc_counts
            ]
        )
        is_frequent = counts.sum(axis=0) >= MIN_COUNT
        table = rng.normal(0, _INIT_SCALE, (EMBEDDING_SIZE, is_frequent.sum()))
        if warm_start:
            counts = counts[:, is_frequent]
            class_priors = doc_counts.sum(axis=1, keepdims=True) / doc_counts.sum()
            log_likelihood_ratio = (
                counts * np.log(counts.clip(1e-9) / (class_priors * counts.sum(axis=0)))
            ).sum(axis=0)
            negative, positive = np.log(counts / class_priors + _PRIOR_COUNT)
            table[0] += np.where(
                log_likelihood_ratio > np.log1p(counts.shape[1]),
                (positive - negative).clip(0),
                0,
            )
        return cls(
            pd.Index(features[is_frequent]),
            np.pad(table, ((0, 0), (0, 1))).astype(np.float32),
        )

    def number(self, subwords: SubwordFeatures) -> SubwordFeatures:
        """Encode features as column indices into the embedding table."""
        word_ids, ngram_ids = (
            self.features.get_indexer(keys).astype(np.int32) for keys in subwords[:2]
        )
        return SubwordFeatures(word_ids, ngram_ids, subwords.sizes)

    def vectors(self, encoded: SubwordFeatures) -> np.ndarray:
        """Return one column per word: its embedding concatenated with the scaled sum of its n-gram embeddings."""
        ngram_sums = np.add.reduceat(
            self.table.take(encoded.grams, axis=1),
            lengths_to_offsets(encoded.sizes)[:-1],
            axis=1,
        )
        return np.concatenate(
            [
                self.table[:, encoded.whole],
                ngram_sums / np.sqrt(encoded.sizes, dtype=np.float32),
            ]
        )

    def gradient(self, encoded: SubwordFeatures, d_vectors: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient from the output of :meth:`vectors` to the embedding table."""
        d_ngrams = (d_vectors[EMBEDDING_SIZE:] / np.sqrt(encoded.sizes)).repeat(
            encoded.sizes, axis=1
        )
        columns = np.append(encoded.whole, encoded.grams)
        d_features = np.hstack([d_vectors[:EMBEDDING_SIZE], d_ngrams])
        is_known = columns >= 0
        return np.float32(
            [
                np.bincount(columns[is_known], row[is_known], self.table.shape[1])
                for row in d_features
            ]
        )


class DualAveraging:
    """Adaptive dual averaging with an L1 penalty (Xiao, 2010; Duchi et al., 2011). Updates the table in place.

    Most words are rare, and plain gradient descent would overfit to them. Here the accumulated gradient is
    soft-thresholded, so an embedding only changes once many documents contribute gradients in the same direction.
    """

    def __init__(self, table: np.ndarray):
        self._table, self._start = table, table.copy()
        self._sums = np.zeros_like(table)
        self._squares = np.full(table.shape[1], 1e-20, table.dtype)

    def step(self, gradient: np.ndarray, epochs: float) -> None:
        """Apply one gradient update. The penalty grows with ``epochs`` because repeated texts add no new evidence."""
        self._sums += gradient
        self._squares += np.square(gradient).sum(axis=0)
        scores = self._sums / np.sqrt(self._squares)
        shrink_factor = 1 - _L1_THRESHOLD * max(epochs, 1) ** 0.5 / np.linalg.norm(
            scores, axis=0
        ).clip(1e-6)
        self._table[:] = self._start - _LEARNING_RATE * scores * shrink_factor.clip(0)
