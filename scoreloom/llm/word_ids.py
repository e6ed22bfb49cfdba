"""Assign integer ids to an unbounded vocabulary and encode texts as trigrams of those ids.

The most frequent words get short ids to reduce shuffle size. All other ids are derived from the word's hash, so no
task needs the full vocabulary. With a billion distinct words, a given word's collision probability is 1 in 140,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import packed
from scoreloom.llm.arrays import segment_ids
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import Batches, iter_chunks, map_batches
from scoreloom.llm.words import Words

BOUNDARY_ID = 0
MAX_SHORT_IDS = packed.SHORT_LIMIT - 1

_LONG_ID_BITS = 48
_GROUP_BYTES = 4 * 2**20
_GROUP_ROWS = 2**16


@dataclass(frozen=True)
class WordIds:
    """Hashes of the ``frequent`` words (ids start at 1), their counts (``uses``) and the total word count."""

    frequent: pd.Index
    uses: np.ndarray
    all_uses: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id for each word hash."""
        short_ids = self.frequent.get_indexer(hashes) + 1
        return np.where(
            short_ids > 0,
            short_ids,
            (hashes >> (64 - _LONG_ID_BITS)).view(np.int64) | 1 << (_LONG_ID_BITS - 1),
        )

    def trigrams(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the document ids and ``[middle, first, word, doc_idx]`` arrays for each group of documents.

        The arrays have one entry per word and one for the end of each document.
        """
        for group in iter_chunks(batches, _GROUP_BYTES, _GROUP_ROWS):
            parts = (
                Words.between_spaces(chunk["text"]) for chunk in iter_chunks([group])
            )
            word = np.concatenate(
                [
                    np.insert(self.of(part.hashes), part.bounds[1:], BOUNDARY_ID)
                    for part in parts
                ]
            )
            middle = np.roll(word, 1)
            first = np.roll(middle, 1) * (middle != BOUNDARY_ID)
            doc_idx = segment_ids(
                np.diff(np.flatnonzero(word == BOUNDARY_ID), prepend=-1)
            ).astype(np.uint16)
            yield group["doc_id"].to_numpy(), [middle, first, word, doc_idx]


def is_short(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that represent a frequent word or a text boundary."""
    return ids <= MAX_SHORT_IDS


def fit_word_ids(texts: DataFrame, n_short_ids: int) -> WordIds:
    """Count all words and assign short ids to the ``n_short_ids`` most frequent that occur more than once."""
    if not 0 <= n_short_ids <= MAX_SHORT_IDS:
        raise ValueError(f"Up to {MAX_SHORT_IDS} words can have a short id.")

    def count_words(batches: Batches) -> Iterator[dict]:
        for group in iter_chunks(batches, _GROUP_BYTES, _GROUP_ROWS):
            hashes = np.concatenate(
                [
                    Words.between_spaces(chunk["text"]).hashes
                    for chunk in iter_chunks([group])
                ]
            )
            yield dict(
                zip(
                    ("word", "uses"),
                    np.unique(hashes.view(np.int64), return_counts=True),
                )
            )

    partial_counts = map_batches(texts, count_words, "word bigint, uses bigint")
    counts = stored(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    # Derive the cutoff from the frequency histogram, which has at most sqrt(2n) rows for n word occurrences.
    freqs, n_words = (
        np.array(
            sorted(counts.groupBy("uses").count().collect(), reverse=True), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    min_freq = int(freqs[n_words.cumsum() >= n_short_ids].max(initial=2))
    top = (
        counts.where(F.col("uses") >= min_freq)
        .orderBy(F.desc("uses"), "word")
        .limit(n_short_ids)
        .toArrow()
    )
    return WordIds(
        pd.Index(top["word"].to_numpy().view(np.uint64)),
        top["uses"].to_numpy(),
        int(freqs @ n_words),
    )
