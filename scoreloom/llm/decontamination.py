"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item with an edit budget of ``k`` words is split into ``k + 1`` segments. By the pigeonhole principle, any occurrence
contains at least one segment unchanged. Only the windows around exact segment matches therefore need verification,
which uses the bit-parallel edit distance of Myers (1999). No occurrence within the budget is missed.

Any ``k + 1`` disjoint segments work, so they are chosen to avoid phrases common to many items, such as question stems.
Candidate windows missing more than ``k`` of the item's words are pruned before verification.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import select_id_and_text, map_texts
from scoreloom.llm.words import PhraseIndex, Words, hash_phrases
from scoreloom.operators.columns import union_all

# A segment that occurs more often than this across the items is treated as a common phrase.
_MAX_PHRASE_FREQUENCY = 4
_MAX_COMMON_PHRASE_WORDS = 12
_SEGMENTS_PER_GROUP = 16
_WORD_CLASSES = 256
_WINDOW_BATCH_SIZE = 4096
_MATCHES_SCHEMA = "doc_id bigint, matches array<struct<item_id: bigint, edits: int, start: bigint, end: bigint, words: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of matched items (``n_items``) and ``matches``.

    An item of ``n`` words matches a passage within ``floor(error_rate * n)`` word edits, ignoring case and punctuation.
    Each match contains the ``item_id``, the minimum number of ``edits``, the ``start`` and ``end`` of the first passage
    at that distance (zero-based code point offsets, end exclusive), and the item's length in ``words``, since very
    short items such as "Yes." also match by chance. Texts and items without words never match. Duplicate items count
    once, and duplicate document rows are preserved.

    Items are broadcast, so the documents are never shuffled. A benchmark larger than ``block_bytes`` is split into
    blocks of about that size, with one document scan per block. Each broadcast is destroyed before the next is created.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    texts = select_id_and_text(docs, key, text)
    items = select_id_and_text(benchmark, item_key, item_text).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )

    def broadcast_matcher(block_id: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)) == block_id
        ).toArrow()
        matcher = ItemMatcher(
            block_items["doc_id"].to_pylist(),
            block_items["text"].combine_chunks(),
            error_rate,
        )
        return docs.sparkSession.sparkContext.broadcast(matcher)

    block_matches = []
    for matcher in map(broadcast_matcher, range(1, n_blocks)):
        block_matches.append(
            stored(_find_matches(texts, matcher).filter("size(matches) > 0"))
        )
        matcher.destroy()
    matches = _find_matches(texts, broadcast_matcher(0))
    if block_matches:
        other_matches = (
            union_all(block_matches)
            .distinct()
            .groupBy("doc_id")
            .agg(F.flatten(F.collect_list("matches")).alias("more"))
        )
        merge_expr = "array_sort(concat(matches, coalesce(more, array()))) AS matches"
        matches = matches.join(other_matches, "doc_id", "left").selectExpr(
            "doc_id", merge_expr
        )
    return matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def _find_matches(texts: DataFrame, matcher: Broadcast) -> DataFrame:
    def match_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "matches": matcher.value.match(chunk["text"]),
        }

    return map_texts(texts, match_chunk, _MATCHES_SCHEMA)


class ItemMatcher:
    """Approximate matcher for a block of benchmark items, backed by an index of their segments."""

    def __init__(self, item_ids: Sequence[int], texts: pa.Array, error_rate: float):
        @cache
        def count_ngrams(length: int) -> np.ndarray:
            _, inverse, counts = np.unique(
                hash_phrases(words.hashes, length),
                return_inverse=True,
                return_counts=True,
            )
            return counts.astype(np.float32)[inverse]

        words = Words.without_punctuation(texts)
        self._item_ids = item_ids
        self._items = words.by_text()
        self._word_classes = (words.hashes % _WORD_CLASSES).astype(np.uint8)
        self._first_words = words.bounds
        self._lengths = np.array([len(item) for item in self._items], np.int64)
        self._budgets = np.array(
            [int(Fraction(str(error_rate)) * len(item)) for item in self._items],
            np.int64,
        )
        segments, segment_locations = [], []
        for item_idx in np.flatnonzero(self._lengths):
            spans = choose_segments(
                words.bounds[item_idx],
                self._lengths[item_idx],
                self._budgets[item_idx] + 1,
                count_ngrams,
            )
            segments.extend(self._items[item_idx][start:end] for start, end in spans)
            segment_locations.extend((item_idx, start) for start, _ in spans)
        self._index = PhraseIndex(segments)
        self._item_of_piece, self._offset_of_piece = (
            np.array(segment_locations, np.int64).reshape(-1, 2).T
        )

    def match(self, texts: pa.Array) -> list[list[dict]]:
        """Return the best match for every item found in each text, ordered by item id."""
        words = Words.without_punctuation(texts)
        best_matches = {}
        for text_idx, item_idx, first, last in self._windows(words):
            pattern = self._items[item_idx].tolist()
            window = words.hashes[first:last].tolist()
            edits, end = closest_ending(pattern, window)
            match_key = text_idx, self._item_ids[item_idx]
            if edits <= self._budgets[item_idx] and (
                match_key not in best_matches or edits < best_matches[match_key][0]
            ):
                _, length = closest_ending(pattern[::-1], window[:end][::-1])
                best_matches[match_key] = (
                    edits,
                    *words.span(first + end - length, first + end - 1),
                    len(pattern),
                )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_id), (edits, start, end, length) in sorted(
            best_matches.items()
        ):
            matches[text_idx].append(
                {
                    "item_id": item_id,
                    "edits": edits,
                    "start": start,
                    "end": end,
                    "words": length,
                }
            )
        return matches

    def _windows(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word range around each segment match, merging overlapping ranges."""
        positions, segment_idx = self._index.find(words)
        text_idx = words.text_of(positions)
        item_idx = self._item_of_piece[segment_idx]
        aligned_start = positions - self._offset_of_piece[segment_idx]
        first = np.maximum(
            aligned_start - self._budgets[item_idx], words.bounds[text_idx]
        )
        last = np.minimum(
            aligned_start + self._lengths[item_idx] + self._budgets[item_idx],
            words.bounds[text_idx + 1],
        )
        order = np.lexsort([aligned_start, item_idx, text_idx])
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        first = first[order]
        last = last[order]
        starts_window = np.ones(len(text_idx), bool)
        starts_window[1:] = (
            (text_idx[1:] != text_idx[:-1])
            | (item_idx[1:] != item_idx[:-1])
            | (first[1:] > last[:-1])
        )
        windows = np.array(
            [
                text_idx[starts_window],
                item_idx[starts_window],
                first[starts_window],
                last[np.roll(starts_window, -1)],
            ]
        )
        for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
            batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
            yield from batch[:, self._have_enough_words(words, *batch[1:])].T.tolist()

    def _have_enough_words(
        self, words: Words, item_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows whose missing item words, at one edit each, fit the edit budget.

        Words are compared by hash bucket, so collisions can undercount missing words but never reject a true match.
        """
        is_present = np.zeros((len(item_idx), _WORD_CLASSES), bool)
        lengths = self._lengths[item_idx]
        is_present[
            segment_ids(last - first),
            words.hashes[concat_ranges(first, last - first)] % _WORD_CLASSES,
        ] = True
        is_missing = ~is_present[
            segment_ids(lengths),
            self._word_classes[concat_ranges(self._first_words[item_idx], lengths)],
        ]
        return (
            np.add.reduceat(
                is_missing, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            <= self._budgets[item_idx]
        )


def choose_segments(
    first: int, length: int, count: int, count_ngrams: Callable[[int], np.ndarray]
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for ``count`` disjoint item segments, split evenly unless one would be a common phrase.

    ``count_ngrams(n)`` returns the frequency of the n-gram at each word position across all items; this item starts at
    position ``first``. If the even split contains a common phrase, dynamic programming selects the least frequent
    segments instead. Shorter segments are penalised because they are more likely to match by chance.
    """
    even_spans = list(pairwise((np.arange(count + 1) * length // count).tolist()))
    base_size = length // count
    if base_size > _MAX_COMMON_PHRASE_WORDS or all(
        count_ngrams(end - start)[first + start] <= _MAX_PHRASE_FREQUENCY
        for start, end in even_spans
    ):
        return even_spans
    if count > _SEGMENTS_PER_GROUP:
        middle = even_spans[count // 2][0]
        right_spans = choose_segments(
            first + middle, length - middle, count - count // 2, count_ngrams
        )
        return choose_segments(first, middle, count // 2, count_ngrams) + [
            (middle + start, middle + end) for start, end in right_spans
        ]
    sizes = range(max(1, base_size - 2), min(length, base_size + 4) + 1)
    costs = {
        size: count_ngrams(size)[first : first + length - size + 1]
        * 8.0 ** max(base_size - size, 0)
        for size in sizes
    }
    min_costs, dp_tables = np.zeros(length + 1), []
    for _ in range(count):
        # Minimum total cost after adding one more segment, indexed by that segment's size and end position.
        dp_tables.append(np.full((len(sizes), length + 1), np.inf))
        for size, cost_by_start in costs.items():
            dp_tables[-1][size - sizes.start, size:] = min_costs[:-size] + cost_by_start
        min_costs = np.minimum.accumulate(dp_tables[-1].min(axis=0))
    spans, start = [], length
    for table in reversed(dp_tables):
        row, end = divmod(int(table[:, : start + 1].argmin()), start + 1)
        start = end - sizes[row]
        spans.insert(0, (start, end))
    return spans


def closest_ending(pattern: Sequence[int], sequence: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any slice of ``sequence``, and the first such slice's end.

    Each column of the distance matrix is encoded as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(sequence, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
