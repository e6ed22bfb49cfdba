"""Vectorised tokenisation of text batches into word offsets and 64-bit hashes, and an index for phrase matching."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges

SPACE = ord(" ")

_WHITESPACE_AND_CASE_TABLE = bytes.maketrans(
    f"\t\n\v\f\r{string.ascii_uppercase}".encode(),
    f"     {string.ascii_lowercase}".encode(),
)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Words:
    """A tokenised batch of texts. The words of text ``i`` have indices in ``[bounds[i], bounds[i + 1])``.

    ``data`` holds the texts as UTF-8, each surrounded by spaces and with every separator replaced by a space.
    """

    def __init__(
        self,
        original: bytes,
        data: np.ndarray,
        text_starts: np.ndarray,
        splits: Sequence[int] = (),
    ):
        self._original = original
        self.data = data
        self.text_starts = text_starts
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if len(splits):
            boundaries = np.sort(
                np.concatenate(
                    [
                        boundaries,
                        np.repeat(splits[in_word[splits] & in_word[splits - 1]], 2),
                    ]
                )
            )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, text_starts)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenise on ASCII whitespace, lowercasing only A to Z."""
        joined, text_starts = _concat_texts(texts)
        return cls(
            joined,
            np.frombuffer(joined.translate(_WHITESPACE_AND_CASE_TABLE), np.uint8),
            text_starts,
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Tokenise into lowercase alphanumeric runs. Each Chinese or Japanese character is a separate word."""
        data, text_starts, lowercased = normalize_texts(texts)
        # E3 to E9 are the UTF-8 lead bytes of kana and Han characters.
        cjk_starts = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
        return cls(
            lowercased, data, text_starts, np.union1d(cjk_starts, cjk_starts + 3)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.load(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self.load(
            np.repeat(self.starts[long_words], n_chunks) + offsets,
            np.repeat(lengths[long_words], n_chunks) - offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks - offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks)[:-1],
        )
        return hashes

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span of ``data`` as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def by_text(self) -> list[np.ndarray]:
        """Return the word hashes grouped by text."""
        return [
            self.hashes[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def span(self, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the zero-based ``[start, end)`` code point offsets of a range of words within their text."""
        offsets = np.array(
            [
                self.text_starts[self.text_of(first_word)],
                self.starts[first_word],
                self.ends[last_word],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(
            self._continuation_bytes, offsets
        )
        return int(start - text_start), int(end - text_start)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._original, np.uint8) & 0xC0 == 0x80)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Lowercase the texts and replace punctuation with spaces.

    Return the normalised bytes, the start offset of each text, and the lowercased bytes with punctuation intact.
    """
    lowercased, text_starts = _concat_texts(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(lowercased.translate(_ASCII_PUNCTUATION_TO_SPACE)), np.uint8
    )
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 for dashes, quotes and other symbols, and E3 80 for CJK punctuation.
    starts = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    starts = starts[(data[starts] != 0xE3) | (data[starts + 1] == 0x80)]
    data[concat_ranges(starts, np.where(data[starts] == 0xC2, 2, 3))] = SPACE
    return data, text_starts, lowercased


def hash_phrases(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive words. The result is indexed by the window's first word."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return hashes


class PhraseIndex:
    """An inverted index of phrases, each given as the hashes of its words."""

    _FILTER_SHIFT = np.uint64(64 - 20)

    def __init__(self, phrases: Sequence[np.ndarray]):
        keys = np.array(
            [hash_phrases(phrase, len(phrase))[0] for phrase in phrases], np.uint64
        )
        self._lengths = sorted(set(map(len, phrases)))
        self._phrases = np.argsort(keys, kind="stable")
        self._keys = keys[self._phrases]
        # Most positions have no match, and this prefilter rejects them faster than a binary search.
        self._may_match = np.zeros(2**20, bool)
        self._may_match[keys >> self._FILTER_SHIFT] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and phrase index of every match. Matches never cross text boundaries."""
        positions = [np.empty(0, np.int64)]
        phrase_ids = [np.empty(0, np.int64)]
        for length in self._lengths:
            hashes = hash_phrases(words.hashes, length)
            candidates = np.flatnonzero(
                self._may_match.take((hashes >> self._FILTER_SHIFT).view(np.int64))
            )
            candidates = candidates[
                words.text_of(candidates) == words.text_of(candidates + length - 1)
            ]
            first_match = np.searchsorted(self._keys, hashes[candidates])
            match_counts = (
                np.searchsorted(self._keys, hashes[candidates], side="right")
                - first_match
            )
            positions.append(np.repeat(candidates, match_counts))
            phrase_ids.append(self._phrases[concat_ranges(first_match, match_counts)])
        return np.concatenate(positions), np.concatenate(phrase_ids)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the space-delimited texts, padded to keep eight-byte reads in bounds, and each text's start offset."""
    parts = texts.cast(pa.binary()).to_pylist()
    return b" ".join([b"", *parts, b" " * 8]), 1 + lengths_to_offsets(
        [len(part) + 1 for part in parts]
    )
