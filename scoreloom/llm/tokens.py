"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import string
from array import array
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from scoreloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from scoreloom.llm.storage import open_file
from scoreloom.llm.texts import Batches, iter_chunks, select_id_and_text, map_batches

_CHUNK_BYTES = 2 * 2**20
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
# A space plus visible Latin, Greek or Cyrillic characters. Such words keep their boundaries when concatenated.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{C0}-\x{24F}\x{3AC}-\x{3CE}\x{400}-\x{481}]{1,64}$"

_OTHER, _LETTER, _SIGN, _STOP, _GAP = range(5)
_CHAR_CLASSES = {
    **dict.fromkeys(string.digits + string.punctuation, _SIGN),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(".,", _STOP),
    **dict.fromkeys(" \n", _GAP),
}
_CHAR_CLASS_BY_BYTE = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))
_PROBE_TEXT = "It's 3.5  words, café au lait.\n\nThe end...\n\tx.y,z \n 'q' 42\nend "


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same output as encoding whole texts.

    This is only valid for byte-level tokenizers that never merge a word with the following whitespace, period or
    comma. Other tokenizers are detected and fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.by_word = "ByteLevel" in repr(self._tokenizer.pre_tokenizer)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.by_word &= self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        parts = texts.cast(pa.binary()).to_pylist()
        joined = b"".join(parts)
        text_offsets = lengths_to_offsets([len(part) for part in parts])
        is_boundary = (
            _find_word_boundaries(joined)
            if self.by_word
            else np.zeros(len(joined) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(np.frombuffer(joined, np.uint8), word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )

        encoded = self._encode_words(words.dictionary)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        codes = words.indices.to_numpy()
        lengths = sizes.take(codes)
        ids = np.frombuffer(b"".join(encoded), np.uint32).take(
            concat_ranges(lengths_to_offsets(sizes).take(codes), lengths)
        )
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, distinct: pa.Array) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the most recently added half.
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        words = distinct.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words.tolist()), object, len(words))
        misses = np.flatnonzero(np.equal(encoded, None))
        is_plain = pc.match_substring_regex(
            distinct.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self.by_word
        for indices, encode in (
            (misses[is_plain], self._encode_as_one_text),
            (misses[~is_plain], self._encode_each),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = indices[start : start + _WORDS_PER_CALL]
                encoded[batch] = np.fromiter(
                    encode(words[batch].tolist()), object, len(batch)
                )
        cacheable = misses[
            pc.utf8_length(distinct).to_numpy()[misses] <= _MAX_CACHED_WORD_LENGTH
        ]
        self._known.update(zip(words[cacheable].tolist(), encoded[cacheable].tolist()))
        return encoded.tolist()

    def _encode_each(self, words: list[str]) -> list[bytes]:
        results = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", result.ids).tobytes() for result in results]

    def _encode_as_one_text(self, words: list[str]) -> list[bytes]:
        """Encode plain words as one concatenated input, since per-input overhead exceeds the cost of a word."""
        result = self._tokenizer.encode("".join(words), add_special_tokens=False)
        starts = np.fromiter(map(itemgetter(0), result.offsets), np.int64, len(result))
        ids = array("I", result.ids).tobytes()
        offsets = 4 * np.searchsorted(starts, lengths_to_offsets(list(map(len, words))))
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors do not need a local copy."""
    with open_file(path) as file:
        return spark.sparkContext.broadcast(file.read().decode())


@functools.lru_cache(maxsize=1)
def encoder_of(definition: str) -> CachingEncoder:
    """Return this worker process's cached encoder, single-threaded by default since a task should use one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def encode_documents(
    batches: Batches, encoder: CachingEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield document ids, token ids and offsets per ``doc_id, text`` chunk, appending ``end_id`` to each document."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        yield chunk["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
            len(offsets)
        )


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``max_tokens``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). An empty or null text produces one chunk containing only the end
    id. Duplicate rows are preserved, and no shuffle is required.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Batches) -> Iterator[dict]:
        for doc_ids, ids, doc_offsets in encode_documents(
            batches, encoder_of(definition.value), end_id
        ):
            chunk_counts = -(-np.diff(doc_offsets) // max_tokens)
            doc_idx = segment_ids(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[doc_idx] + chunk_idx * max_tokens, len(ids)
            )
            position_cols = {
                "doc_id": doc_ids[doc_idx],
                "piece": chunk_idx,
                "start": chunk_idx * max_tokens,
            }
            yield position_cols | {
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(ids, chunk_offsets),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_id_and_text(docs, id_col, text_col), tokenize_partition, schema
    )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Mark each space or newline after a known non-whitespace character, and each period or comma after a letter."""
    data = np.frombuffer(text, np.uint8)
    char_class = np.frombuffer(text.translate(_CHAR_CLASS_BY_BYTE), np.uint8)
    ends_visible_char = (char_class != _OTHER) & (char_class != _GAP)
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (char_class[1:] == _GAP) | (
        char_class[:-1] == _LETTER
    ) & (char_class[1:] == _STOP)
    return is_boundary
