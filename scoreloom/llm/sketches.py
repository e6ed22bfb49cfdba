"""Word shingles, MinHash signatures, and the LSH band keys and odd sketches derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from scoreloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, segment_ids
from scoreloom.llm.words import Words, hash_phrases

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
MISS_PROBABILITY = 1e-6

_MAX_BANDS = 48
_MARGIN_DEVIATIONS = 5.5
_PARITY_BITS_PER_MEMBER = 4
_SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
_MULTIPLIERS = _SEEDS.astype(np.uint32) | 1


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``shingle_size`` words is one shingle."""
    words = Words.between_spaces(texts)
    shingles = mix64(hash_phrases(words.hashes, shingle_size))
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start < shingle_size:
            sets.append(
                mix64(hash_phrases(words.hashes[start:end], max(end - start, 1)))
            )
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return sets


def minhash_samples(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature per set: its minimum under each permutation, hashed with the permutation's seed."""
    sizes = np.array([len(members) for members in sets])
    members = np.concatenate(sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    min_hashes = np.empty((NUM_PERMUTATIONS, len(starts)), np.uint32)
    permuted = np.empty_like(members)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        np.minimum.reduceat(
            np.multiply(members, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint64)
    signatures[sizes > 0] = mix64(min_hashes.T + _SEEDS)
    return signatures


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the most selective ``(num_bands, rows_per_band)`` that satisfies ``MISS_PROBABILITY``."""
    for rows_per_band in range(NUM_PERMUTATIONS // _MAX_BANDS, 0, -1):
        for num_bands in range(1, _MAX_BANDS + 1):
            if (1 - threshold**rows_per_band) ** num_bands <= MISS_PROBABILITY:
                return num_bands, rows_per_band
    raise ValueError(f"A similarity of {threshold} is too low to be found by banding.")


def band_keys(signatures: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per signature and band. Signatures that match across a whole band get the same key."""
    return (
        signatures[:, : num_bands * rows_per_band]
        .reshape(len(signatures), num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build odd sketches (Mitzenmacher et al., 2014), in which each MinHash value flips one of ``SKETCH_BITS`` bits.

    Values shared by two sets cancel in the XOR of their sketches, so the result encodes only their differences.
    """
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    is_odd = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(is_odd.astype(bool)).view(np.uint64).reshape(len(signatures), -1)


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of odd sketches from the population count of their XOR."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1)
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)
    )


def parity_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one parity bitmap per set, in which every member flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. Bitmap
    width scales with the mean set size, so the bound is nearly exact for similar sets.
    """
    sizes = np.array([len(members) for members in sets])
    width = 1 + int(_PARITY_BITS_PER_MEMBER * sizes.mean()) // 64
    members = np.concatenate(sets)
    bitmaps = np.zeros((len(sets), width), np.uint64)
    block_indices = (members >> 6) % width
    np.bitwise_xor.at(
        bitmaps.ravel(),
        segment_ids(sizes) * width + block_indices.astype(np.int64),
        np.uint64(1) << (members & 63),
    )
    return bitmaps


def similarity_lower_bound(similarity: float) -> float:
    """Return a lower bound on the estimate for a pair with this true similarity, violated with probability < 1e-6."""
    expected_differences = 2 * NUM_PERMUTATIONS * (1 - similarity)
    sampling_variance = 4 * NUM_PERMUTATIONS * similarity * (1 - similarity)
    sketch_variance = (
        SKETCH_BITS / 4 * math.expm1(4 * expected_differences / SKETCH_BITS)
        - expected_differences
    )
    return similarity - _MARGIN_DEVIATIONS * math.sqrt(
        sampling_variance + sketch_variance
    ) / (2 * NUM_PERMUTATIONS)
