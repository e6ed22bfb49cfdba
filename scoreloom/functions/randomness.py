"""Deterministic random values derived from a row key and a seed.

``rand`` and ``sample`` depend on partitioning, so their results can change across clusters and task retries.
Hashing the key keeps results reproducible.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.sql import literal, quoted


def shuffle_hash(key: str | Column, seed: int) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, used as an ascending sort key to randomize row order."""
    column = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), column.cast("string")))


def row_seed(key: str, seed: int) -> Column:
    """Derive a deterministic 64-bit seed for each row from its key."""
    return F.xxhash64(F.lit(seed), key)


def normal_sql(key: str, seed: int, stream_name: str) -> str:
    """Build SQL for a per-row standard normal sample from the named random stream, using the Box-Muller transform."""
    hash_exprs = (
        f"xxhash64({seed}, {quoted(key)}, {literal(stream_name)}, {salt})"
        for salt in (0, 1)
    )
    u1, u2 = (
        f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) * {literal(2.0**-52)}"
        for hash_expr in hash_exprs
    )
    return f"sqrt(-2D * ln({u1})) * cos({literal(math.tau)} * {u2})"


def uniform_draws(row_seeds: np.ndarray, draw_indices: int | np.ndarray) -> np.ndarray:
    """Sample uniformly from (0, 1) within a task, per :func:`row_seed` and draw index, with NumPy broadcasting."""
    # The increment, shifts and multipliers are the SplitMix64 constants.
    bits = row_seeds.view(np.uint64) + np.atleast_1d(draw_indices).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    bits ^= bits >> 31
    # Use the top 52 bits as the mantissa with the exponent of 1.0, giving a float in [1, 2) without a conversion.
    bits >>= 12
    bits |= np.float64(1).view(np.uint64)
    return bits.view(np.float64) - (1 - 2.0**-53)


def normal_draws(row_seeds: np.ndarray, draw_indices: np.ndarray) -> np.ndarray:
    """Sample from the standard normal distribution, with the same arguments as :func:`uniform_draws`."""
    radius = np.sqrt(-2 * np.log(uniform_draws(row_seeds, 2 * draw_indices)))
    return radius * np.cos(math.tau * uniform_draws(row_seeds, 2 * draw_indices + 1))
