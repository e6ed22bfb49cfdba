import pickle
import tracemalloc

import numpy as np
import pytest

from scoreloom.functions.randomness import uniform_draws

# Twenty continuous features, one constant, and three one-hot features bundled into a single column of bin codes.
RNG = np.random.default_rng(0)
X = np.column_stack(
    [RNG.random((8000, 20)), np.zeros(8000), np.eye(3)[RNG.integers(0, 3, 8000)]]
)
THRESHOLDS = [np.arange(1, 50) / 50] * 20 + [np.empty(0)] + [np.array([0.5])] * 3


def test_uniform_draws_match_splitmix64_sequence():
    seed_zero_outputs = [0xE220A8397B1DCDAF, 0x6E789E6AA1B965F4, 0x06C45D188009454F]
    draws = uniform_draws(np.zeros(1, np.int64), np.arange(1, 4))
    assert draws.tolist() == [
        ((bits >> 12) + 0.5) / 2**52 for bits in seed_zero_outputs
    ]
