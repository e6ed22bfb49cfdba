"""Tests for ensembles whose members share a single copy of the training data."""

import pickle
import tracemalloc
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from scoreloom.models.ensembles.class_trees import BinnedTreeClassifier
from scoreloom.operators.blocks import Blocks

# Feature cardinality is low enough that every midpoint is a bin edge. One class has a single row.
RNG = np.random.default_rng(0)
X = RNG.integers(0, [12, 9, 5], (900, 3)).astype(float)
Y = np.append(
    -7, ((X[:, 0] + X[:, 1] * (X[:, 2] > 1) + RNG.normal(size=900)) // 6).clip(0, 3)[1:]
).astype(int)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(Y)), "features": list(X), "y": Y})
    ).coalesce(2)


def test_single_class_and_constant_features_produce_single_leaf(spark):
    df = spark.createDataFrame(
        [(1, [2.0], "a"), (2, [2.0], "a"), (3, [2.0], None)], ["id", "features", "y"]
    )
    scored_rows = BinnedTreeClassifier("id", "y").fit(df).transform(df).collect()
    assert [(row.probability, row.prediction) for row in scored_rows] == [
        ([1.0], "a")
    ] * 3
