from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.models.trees import subtree
from scoreloom.models.trees.subtree import TreeParams, grow_branch


def test_grow_branch_sorts_each_feature_once_regardless_of_node_count(monkeypatch):
    rng = np.random.default_rng(0)
    sort_spies = {name: Mock(wraps=getattr(np, name)) for name in ("argsort", "unique")}
    settings = {"tree": 0, "node": "1", "weight": 1, "max_depth": 999, "min_leaf": 1}
    columns = {
        "x": list(rng.random((300, 2))),
        "y": rng.integers(0, 3, 300).astype(float),
    }
    table = pa.table(
        columns | {name: [value] * 300 for name, value in settings.items()}
    )
    for name, spy in sort_spies.items():
        monkeypatch.setattr(np, name, spy)
    nodes = grow_branch(TreeParams(3, (), False, 2, False, True), table).to_pylist()
    leaves = [node for node in nodes if node["feature"] is None]
    assert sum(spy.call_count for spy in sort_spies.values()) == 2
    assert len(leaves) > 100 and sum(max(leaf["sums"]) for leaf in leaves) == 300


def make_noisy_branch(max_depth: int, min_leaf: int) -> pa.Table:
    """Build weighted rows with many ties and with missing values encoded as infinity."""
    rng = np.random.default_rng(1)
    x = np.where(
        rng.random((2000, 3)) < 0.05, np.inf, rng.integers(0, [200, 12, 2], (2000, 3))
    )
    columns = {
        "x": list(x),
        "y": rng.integers(0, 3, 2000).astype(float),
        "weight": rng.integers(1, 4, 2000),
    }
    settings = {"tree": 0, "node": "101", "max_depth": max_depth, "min_leaf": min_leaf}
    return pa.table(
        columns | {name: [value] * 2000 for name, value in settings.items()}
    )


def test_grow_branch_aggregates_once_per_level(monkeypatch):
    sums_spy = Mock(wraps=subtree._DistinctValues.sums)
    monkeypatch.setattr(subtree._DistinctValues, "sums", lambda *args: sums_spy(*args))
    paths = grow_branch(
        TreeParams(3, (), False, 2, False, True), make_noisy_branch(999, 1)
    )["node"].to_pylist()
    assert sums_spy.call_count <= max(map(len, paths)) < len(paths) / 20


@pytest.mark.parametrize(
    ("max_depth", "min_leaf"), [(999, 1), (999, 7), (6, 2), (3, 1), (2, 1)]
)
@pytest.mark.parametrize(
    "rules",
    [
        TreeParams(3, (), False, 2, False, True),
        TreeParams(4, (), False, 9, True, False),
    ],
)
def test_level_wise_growth_matches_node_wise_growth(
    monkeypatch, rules, max_depth, min_leaf
):
    branches = []
    for max_level_sums in (0, 3000, 10**9):
        monkeypatch.setattr(subtree, "_MAX_LEVEL_SUMS", max_level_sums)
        branches.append(
            grow_branch(rules, make_noisy_branch(max_depth, min_leaf)).sort_by("node")
        )
    assert branches[0] == branches[1] == branches[2]
