"""Grow a subtree whose rows fit in a single task, using the same split rules as the distributed levels above it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.functions.vectors import from_matrix, to_matrix
from scoreloom.models.trees.splits import TIE_TOLERANCE

NODE_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "n_rows": pa.int64(),
        "sums": pa.list_(pa.float64()),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_codes": pa.list_(pa.float64()),
    }
)
NODE_COLUMNS = ["tree", *NODE_SCHEMA.names]
# Grow a subtree level by level if no level can need more than this many sums (one per class and feature value).
_MAX_LEVEL_SUMS = 2**18


@dataclass(frozen=True)
class TreeParams:
    """Parameters shared by all trees in one fit. ``n_classes`` is 0 for regression."""

    n_classes: int
    categorical: tuple[int, ...]
    one_hot: bool
    min_split: int
    veto_small_leaves: bool
    threshold_goes_left: bool

    @property
    def sums(self) -> list[str]:
        """Column names of the target sums: one per class, or a single one for regression."""
        return [f"sum_{index}" for index in range(max(1, self.n_classes))]


class _DistinctValues(NamedTuple):
    """One bin per distinct value, ascending within each ``feature``. ``of_row[row, feature]`` is a row's bin index."""

    feature: np.ndarray
    value: np.ndarray
    of_row: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> _DistinctValues:
        values, inverse_indices = zip(
            *(np.unique(column, return_inverse=True) for column in x.T)
        )
        sizes = np.array(list(map(len, values)))
        bin_indices = np.column_stack(inverse_indices) + (sizes.cumsum() - sizes)
        return cls(
            np.arange(len(sizes)).repeat(sizes), np.concatenate(values), bin_indices
        )

    def of_rows(self, rows: np.ndarray) -> _DistinctValues:
        """Select the given rows, dropping empty bins and reindexing the rest."""
        bin_indices = self.of_row.take(rows, axis=0)
        is_used = np.zeros(len(self.value), bool)
        is_used[bin_indices.ravel()] = True
        used_bins = np.flatnonzero(is_used)
        new_indices = np.empty(len(is_used), np.intp)
        new_indices[used_bins] = np.arange(len(used_bins))
        return _DistinctValues(
            self.feature.take(used_bins),
            self.value.take(used_bins),
            new_indices.take(bin_indices),
        )

    def sums(
        self, term: np.ndarray, group: np.ndarray | None = None, n_groups: int = 1
    ) -> np.ndarray:
        """Sum a per-row term into an array indexed by ``[group, bin]``."""
        bin_indices = (
            self.of_row
            if group is None
            else self.of_row + len(self.value) * group[:, None]
        )
        terms = term.repeat(bin_indices.shape[1])
        return np.bincount(
            bin_indices.ravel(), terms, n_groups * len(self.value)
        ).reshape(n_groups, -1)


def grow_branch(rules: TreeParams, rows: pa.Table) -> pa.Table:
    """Grow the subtree at these rows' node and return all its nodes, root included. Values are sorted only once."""
    x, y, weight = (
        to_matrix(rows["x"].combine_chunks()),
        rows["y"].to_numpy(),
        rows["weight"].to_numpy().astype(float),
    )
    max_depth = rows["max_depth"][0].as_py()
    min_leaf = rows["min_leaf"][0].as_py()
    y = y.astype(np.intp) if rules.n_classes else y

    # Each node on the stack holds its rows as indices into its parent's arrays.
    nodes = []
    stack = [
        (rows["node"][0].as_py(), np.arange(len(y)), _DistinctValues.of(x), y, weight)
    ]
    node_batches = []
    while stack:
        path, row_indices, bins, y, weight = stack.pop()
        y, weight = y.take(row_indices), weight.take(row_indices)
        sums = (
            np.bincount(y, weight, rules.n_classes)
            if rules.n_classes
            else weight @ y[:, None]
        )
        node = {"node": path, "n_rows": int(weight.sum()), "sums": sums.tolist()}
        nodes.append(node)
        if (
            len(path) > max_depth
            or node["n_rows"] < max(rules.min_split, 2 * min_leaf)
            or (y == y[0]).all()
        ):
            continue
        bins = bins.of_rows(row_indices)
        if (
            not rules.categorical
            and 0 < rules.n_classes * bins.of_row.size <= _MAX_LEVEL_SUMS
        ):
            node_batches += _grow_levels(
                rules, nodes.pop()["node"], bins, y, weight, max_depth, min_leaf
            )
            continue
        best_split = _find_best_split(rules, bins, y, weight, min_leaf)
        if best_split:
            split, goes_left = best_split
            node.update(split)
            children = (path + "0", np.flatnonzero(goes_left)), (
                path + "1",
                np.flatnonzero(~goes_left),
            )
            # Grow the smaller child first so that few parent arrays stay in memory, regardless of subtree depth.
            stack += [
                (*child, bins, y, weight)
                for child in sorted(children, key=lambda child: -len(child[1]))
            ]
    table = pa.Table.from_pylist(nodes, NODE_SCHEMA)
    if node_batches:
        table = pa.concat_tables(
            [table, _Nodes(*map(np.concatenate, zip(*node_batches))).table()]
        )
    return table.add_column(
        0, "tree", rows["tree"].take(np.zeros(len(table), np.int32))
    )


class _Nodes(NamedTuple):
    """A batch of nodes with their ``sums[node, class]`` and continuous splits. ``feature`` is -1 for a leaf."""

    path: np.ndarray
    sums: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    def table(self) -> pa.Table:
        split_cols = [
            pa.array(field, mask=self.feature < 0)
            for field in (self.feature, self.threshold)
        ]
        columns = [
            self.path,
            self.sums.sum(axis=1).astype(np.int64),
            from_matrix(self.sums),
            *split_cols,
        ]
        return pa.table([*columns, pa.nulls(len(self.path))], NODE_SCHEMA.names).cast(
            NODE_SCHEMA
        )


def _grow_levels(
    rules: TreeParams,
    path: str,
    bins: _DistinctValues,
    y: np.ndarray,
    weight: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Iterator[_Nodes]:
    """Grow a splittable node's subtree level by level. Supports only classification with continuous features.

    Most nodes have few rows, so call overhead would dominate if they were split individually. The bins' ``feature``
    indices are offset per node, so a single set of arrays holds a whole level and its splits are vectorized.
    """
    n_features = bins.of_row.shape[1]
    node_idx = np.zeros(len(y), np.intp)
    paths = np.array([path], object)
    sums = np.bincount(y, weight, rules.n_classes)[:, None]
    while len(paths):
        best_bin, is_split, left_sums = _find_level_splits(
            rules, bins, bins.sums(weight, y, rules.n_classes), sums, min_leaf
        )
        feature = bins.feature.take(best_bin) % n_features
        threshold = _split_threshold(
            rules, bins.value.take(best_bin), bins.value.take(best_bin + 1, mode="clip")
        )
        yield _Nodes(paths, sums.T, np.where(is_split, feature, -1), threshold)

        # Order the next level with all left children first, then all right children.
        goes_right = bins.of_row.take(
            np.arange(0, len(y) * n_features, n_features) + feature.take(node_idx)
        ) > best_bin.take(node_idx)
        node_idx = node_idx + len(paths) * goes_right
        paths = np.concatenate([paths + "0", paths + "1"])
        sums = np.hstack([left_sums, sums - left_sums])
        n, exists = sums.sum(axis=0), np.tile(is_split, 2)
        has_enough_rows = n >= max(rules.min_split, 2 * min_leaf)
        can_split = (
            exists
            & has_enough_rows
            & (sums.max(axis=0) < n)
            & (len(paths[0]) <= max_depth)
        )
        leaves = np.flatnonzero(exists & ~can_split)
        yield _Nodes(
            paths[leaves],
            sums.T[leaves],
            np.full(len(leaves), -1),
            np.zeros(len(leaves)),
        )

        is_active = can_split.take(node_idx)
        new_node_idx = can_split.cumsum() - 1
        rows = np.concatenate(
            [
                np.flatnonzero(is_active & ~goes_right),
                np.flatnonzero(is_active & goes_right),
            ]
        )
        features = (
            (new_node_idx[:, None] * n_features + np.arange(n_features))
            .reshape(2, -1)
            .take(bins.feature, axis=1)
        )
        bin_indices = bins.of_row + (len(bins.value) * goes_right).repeat(
            n_features
        ).reshape(-1, n_features)
        bins = _DistinctValues(
            features.ravel(), np.tile(bins.value, 2), bin_indices
        ).of_rows(rows)
        node_idx = new_node_idx.take(node_idx.take(rows))
        y = y.take(rows)
        weight = weight.take(rows)
        paths, sums = paths[can_split], sums[:, can_split]


def _find_level_splits(
    rules: TreeParams,
    bins: _DistinctValues,
    own: np.ndarray,
    sums: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, ...]:
    """For each node in a level, return the bin before its best split, whether the split is valid, and the left sums."""
    n = sums.sum(axis=0)
    n_features = bins.of_row.shape[1]
    bounds = np.searchsorted(bins.feature, np.arange(len(n) * n_features + 1))
    starts = bounds[:-1:n_features]
    sizes = np.diff(bounds[::n_features])
    # Each feature's bins add up to the node totals, so subtracting those resets the running sums at each boundary.
    own[:, bounds[1:-1]] -= sums.repeat(n_features, axis=1)[:, :-1]
    left_sums = own.cumsum(axis=1)
    n_left = left_sums.sum(axis=0)
    n_right = n.repeat(sizes) - n_left
    gain = np.square(left_sums - (sums / n).repeat(sizes, axis=1) * n_left).sum(
        axis=0
    ) / np.maximum(n_left * n_right, 1)
    smaller_child_size = np.minimum(n_left, n_right)
    gain[smaller_child_size < (1 if rules.veto_small_leaves else max(min_leaf, 1))] = (
        -np.inf
    )
    max_gain = np.maximum.reduceat(gain, starts)
    tied_bins = np.flatnonzero(gain >= (max_gain - TIE_TOLERANCE).repeat(sizes))
    best_bin = tied_bins.take(np.searchsorted(tied_bins, starts))
    return (
        best_bin,
        (max_gain > -np.inf) & (smaller_child_size.take(best_bin) >= min_leaf),
        left_sums.take(best_bin, axis=1),
    )


def _split_threshold(
    rules: TreeParams, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    midpoint = low / 2 + high / 2
    return np.where(
        (low < midpoint) & (midpoint < high),
        midpoint,
        low if rules.threshold_goes_left else high,
    )


def _find_best_split(
    rules: TreeParams,
    bins: _DistinctValues,
    y: np.ndarray,
    weight: np.ndarray,
    min_leaf: int,
) -> tuple[dict, np.ndarray] | None:
    """Score the split after every bin and return the best, if any. Ties go to the earlier feature, then split."""
    n = weight.sum()
    features = bins.feature
    order = np.arange(len(bins.value))
    if rules.n_classes:
        sums = bins.sums(weight, y, rules.n_classes)
        tolerance_scale = 1.0
        bin_sums = np.concatenate([sums.sum(axis=0, keepdims=True), sums])
    else:
        deviation = y - weight @ y / n
        bin_sums = np.concatenate([bins.sums(weight), bins.sums(weight * deviation)])
        tolerance_scale = weight @ deviation**2 / n
    is_categorical = np.zeros(bins.of_row.shape[1], bool)
    is_categorical[list(rules.categorical)] = True
    if rules.categorical and not rules.one_hot:
        mean_target = (
            bin_sums[-1] if rules.n_classes else bins.sums(weight * y)[0]
        ) / np.maximum(bin_sums[0], 1)
        order = np.lexsort(
            (np.where(is_categorical.take(features), mean_target, 0), features)
        )
        bin_sums = bin_sums.take(order, axis=1)

    left_sums = bin_sums.cumsum(axis=1)
    bounds = np.searchsorted(features, np.arange(len(is_categorical) + 1))
    means = left_sums[1:, bounds[1] - 1, None] / n
    left_sums[:, bounds[1] :] -= left_sums.take(bounds[1:-1] - 1, axis=1).repeat(
        bounds[2:] - bounds[1:-1], axis=1
    )
    if rules.one_hot:
        left_sums = np.where(is_categorical.take(features), bin_sums, left_sums)

    smaller_child_size = np.minimum(left_sums[0], n - left_sums[0])
    candidates = np.flatnonzero(
        smaller_child_size >= (1 if rules.veto_small_leaves else max(min_leaf, 1))
    )
    if not len(candidates):
        return None
    left_sums = left_sums.take(candidates, axis=1)
    gain = np.square(left_sums[1:] - means * left_sums[0]).sum(axis=0) / (
        left_sums[0] * (n - left_sums[0])
    )
    best_bin = candidates[
        np.argmax(gain >= gain.max() - TIE_TOLERANCE * tolerance_scale)
    ]
    if smaller_child_size[best_bin] < min_leaf:
        return None

    feature = int(features[best_bin])
    if is_categorical[feature]:
        is_left = np.zeros(len(order), bool)
        is_left[
            order[best_bin if rules.one_hot else bounds[feature] : best_bin + 1]
        ] = True
        return {
            "feature": feature,
            "left_codes": bins.value[is_left].tolist(),
        }, is_left[bins.of_row[:, feature]]
    threshold = _split_threshold(rules, *bins.value[best_bin : best_bin + 2])
    return {"feature": feature, "threshold": float(threshold)}, bins.of_row[
        :, feature
    ] <= best_bin
