"""Distributed traversal of fitted trees of any size.

Small node tables are broadcast to every task. Larger trees are partitioned at nodes with few training rows, because
the subtrees below them have few nodes. Rows traverse the top of the tree without a shuffle, then one shuffle co-locates
each row with its branch. The top is partitioned recursively only if it is itself too large, which takes billions of
training rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.categories import MAX_LEVELS
from scoreloom.functions.vectors import to_matrix
from scoreloom.models.trees.subtree import TreeParams
from scoreloom.operators.pieces import apply_by_piece
from scoreloom.runtime import (
    MAX_BROADCAST_ROWS,
    is_small,
    materialize_lookup_table,
    ship_package,
)

SHIPPED_NODES = MAX_BROADCAST_ROWS
# A branch with this many training rows has fewer than twice as many nodes.
BRANCH_ROWS = 100_000


def descend(
    rows: DataFrame,
    nodes: DataFrame,
    rules: TreeParams,
    max_broadcast_nodes: int | None = None,
    recursion_depth: int = 1,
) -> DataFrame:
    """Traverse each row's ``tree`` with its feature vector ``x`` and add the terminal node's ``leaf`` value.

    If a row reaches a node missing from ``nodes``, ``leaf`` is null and ``at`` holds the path of that node.
    """
    if is_small(
        nodes, SHIPPED_NODES if max_broadcast_nodes is None else max_broadcast_nodes
    ):
        return _traverse_broadcast_nodes(rows, nodes.toArrow(), rules)
    is_top = F.col("n_rows") > BRANCH_ROWS**recursion_depth
    top_df = nodes.filter(is_top)
    branches_df = nodes.filter(~is_top)
    routed_df = descend(rows, top_df, rules, max_broadcast_nodes, recursion_depth + 1)
    pending_df = routed_df.withColumn("leaf", F.coalesce("leaf", F.array()))
    traversed_df = apply_by_piece(
        pending_df,
        _with_branch_root(branches_df, top_df),
        ["tree", "at"],
        partial(_load_branch, rules),
    )
    return traversed_df.withColumn("leaf", F.when(F.size("leaf") > 0, F.col("leaf")))


def _traverse_broadcast_nodes(
    rows: DataFrame, nodes: pa.Table, rules: TreeParams
) -> DataFrame:
    if not len(nodes):
        return rows.withColumns(
            {"at": F.lit("1"), "leaf": F.lit(None).cast("array<double>")}
        )

    def traverse(x, root_ids):
        results = node_arrays.walk(rules, to_matrix(x), root_ids.to_numpy())
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    spark = rows.sparkSession
    node_arrays = _NodeArrays.of(nodes)
    ship_package(spark)
    indexed_nodes = nodes.append_column("root", pa.array(np.arange(len(nodes))))
    roots_df = spark.createDataFrame(
        indexed_nodes.filter(pc.equal(nodes["node"], "1")).select(["tree", "root"])
    )
    terminal_node = F.arrow_udf(traverse, "struct<at: string, leaf: array<double>>")(
        "x", F.coalesce("root", F.lit(0))
    )
    traversed_df = rows.join(F.broadcast(roots_df), "tree", "left").withColumn(
        "end", terminal_node
    )
    return traversed_df.selectExpr(
        *rows.columns,
        "if(root IS NULL, '1', end.at) AS at",
        "if(root IS NULL, NULL, end.leaf) AS leaf",
    )


def _with_branch_root(branches_df: DataFrame, top_df: DataFrame) -> DataFrame:
    """Add an ``at`` column holding the path of the branch root to each node below ``top_df``."""
    child_paths_df = top_df.selectExpr(
        "tree", "explode(array(node || '0', node || '1')) AS node"
    )
    paths_df = branches_df.select("tree", "node")
    max_prefix_length = (top_df.agg(F.max(F.length("node"))).first()[0] or 0) + 1
    branch_roots_df = (
        paths_df.join(child_paths_df, ["tree", "node"], "left_semi")
        .union(paths_df.filter("node = '1'"))
        .toDF("tree", "at")
    )
    prefixes = F.expr(
        f"explode(transform(sequence(1, least(length(node), {max_prefix_length})), size -> left(node, size)))"
    )
    return branches_df.withColumn("at", prefixes).join(
        materialize_lookup_table(branch_roots_df), ["tree", "at"], "left_semi"
    )


def _load_branch(
    rules: TreeParams, nodes: pa.Table
) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    node_arrays = _NodeArrays.of(nodes)
    root_id = pc.index(nodes["node"], nodes["at"][0]).as_py()
    return lambda batch: node_arrays.walk(
        rules, to_matrix(batch["x"]), np.full(len(batch), root_id)
    )


class _NodeArrays(NamedTuple):
    """Tree nodes as arrays indexed by node ID, with the ``missing`` children numbered last.

    ``left_keys`` encodes the (node, category) pairs that are routed left.
    """

    is_inner: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    left_keys: np.ndarray
    leaf: pa.Array
    missing: pa.Array

    @classmethod
    def of(cls, nodes: pa.Table) -> _NodeArrays:
        node_keys = list(
            zip(map(str, nodes["tree"].to_pylist()), nodes["node"].to_pylist())
        )
        index_by_key = {key: index for index, key in enumerate(node_keys)}
        is_inner = nodes["feature"].is_valid().to_numpy()
        children = np.zeros((len(node_keys), 2), np.intp)
        for index in np.flatnonzero(is_inner):
            tree, path = node_keys[index]
            children[index] = [
                index_by_key.setdefault((tree, path + side), len(index_by_key))
                for side in "01"
            ]
        codes = nodes["left_codes"].combine_chunks()
        return cls(
            np.pad(is_inner, (0, len(index_by_key) - len(node_keys))),
            nodes["feature"].fill_null(0).to_numpy(),
            nodes["threshold"].to_numpy(),
            children,
            _category_key(
                pc.list_parent_indices(codes).to_numpy(), codes.flatten().to_numpy()
            ),
            nodes["leaf"].combine_chunks(),
            pa.array([path for _, path in index_by_key][len(node_keys) :], pa.string()),
        )

    def walk(
        self, rules: TreeParams, x: np.ndarray, root_ids: np.ndarray
    ) -> dict[str, pa.Array]:
        """Traverse from each row's root and return its ``leaf`` value, or the missing node it reached as ``at``."""
        node_ids = root_ids.copy()
        active_rows = np.flatnonzero(self.is_inner[root_ids])
        while len(active_rows):
            current_nodes = node_ids[active_rows]
            value = x[active_rows, self.feature[current_nodes]]
            threshold = self.threshold[current_nodes]
            goes_left = (
                value <= threshold if rules.threshold_goes_left else value < threshold
            )
            if rules.categorical:
                goes_left |= np.isnan(threshold) & np.isin(
                    _category_key(current_nodes, value), self.left_keys
                )
            node_ids[active_rows] = self.children[current_nodes, 1 - goes_left]
            active_rows = active_rows[self.is_inner[node_ids[active_rows]]]
        missing_offsets = node_ids - len(self.leaf)
        missing_indices = pa.array(missing_offsets, mask=missing_offsets < 0)
        leaf_indices = pa.array(node_ids, mask=missing_offsets >= 0)
        return {
            "at": self.missing.take(missing_indices),
            "leaf": self.leaf.take(leaf_indices),
        }


def _category_key(node: np.ndarray, code: np.ndarray) -> np.ndarray:
    return node * (MAX_LEVELS + 1.0) + code
