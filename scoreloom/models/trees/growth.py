"""Distributed level-wise training of exact decision trees (based on Panda et al., 2009).

The input schema is ``(tree, node, x, y, weight, max_depth, min_leaf)``. A node is identified by its path: ``1`` is the
root, and a child appends ``0`` for left or ``1`` for right. One set of jobs splits all large nodes of a level across
all trees. Below the root, a node with at most ``task_cells`` feature values is assigned to a single task, which builds
its whole subtree. Nodes remain in a DataFrame throughout, because an unconstrained tree grows with its training data.

The root split reads the input directly. If further distributed levels are needed, node assignments are stored
separately from the feature vectors (see :mod:`scoreloom.models.trees.placed`), so the vectors are never rewritten and
query plans do not grow with depth.
"""

from __future__ import annotations

from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.models.trees.level import split_level, fit_value_buckets
from scoreloom.models.trees.placed import NodeAssignments, node_key, stored_apart
from scoreloom.models.trees.subtree import (
    NODE_COLUMNS,
    NODE_SCHEMA,
    TreeParams,
    grow_branch,
)
from scoreloom.operators.columns import union_all
from scoreloom.operators.filters import count_rows
from scoreloom.runtime import (
    cached,
    checkpoint,
    materialize_lookup_table,
    ship_package,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)


def grow_trees(
    rows: DataFrame, params: TreeParams, width: int, task_cells: int
) -> DataFrame:
    """Grow all trees and return their nodes as a checkpointed DataFrame."""
    max_task_rows = task_cells // width
    is_small = F.col("pending").between(1, max_task_rows)
    is_large = F.col("pending") > max_task_rows
    with ExitStack() as root_cache_stack, ExitStack() as storage_stack:
        assignments = NodeAssignments(root_cache_stack.enter_context(cached(rows)))
        buckets, node_dfs, deferred_dfs = fit_value_buckets(rows), [], []
        while True:
            nodes_df = split_level(assignments, params, buckets)
            internal_nodes_df = nodes_df.where("feature IS NOT NULL")
            exploded_df = internal_nodes_df.selectExpr(
                "tree", "node", "posexplode(children) AS (side, child)"
            )
            children_df = exploded_df.selectExpr(
                "tree", "node || side AS node", "child.*"
            )
            node_dfs += [
                nodes_df.select(NODE_COLUMNS),
                children_df.where("pending = 0").drop("pending"),
            ]
            counts = count_rows(children_df, {"small": is_small, "large": is_large})
            if counts["large"] and assignments.vectors is None:
                assignments = storage_stack.enter_context(stored_apart(rows))
                root_cache_stack.close()
            routed_df = _route_to_children(assignments, internal_nodes_df, params)
            routed_df = (
                checkpoint_to_parquet(routed_df) if counts["large"] else routed_df
            )
            if counts["small"]:
                deferred_dfs.append(routed_df.where(is_small))
            if not counts["large"]:
                break
            assignments = assignments.at(routed_df.where(is_large).drop("pending"))
        if deferred_dfs:
            node_dfs.append(
                _finish_branches(
                    assignments.at(union_all(deferred_dfs))
                    .whole()
                    .select(rows.columns),
                    params,
                )
            )
        return checkpoint(union_all(node_dfs))


def _route_to_children(
    rows: NodeAssignments, internal_nodes_df: DataFrame, params: TreeParams
) -> DataFrame:
    """Assign rows to child nodes and add each child's ``pending`` row count. Rows that reach a leaf are dropped."""
    splits_df = internal_nodes_df.select(
        node_key().alias("node_key"),
        "feature",
        "threshold",
        "left_codes",
        "children.pending",
    )
    comparison_op = "<=" if params.threshold_goes_left else "<"
    goes_left = f"coalesce(array_contains(left_codes, get(x, feature)), get(x, feature) {comparison_op} threshold)"
    with_side_df = rows.joined(materialize_lookup_table(splits_df)).withColumn(
        "side", F.expr(f"if({goes_left}, 0, 1)")
    )
    routed_df = with_side_df.withColumns(
        {"node": F.expr("node || side"), "pending": F.expr("pending[side]")}
    )
    return routed_df.where("pending > 0").select(*rows.places.columns, "pending")


def _finish_branches(rows: DataFrame, params: TreeParams) -> DataFrame:
    def build_subtree(branch_rows: pa.Table) -> pa.Table:
        return grow_branch(params, branch_rows)

    ship_package(rows.sparkSession)
    schema = StructType([rows.schema["tree"], *from_arrow_schema(NODE_SCHEMA)])
    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "tree", "node"
    )
    return partitioned_df.groupBy("tree", "node").applyInArrow(build_subtree, schema)
