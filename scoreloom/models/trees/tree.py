"""Decision tree estimator and fitted model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner, Step
from scoreloom.features.categories import Level, level_code, sorted_levels
from scoreloom.functions.numeric import finite
from scoreloom.functions.sql import array_literal
from scoreloom.models.trees.descent import descend
from scoreloom.models.trees.growth import grow_trees
from scoreloom.models.trees.subtree import TreeParams
from scoreloom.operators.columns import column_name_at, require_columns
from scoreloom.operators.splits import class_labels, class_index

REAL, CATEGORICAL = "real", "categorical"
TASK_CELLS = 2_000_000
_NO_DEPTH_LIMIT = 2**31 - 1


@dataclass(eq=False)
class DecisionTree(Learner):
    """A greedy decision tree that evaluates every midpoint of continuous features and splits categories natively.

    ``features`` maps each column to its feature type. Classification minimizes Gini impurity and ``regression``
    minimizes squared error; zero-gain splits are allowed. Ties go to the earlier feature, then the smaller left child.
    Missing numeric values and categories unseen at a node go right. Rows with a null label are dropped.

    With ``by``, one tree is fitted per group and all are trained together; ``max_depth`` and ``min_leaf`` may then name
    columns holding per-tree values. By default, ``min_leaf`` filters candidate splits. With ``veto_small_leaves``, the
    best split is selected first, and the node becomes a leaf if that split violates the limit. ``weight`` names a column
    of positive integer row counts. A value equal to a threshold goes left unless ``threshold_goes_left`` is false.

    With ``one_hot``, a categorical split sends a single category left. This matches the predictions of a tree on one-hot
    encoded features without materializing them. A node with at most ``task_cells`` values (default ``TASK_CELLS``) has
    its subtree grown in a single task; this setting does not affect the fitted tree.
    """

    features: Mapping[str, str]
    label: str
    regression: bool = False
    classes: Sequence | None = None
    max_depth: int | str | None = None
    min_split: int = 2
    min_leaf: int | str = 1
    veto_small_leaves: bool = False
    threshold_goes_left: bool = True
    one_hot: bool = False
    by: Sequence[str] = ()
    weight: str | None = None
    task_cells: int | None = None

    def _fit(self, dataset: DataFrame) -> TreeModel:
        unknown_kinds = sorted(set(self.features.values()) - {REAL, CATEGORICAL})
        if unknown_kinds or not self.features:
            raise ValueError(
                f"Features must be {REAL!r} or {CATEGORICAL!r}; found the kinds {unknown_kinds}."
            )
        labeled_df = require_columns(dataset, [*self.features, self.label]).filter(
            F.col(self.label).isNotNull()
        )
        categorical_cols = [
            name for name, kind in self.features.items() if kind == CATEGORICAL
        ]
        levels = sorted_levels(labeled_df, categorical_cols)
        classes, offset, y = self._target(labeled_df)
        if categorical_cols and not self.one_hot and len(classes) > 2:
            raise ValueError(
                f"Categorical splits need two classes, but {self.label} has {len(classes)}."
            )

        categorical_indices = tuple(
            index for index, name in enumerate(self.features) if name in levels
        )
        rules = TreeParams(
            len(classes),
            categorical_indices,
            self.one_hot,
            self.min_split,
            self.veto_small_leaves,
            self.threshold_goes_left,
        )
        train_df = labeled_df.select(
            _tree_key(self.by).alias("tree"),
            F.lit("1").alias("node"),
            _feature_vector(list(self.features), levels).alias("x"),
            y.cast("double").alias("y"),
            _param_column(self.weight, 1).alias("weight"),
            _param_column(self.max_depth, _NO_DEPTH_LIMIT).alias("max_depth"),
            _param_column(self.min_leaf, 1).alias("min_leaf"),
        )
        nodes_df = grow_trees(
            train_df, rules, len(self.features), self.task_cells or TASK_CELLS
        )
        return TreeModel(
            nodes_df, list(self.features), levels, classes, offset, rules, self.by
        )

    def _target(self, labeled_df: DataFrame) -> tuple[list, float, Column]:
        """Encode class labels as indices, or center a regression target for numerically stable sums of squares."""
        if self.regression:
            offset = labeled_df.agg(F.avg(self.label)).first()[0] or 0.0
            return [], offset, F.col(self.label) - offset
        observed_classes = class_labels(labeled_df, self.label)
        classes = observed_classes if self.classes is None else sorted(self.classes)
        if not classes:
            raise ValueError("There are no rows to fit.")
        if not set(observed_classes) <= set(classes):
            raise ValueError(
                f"{self.label} must hold the classes {classes}, but holds {observed_classes}."
            )
        return classes, 0.0, class_index(self.label, classes)


@dataclass(eq=False)
class TreeModel(Step):
    """Adds ``prediction``, ``leaf_depth`` and, for classification, a ``probability`` array ordered by ``classes``.

    A leaf predicts its mean target or majority class, with ties going to the smallest class. Rows whose group has no
    tree get nulls. Up to ``max_shipped_nodes`` nodes are broadcast to every task, subject to a byte limit. Larger trees
    remain a DataFrame, and the input rows are shuffled once to colocate them with the nodes.
    """

    nodes: DataFrame
    features: Sequence[str]
    levels: Mapping[str, Sequence[Level]]
    classes: Sequence
    offset: float
    rules: TreeParams
    by: Sequence[str] = ()
    max_shipped_nodes: int | None = None

    def describe(self) -> DataFrame:
        """Return one summary row per node. ``node_id`` is 1 for the root, and 2k and 2k + 1 for the children of k."""
        level_arrays = ", ".join(
            array_literal(map(str, self.levels.get(name, [""])))
            for name in self.features
        )
        return self.nodes.withColumn("value", _node_value()).select(
            *(F.col("tree")[name].alias(name) for name in self.by),
            F.col("node").alias("path"),
            F.expr(
                "CASE WHEN length(node) < 64 THEN bigint(conv(node, 2, 10)) END"
            ).alias("node_id"),
            (F.length("node") - 1).alias("depth"),
            "n_rows",
            *(
                [F.col("sums").cast("array<bigint>").alias("class_counts")]
                if self.classes
                else []
            ),
            self._prediction(F.col("value")).alias("prediction"),
            F.isnull("feature").alias("is_leaf"),
            column_name_at(self.features, "feature").alias("feature"),
            "threshold",
            F.expr(
                f"transform(left_codes, code -> get(get(array({level_arrays}), feature), int(code)))"
            ).alias("left_levels"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = require_columns(dataset, self.features).select(
            F.struct("*").alias("row"),
            _tree_key(self.by).alias("tree"),
            _feature_vector(self.features, self.levels).alias("x"),
        )
        nodes_df = self.nodes.withColumn(
            "leaf",
            F.array_prepend(_node_value(), (F.length("node") - 1).cast("double")),
        )
        scored_df = descend(input_df, nodes_df, self.rules, self.max_shipped_nodes)
        leaf_value = F.slice("_leaf", 2, max(1, len(self.classes)))
        output_cols = {
            "prediction": self._prediction(leaf_value),
            "leaf_depth": F.col("_leaf")[0].cast("int"),
        }
        if self.classes:
            output_cols["probability"] = leaf_value
        return (
            scored_df.select("row.*", F.col("leaf").alias("_leaf"))
            .withColumns(output_cols)
            .drop("_leaf")
        )

    def _prediction(self, value: Column) -> Column:
        if not self.classes:
            return value[0] + self.offset
        return F.get(
            F.lit(list(self.classes)),
            F.array_position(value, F.array_max(value)).cast("int") - 1,
        )


def _tree_key(by: Sequence[str]) -> Column:
    return F.struct(*by) if by else F.lit(0)


def _feature_vector(
    features: Sequence[str], levels: Mapping[str, Sequence[Level]]
) -> Column:
    values = [
        level_code(name, levels[name]) if name in levels else finite(name, np.inf)
        for name in features
    ]
    return F.array(*values).cast("array<double>")


def _param_column(value: int | str | None, default: int) -> Column:
    return F.coalesce(
        F.col(value) if isinstance(value, str) else F.lit(value), F.lit(default)
    ).cast("bigint")


def _node_value() -> Column:
    """Return a node's class probabilities, or its mean centered target for regression."""
    return F.expr("transform(sums, total -> total / n_rows)")
