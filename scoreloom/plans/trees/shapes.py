"""Overfitting and decision surface analysis for multiclass trees, fitted separately for each shape dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.models.trees.tree import REAL, DecisionTree
from scoreloom.operators.grids import build_mesh_grid
from scoreloom.operators.splits import grouped_holdout
from scoreloom.plans import job
from scoreloom.runtime import checkpoint, materialize_lookup_table
from scoreloom.sources.tables import DataSource, load

FEATURE_TYPES = {"x1": REAL, "x2": REAL}
TEST_FRACTION = 0.3

# Maps each configuration name to (max_depth, min_leaf).
TREE_CONFIGS = {
    "unlimited": (None, 1),
    "depth_2": (2, 1),
    "depth_5": (5, 1),
    "leaf_10": (None, 10),
    "leaf_20": (None, 20),
}


@job
def tree_regularization_sweep(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the leaf count, training accuracy and test accuracy for each shape and tree configuration."""
    configs = [
        F.struct(
            F.lit(name).alias("setting"),
            F.lit(max_depth).cast("int").alias("depth"),
            F.lit(min_leaf).alias("leaf"),
        )
        for name, (max_depth, min_leaf) in TREE_CONFIGS.items()
    ]
    points = _load_train_test_points(spark, data).select(
        "*", F.inline(F.array(*configs))
    )
    group_cols = ["shape", "setting"]
    estimator = DecisionTree(
        FEATURE_TYPES, "class_label", max_depth="depth", min_leaf="leaf", by=group_cols
    )
    trees = estimator.fit(points.filter("split_name = 'train'"))
    accuracies = (
        trees.transform(points)
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "avg(int(prediction = class_label)) FILTER (WHERE split_name = 'train')"
            ).alias("train_accuracy"),
            F.expr(
                "avg(int(prediction = class_label)) FILTER (WHERE split_name = 'valid')"
            ).alias("test_accuracy"),
        )
    )
    leaf_counts = (
        trees.describe()
        .groupBy(*group_cols)
        .agg(F.count_if("is_leaf").alias("n_leaves"))
    )
    return leaf_counts.join(accuracies, group_cols).selectExpr(
        "*", "train_accuracy - test_accuracy AS gap"
    )


@job
def tree_decision_surface(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit a depth-5 tree per shape and predict classes on a fine mesh grid around its test points."""
    points = _load_train_test_points(spark, data)
    train_df = points.filter("split_name = 'train'")
    test_df = points.filter("split_name = 'valid'")
    trees = DecisionTree(FEATURE_TYPES, "class_label", max_depth=5, by=["shape"]).fit(
        train_df
    )
    fitted_shapes = materialize_lookup_table(
        trees.describe().select("shape").distinct()
    )
    grid = build_mesh_grid(
        test_df.join(fitted_shapes, "shape"), *FEATURE_TYPES, by=["shape"]
    )
    return trees.transform(grid).selectExpr(
        "shape", "i", "j", "prediction AS predicted"
    )


def _load_train_test_points(spark: SparkSession, data: DataSource) -> DataFrame:
    points = load(spark, data, "shape_points").filter(
        is_finite("x1") & is_finite("x2") & F.isnotnull("class_label")
    )
    return checkpoint(
        grouped_holdout(points, "point_id", ["shape"], TEST_FRACTION).drop("point_id")
    )
