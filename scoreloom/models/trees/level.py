"""Find the exact best split for every node at one level, across all trees, without sorting all feature values.

The first pass builds a histogram for each node and scores the splits at bucket boundaries. The impurity of the rows
before and after a bucket is a lower bound for any split inside it, which prunes nearly all buckets (based on Jin and
Agrawal, 2003). Only the values in the remaining buckets are shuffled and evaluated individually.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.vectors import to_matrix
from scoreloom.models.trees.placed import NodeAssignments
from scoreloom.models.trees.splits import TIE_TOLERANCE, scatter, with_impurity
from scoreloom.models.trees.subtree import NODE_COLUMNS, TreeParams
from scoreloom.operators.ordering import select_best_per_group, running_sums
from scoreloom.runtime import (
    checkpoint,
    materialize_lookup_table,
    get_shuffle_partitions,
)

BUCKETS_PER_FEATURE = 256
_SAMPLED_ROWS_PER_BUCKET = 8
_ROUNDING_TOLERANCE = 1e-9
_NODE_FEATURE_KEYS = ["node_key", "feature"]


def fit_value_buckets(rows: DataFrame) -> Bucketizer:
    """Fit roughly equal-frequency buckets for all features from a sample. The boundaries affect only performance."""
    sample_size = _SAMPLED_ROWS_PER_BUCKET * BUCKETS_PER_FEATURE
    sample = (
        rows.select("x")
        .sample(sample_size / max(rows.count(), sample_size), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    values = (
        np.sort(to_matrix(sample["x"].combine_chunks()), axis=0)
        if len(sample)
        else np.empty(0)
    )
    edges = np.unique(
        np.append(values[::_SAMPLED_ROWS_PER_BUCKET] + 0.0, [-np.inf, 0.0, 1.0, np.inf])
    )
    return Bucketizer(splits=edges.tolist(), inputCol="value", outputCol="bucket")


def split_level(
    rows: NodeAssignments, rules: TreeParams, buckets: Bucketizer
) -> DataFrame:
    """Return one row per node at this level, with its split and two ``children`` if it is not a leaf.

    Each child has ``n_rows``, ``sums`` and ``pending``, the unweighted count of rows left to process (0 for a leaf).
    """
    splittable_df = rows.whole().filter("length(node) <= max_depth")
    splits_df = checkpoint(
        _filter_candidate_buckets(
            _splits_between_buckets(splittable_df, rules, buckets), rules
        )
    )
    ranges_df = materialize_lookup_table(_candidate_ranges(splits_df, rules))
    if not ranges_df.isEmpty():
        splits_df = splits_df.unionByName(
            _splits_within_ranges(rows, ranges_df, rules, buckets),
            allowMissingColumns=True,
        )
    return checkpoint(
        _build_nodes(
            rows, materialize_lookup_table(_select_best_splits(splits_df, rules)), rules
        )
    )


def _splits_between_buckets(
    rows: DataFrame, rules: TreeParams, buckets: Bucketizer
) -> DataFrame:
    """Return one row per node, feature and bucket (``low`` to ``value``), with the impurity of splitting after it."""
    values_df = rows.select(
        "node_key",
        "min_leaf",
        "y",
        "weight",
        F.posexplode_outer("x").alias("feature", "value"),
    )
    bucket = (
        F.when(_is_categorical(rules), F.col("value"))
        .otherwise(F.col("bucket"))
        .alias("bucket")
    )
    min_max_exprs = [
        "min(value) AS low",
        "max(value) AS value",
        "min(y) AS least_y",
        "max(y) AS greatest_y",
    ]
    histogram_df = (
        buckets.transform(values_df)
        .groupBy(*_NODE_FEATURE_KEYS, "min_leaf", bucket)
        .agg(*_sum_aggregates(rules), *map(F.expr, min_max_exprs))
    )

    # The number of buckets per node is bounded regardless of row count, so ordinary window functions are safe.
    partitioned_df = histogram_df.withColumn(
        "mean_target", _mean_target(rules)
    ).repartition("node_key")
    window_spec = "PARTITION BY node_key, feature ORDER BY mean_target, value"
    window_exprs = [
        f"sum({name}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}) AS {name}_{suffix}"
        for name in _sum_terms(rules)
        for suffix, frame_end in (
            ("so_far", "CURRENT ROW"),
            ("total", "UNBOUNDED FOLLOWING"),
        )
    ]
    cumulative_df = partitioned_df.selectExpr(
        "*", *window_exprs, f"lead(low) OVER ({window_spec}) AS next_value"
    )
    if rules.one_hot:
        for name in _sum_terms(rules):
            left_sum = F.when(_is_categorical(rules), F.col(name)).otherwise(
                F.col(f"{name}_so_far")
            )
            cumulative_df = cumulative_df.withColumn(f"{name}_so_far", left_sum)
    return with_impurity(cumulative_df, rules.sums)


def _filter_candidate_buckets(splits_df: DataFrame, rules: TreeParams) -> DataFrame:
    """Keep buckets that end at one of their node's best splits or may contain an equally good one (``is_open``).

    Pure nodes are dropped because all their splits tie, so none of their values could be pruned.
    """
    node_window = Window.partitionBy("node_key")
    min_impurity = F.coalesce(
        F.min(F.when(_is_candidate(rules), F.col("impurity"))).over(node_window),
        F.lit(np.inf),
    )
    outside_sse = " + ".join(
        scatter(side, rules.sums)
        for side in ("{0}_so_far - {0}", "{0}_total - {0}_so_far")
    )
    annotated_df = splits_df.select(
        "*",
        (
            min_impurity + F.expr(f"{_ROUNDING_TOLERANCE} * squares_total / n_total")
        ).alias("bar"),
        (
            F.min("least_y").over(node_window) == F.max("greatest_y").over(node_window)
        ).alias("is_pure"),
    )
    needs_refinement = F.expr(f"low < value AND ({outside_sse}) / n_total <= bar")
    return annotated_df.withColumn("is_open", needs_refinement).filter(
        "NOT is_pure AND (is_open OR impurity <= bar)"
    )


def _candidate_ranges(splits_df: DataFrame, rules: TreeParams) -> DataFrame:
    """Return the value range covering the ``is_open`` buckets per node and feature, with preceding and total sums."""
    return (
        splits_df.filter("is_open")
        .groupBy(*_NODE_FEATURE_KEYS, "min_leaf", "mean_target")
        .agg(
            F.min("low").alias("start"),
            F.max("value").alias("stop"),
            *(
                F.expr(f"min_by({name}_so_far - {name}, low) AS {name}_before")
                for name in _sum_terms(rules)
            ),
            *(
                F.expr(f"max({name}_total) AS {name}_total")
                for name in _sum_terms(rules)
            ),
        )
    )


def _splits_within_ranges(
    rows: NodeAssignments, ranges_df: DataFrame, rules: TreeParams, buckets: Bucketizer
) -> DataFrame:
    """Score every split between adjacent values within the candidate ranges."""
    terms = _sum_terms(rules)
    joined_df = rows.joined(ranges_df).withColumn("value", F.get("x", "feature"))
    values_df = joined_df.filter("value BETWEEN start AND stop")
    # A bucket of a very large node can overload one task, so subdivide the range into equal-width parts.
    n_subranges = 8 * get_shuffle_partitions(ranges_df.sparkSession)
    subrange = F.expr(
        f"coalesce(width_bucket(value, start, stop, {n_subranges}), 0) AS part"
    )
    value_stats_df = buckets.transform(
        values_df.groupBy(*_NODE_FEATURE_KEYS, subrange, "value").agg(
            *_sum_aggregates(rules)
        )
    )
    sums = {name: F.col(name) for name in terms}
    partition_key = F.col("bucket") + F.col("part")
    cumulative_df = running_sums(
        value_stats_df,
        ["value"],
        sums,
        _NODE_FEATURE_KEYS,
        partition_key,
        following="value",
    )
    with_offsets_df = cumulative_df.drop(*(f"{name}_total" for name in terms)).join(
        ranges_df, _NODE_FEATURE_KEYS
    )
    node_running_sums = {
        f"{name}_so_far": F.expr(f"{name}_before + {name}_so_far") for name in terms
    }
    return with_impurity(
        with_offsets_df.filter("next_value IS NOT NULL").withColumns(node_running_sums),
        rules.sums,
    )


def _select_best_splits(splits_df: DataFrame, rules: TreeParams) -> DataFrame:
    tolerance_scale = (
        "1" if rules.n_classes else f"{scatter('{0}_total', rules.sums)} / n_total"
    )
    cost = F.expr(
        f"coalesce(try_divide(impurity, {TIE_TOLERANCE} * {tolerance_scale}), 0)"
    )
    best_splits_df = select_best_per_group(
        splits_df.filter(_is_candidate(rules)),
        ["node_key"],
        cost,
        ["feature", "mean_target", "value"],
    )
    return best_splits_df.filter(_meets_min_leaf_size()).select(
        *_NODE_FEATURE_KEYS, "value", "next_value", "mean_target"
    )


def _build_nodes(
    rows: NodeAssignments, best_splits_df: DataFrame, rules: TreeParams
) -> DataFrame:
    """Build node records by aggregating each node's rows by side or category of its best split."""
    is_categorical = _is_categorical(rules)
    value = F.get("x", "feature")
    side = (
        F.when(is_categorical, value)
        .when(value <= F.col("value"), F.col("value"))
        .otherwise(F.col("next_value"))
    )
    group_cols = [
        "tree",
        "node",
        "max_depth",
        "feature",
        "value",
        "next_value",
        "mean_target",
    ]
    side_stats_df = (
        rows.joined(best_splits_df, "left")
        .groupBy(*group_cols, side.alias("side"))
        .agg(
            *_sum_aggregates(rules),
            F.count("*").alias("stored"),
            F.min("y").alias("low"),
            F.max("y").alias("high"),
        )
    )
    is_in_prefix = F.array(_mean_target(rules), "side") <= F.array(
        "mean_target", "value"
    )
    is_left = F.expr("side = value") if rules.one_hot else is_in_prefix
    nodes_df = (
        side_stats_df.withColumn("is_left", is_left)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            F.array(*map(F.sum, rules.sums)).alias("sums"),
            F.expr(
                f"array({_child_struct_sql('is_left', rules)}, {_child_struct_sql('NOT is_left', rules)}) AS children"
            ),
            F.expr("sort_array(collect_list(if(is_left, side, NULL))) AS left_codes"),
            F.expr(f"{_can_split_sql('true', rules)} AS may_split"),
        )
    )
    midpoint = "value / 2 + next_value / 2"
    fallback = "value" if rules.threshold_goes_left else "next_value"
    threshold = F.expr(
        f"if(value < {midpoint} AND {midpoint} < next_value, {midpoint}, {fallback})"
    )
    split_cols = {
        "feature": F.when(F.col("may_split"), F.col("feature")),
        "threshold": F.when(F.col("may_split") & ~is_categorical, threshold),
        "left_codes": F.when(F.col("may_split") & is_categorical, F.col("left_codes")),
    }
    return nodes_df.withColumns(split_cols).select(*NODE_COLUMNS, "children")


def _child_struct_sql(side_condition: str, rules: TreeParams) -> str:
    n, row_count, *sums = (
        f"sum(if({side_condition}, {name}, 0))" for name in ("n", "stored", *rules.sums)
    )
    pending = f"if(length(node) < max_depth AND {_can_split_sql(side_condition, rules)}, {row_count}, 0)"
    return f"named_struct('n_rows', {n}, 'sums', array({', '.join(sums)}), 'pending', {pending})"


def _can_split_sql(side_condition: str, rules: TreeParams) -> str:
    low, high, n = (
        f"if({side_condition}, {name}, NULL)" for name in ("low", "high", "n")
    )
    return f"min({low}) < max({high}) AND sum({n}) >= {rules.min_split}"


def _sum_terms(rules: TreeParams) -> dict[str, str]:
    """Return SQL expressions for a row's contribution to the weight ``n``, ``squares`` and the target sums."""
    if not rules.n_classes:
        return {"n": "weight", "squares": "weight * y * y", rules.sums[0]: "weight * y"}
    class_terms = {
        name: f"if(y = {index}, double(weight), 0D)"
        for index, name in enumerate(rules.sums)
    }
    return {"n": "weight", "squares": "weight", **class_terms}


def _sum_aggregates(rules: TreeParams) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}") for name, term in _sum_terms(rules).items()
    ]


def _is_categorical(rules: TreeParams) -> Column:
    return F.col("feature").isin(*rules.categorical)


def _mean_target(rules: TreeParams) -> Column:
    """Return the sort key for categories: their mean target within the node. Ties are broken by value."""
    if rules.one_hot or not rules.categorical:
        return F.lit(0.0)
    return F.when(_is_categorical(rules), F.expr(f"{rules.sums[-1]} / n")).otherwise(
        0.0
    )


def _is_candidate(rules: TreeParams) -> Column:
    return F.expr("n_right > 0") if rules.veto_small_leaves else _meets_min_leaf_size()


def _meets_min_leaf_size() -> Column:
    return F.expr("least(n_left, n_right) >= greatest(min_leaf, 1)")
