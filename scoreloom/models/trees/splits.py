"""Score candidate splits of a feature from grouped counts and running sums.

Gini impurity is the variance of one-hot labels, so one formula covers both classification and regression. A split's
impurity is the variance remaining within its two sides, computed from the weight ``n``, the sum of squared targets
``squares`` and the target sum in each dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.columns import melt, column_name_at
from scoreloom.operators.ordering import select_best_per_group, with_rank, running_sums
from scoreloom.operators.quantiles import equal_depth_histograms
from scoreloom.runtime import create_small_dataframe

TIE_TOLERANCE = 1e-12


def scatter(agg_template: str, sums: Sequence[str]) -> str:
    """Return SQL for the sum of squared errors (SSE) of a set of rows around their mean target.

    ``agg_template`` is the SQL for one of their aggregates, where ``{0}`` is ``n``, ``squares`` or one of ``sums``.
    """
    squared_sums = " + ".join(f"pow({agg_template.format(name)}, 2)" for name in sums)
    return f"greatest({agg_template.format('squares')} - try_divide({squared_sums}, {agg_template.format('n')}), 0)"


def with_impurity(splits_df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Add ``n_left``, ``n_right`` and the ``impurity`` of the split after each row, using running sums and totals."""
    split_sse = " + ".join(
        scatter(side, sums) for side in ("{0}_so_far", "{0}_total - {0}_so_far")
    )
    size_exprs = ["n_so_far AS n_left", "n_total - n_so_far AS n_right"]
    return splits_df.selectExpr(
        "*", *size_exprs, f"({split_sse}) / n_total AS impurity"
    )


def gini_curves(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the negative Gini impurity of a 0/1 label at every midpoint, and flag each feature's best split."""
    counts_df = (
        melt(df, features, [label])
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("n"),
            F.count("*").alias("squares"),
            F.count_if(F.col(label) == 0).alias("zeros"),
            F.count_if(F.col(label) == 1).alias("ones"),
        )
    )
    sums = {name: F.col(name) for name in ("n", "squares", "zeros", "ones")}
    cumulative_df = running_sums(
        counts_df, ["value"], sums, ["position"], following="value"
    )
    splits_df = with_impurity(cumulative_df, ["zeros", "ones"]).filter("n_right > 0")
    best_splits_df = select_best_per_group(
        splits_df, ["position"], F.col("impurity") / TIE_TOLERANCE, ["n_left"]
    )
    return splits_df.join(
        F.broadcast(best_splits_df.selectExpr("position", "n_left AS best_n_left")),
        "position",
    ).select(
        column_name_at(features).alias("feature"),
        "n_left",
        "n_right",
        F.expr("value / 2 + next_value / 2").alias("threshold"),
        (0.0 - F.col("impurity")).alias("gini"),
        (F.col("n_left") == F.col("best_n_left")).alias("is_best"),
    )


def find_approximate_splits(
    df: DataFrame, features: Sequence[str], label: str, max_excess: float = 0.001
) -> DataFrame:
    """Find a threshold per feature whose Gini impurity for a 0/1 label is within ``max_excess`` of the optimum.

    Moving a fraction of the rows across a split changes its impurity by at most twice that fraction, so it is enough
    to evaluate the edges of buckets holding at most ``max_excess`` of the rows. Statistics at those edges are exact.
    """
    rows = []
    for position, buckets in equal_depth_histograms(
        df, features, max_excess, label
    ).items():
        if len(buckets.n) > 1:
            counts, positives = buckets.n, buckets.n_positive
            n_left = counts.cumsum()[:-1]
            pos_left = positives.cumsum()[:-1]
            n_right = counts.sum() - n_left
            pos_right = positives.sum() - pos_left
            sse = pos_left * (1 - pos_left / n_left) + pos_right * (
                1 - pos_right / n_right
            )
            best_idx = int(np.argmin(sse))
            threshold = buckets.midpoints()[best_idx]
            rows.append(
                (
                    features[position],
                    counts.sum(),
                    threshold,
                    n_left[best_idx],
                    2 * sse[best_idx] / counts.sum(),
                )
            )
    schema = "feature string, n_rows bigint, threshold double, n_left bigint, impurity double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def rank_by_target_rate(
    df: DataFrame, features: Sequence[str], is_positive: Column
) -> DataFrame:
    """Rank each feature's categories by positive rate, then by value, starting at 0.

    The best two-class split of a categorical feature is a prefix of this order (Breiman et al., 1984).
    """
    unpivoted_df = df.select(is_positive.alias("_positive"), *features).unpivot(
        "_positive", None, "feature", "category"
    )
    counts_df = unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("n_rows"), F.count_if("_positive").alias("n_positive")
    )
    rates_df = counts_df.withColumn(
        "positive_share", F.col("n_positive") / F.col("n_rows")
    )
    ranked_df = with_rank(rates_df, ["positive_share", "category"], ["feature"])
    return ranked_df.select(
        *rates_df.columns, F.expr("int(rank - 1)").alias("rate_rank")
    )
