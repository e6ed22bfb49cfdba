"""Evaluation metrics. All accept grouping columns, so a single job can evaluate every model, fold or segment.

Labels and predictions must be non-null and finite; binary labels must be 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.numeric import ratio_or_zero
from scoreloom.operators.ordering import running_sums
from scoreloom.runtime import checkpoint, materialize_lookup_table

DECISION_THRESHOLD = 0.5
# The (actual, predicted) classes of each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def regression_scores(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``mae``, ``r2`` (0 for a constant label) and ``mape`` (%, over non-zero labels)."""
    errors = df.select(
        *by,
        F.col(label).cast("double").alias("y"),
        (F.col(label) - F.col(prediction)).alias("error"),
    )
    return errors.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.expr("avg(double(error) * error)").alias("mse"),
        F.expr("avg(abs(error))").alias("mae"),
        F.expr(
            "if(min(y) = max(y), 0, 1 - try_divide(avg(double(error) * error), var_pop(y)))"
        ).alias("r2"),
        F.expr("coalesce(100 * avg(abs(try_divide(error, y))), 0)").alias("mape"),
    )


def confusion_cells(label: str, prediction: str, weight: Column) -> dict[str, Column]:
    """Return a row's contribution to each of the ``CONFUSION_CELLS``: ``weight`` for the matching cell, else 0."""
    return {
        name: F.when(
            (F.col(label) == actual) & (F.col(prediction) == predicted), weight
        ).otherwise(0)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }


def confusion_rates() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the summed ``CONFUSION_CELLS``; 0 if the denominator is 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def classification_scores(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, the :func:`confusion_rates` and exact ``roc_auc`` and ``pr_auc``, without binning scores.

    ``roc_auc`` gives ties half credit and is null unless both classes are present. ``pr_auc`` is the trapezoidal area
    starting at recall 0 and precision 1, not average precision, and is null if there are no positives.
    """
    is_positive = F.col("threshold") >= threshold
    precision = "pos_so_far / (pos_so_far + neg_so_far)"
    prev_precision = (
        "coalesce(try_divide(pos_so_far - pos, pos_so_far - pos + neg_so_far - neg), 1)"
    )
    aggregated = (
        _cumulative_counts(df, label, score, by)
        .groupBy(*by)
        .agg(
            F.sum(F.when(is_positive, F.col("pos")).otherwise(0)).alias("tp"),
            F.sum(F.when(is_positive, F.col("neg")).otherwise(0)).alias("fp"),
            F.sum(F.when(is_positive, 0).otherwise(F.col("pos"))).alias("fn"),
            F.sum(F.when(is_positive, 0).otherwise(F.col("neg"))).alias("tn"),
            F.expr(
                "try_divide(sum(neg * (pos_so_far - pos / 2)), double(sum(pos)) * sum(neg))"
            ).alias("roc_auc"),
            F.expr(
                f"try_divide(sum(pos * ({precision} + {prev_precision}) / 2), sum(pos))"
            ).alias("pr_auc"),
        )
    )
    rates = [rate.alias(name) for name, rate in confusion_rates().items()]
    return aggregated.select(
        *by,
        F.expr("coalesce(tp + fp + fn + tn, 0)").alias("n_rows"),
        *rates,
        "roc_auc",
        "pr_auc",
    )


def threshold_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall curves: point 0, then one point per distinct score in descending order."""
    point = "struct(point_so_far, threshold, pos_so_far, neg_so_far)"
    origin = "named_struct('point_so_far', 0L, 'threshold', double(NULL), 'pos_so_far', 0L, 'neg_so_far', 0L)"
    points = _cumulative_counts(df, label, score, by).select(
        *by,
        "pos_total",
        "neg_total",
        F.expr(
            f"inline(if(point_so_far = 1, array({origin}, {point}), array({point})))"
        ),
    )
    return points.select(
        *by,
        F.col("point_so_far").alias("point_no"),
        "threshold",
        F.col("pos_so_far").alias("true_positives"),
        F.col("neg_so_far").alias("false_positives"),
        F.try_divide("pos_so_far", "pos_total").alias("recall"),
        F.try_divide("neg_so_far", "neg_total").alias("false_positive_rate"),
        F.expr("coalesce(try_divide(pos_so_far, pos_so_far + neg_so_far), 1)").alias(
            "precision"
        ),
    )


def bounded_roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    max_gap: float = 0.01,
    bins: int = 4096,
) -> DataFrame:
    """Estimate ROC AUC for each group that has both classes, with guaranteed bounds less than ``max_gap`` apart.

    Probabilities are binned to avoid sorting the rows. Only pairs within the same bin are ambiguous: the lower bound
    treats them all as discordant, the upper bound as concordant. Groups with too many such pairs, because they are
    very small or their scores are tightly clustered, fall back to the exact computation.
    """
    rows = df.select(
        F.struct(*by).alias("group"),
        F.col(label).alias("label"),
        F.col(score).alias("score"),
    )
    binned = rows.groupBy(
        "group", F.expr(f"width_bucket(score, 0, 1, {bins})").alias("bin")
    ).agg(
        F.expr("count_if(label = 1)").alias("pos"),
        F.expr("count_if(label = 0)").alias("neg"),
        F.expr("min(score) < max(score)").alias("in_doubt"),
    )
    bin_window = Window.partitionBy("group").orderBy(F.desc("bin"))
    n_pairs = "double(sum(pos)) * sum(neg)"
    estimates = (
        binned.withColumn("pos_so_far", F.sum("pos").over(bin_window))
        .groupBy("group")
        .agg(
            F.sum("pos").alias("n_positive"),
            F.sum("neg").alias("n_negative"),
            F.expr(f"try_divide(sum(neg * (pos_so_far - pos / 2)), {n_pairs})").alias(
                "estimate"
            ),
            F.expr(
                f"try_divide(sum(if(in_doubt, double(pos) * neg, 0)), {n_pairs})"
            ).alias("gap"),
        )
    )
    estimates = checkpoint(estimates.filter("estimate IS NOT NULL"))

    fallback_groups = materialize_lookup_table(
        estimates.filter(F.col("gap") > 0.99 * max_gap).select("group")
    )
    exact = classification_scores(
        rows.join(fallback_groups, "group", "left_semi"), "label", "score", ["group"]
    )
    return estimates.join(
        exact.select("group", F.col("roc_auc").alias("exact")), "group", "left"
    ).selectExpr(
        "group.*",
        "n_positive",
        "n_negative",
        "coalesce(exact, estimate) AS roc_auc",
        "coalesce(exact, greatest(estimate - gap / 2, 0)) AS auc_low",
        "coalesce(exact, least(estimate + gap / 2, 1)) AS auc_high",
    )


def adjusted_rand_index(
    df: DataFrame, first: str, second: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the adjusted Rand index of two clusterings (Hubert and Arabie, 1985), over rows labelled in both.

    Pair counts are derived from the contingency table as decimals, so they stay exact beyond 64 bits.
    """
    rows = df.select(*by, F.col(first).alias("a"), F.col(second).alias("b")).filter(
        "a IS NOT NULL AND b IS NOT NULL"
    )
    contingency = rows.groupBy(*by, "a", "b").agg(F.count("*").alias("n"))
    marginals = contingency.groupingSets(
        [[*by, "a", "b"], [*by, "a"], [*by, "b"], [*by]], *by, "a", "b"
    ).agg(F.sum("n").cast("decimal(18,0)").alias("n"))

    def count_ordered_pairs(a: str, b: str) -> str:
        return f"sum(n * (n - 1)) FILTER (WHERE a IS {a} AND b IS {b})"

    same_both = count_ordered_pairs("NOT NULL", "NOT NULL")
    total_pairs = count_ordered_pairs("NULL", "NULL")
    same_a = count_ordered_pairs("NOT NULL", "NULL")
    same_b = count_ordered_pairs("NULL", "NOT NULL")
    pair_counts = marginals.groupBy(*by).agg(
        F.max("n").cast("bigint").alias("n_rows"),
        F.expr(f"double({same_both})").alias("tp"),
        F.expr(f"double({same_a} - {same_both})").alias("fn"),
        F.expr(f"double({same_b} - {same_both})").alias("fp"),
        F.expr(f"double({total_pairs} - {same_a} - {same_b} + {same_both})").alias(
            "tn"
        ),
    )
    ari_expr = "coalesce(try_divide(2 * (tp * tn - fn * fp), (tp + fn) * (fn + tn) + (tp + fp) * (fp + tn)), 1)"
    return pair_counts.select(
        *by, "n_rows", F.expr(ari_expr).alias("adjusted_rand_index")
    )


def class_concentration(
    df: DataFrame, label: str, cluster: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each class's most frequent cluster (``main_cluster``, smallest on ties) and its ``share`` of the class."""
    contingency = df.groupBy(*by, label, cluster).agg(F.count("*").alias("n"))
    return contingency.groupBy(*by, label).agg(
        F.sum("n").alias("n_rows"),
        F.min_by(cluster, F.struct(-F.col("n"), cluster)).alias("main_cluster"),
        (F.max("n") / F.sum("n")).alias("share"),
    )


def class_scores(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision and recall, and flag the worst class for each metric (smallest label on ties)."""
    cells = df.groupBy(
        *by, F.col(label).alias("actual"), F.col(prediction).alias("guess")
    ).agg(F.count("*").alias("n"))
    unpivot_expr = (
        "stack(2, actual, n, 0L, if(actual = guess, n, 0L), guess, 0L, n, 0L)"
    )
    count_columns = ["n_true", "n_guessed", "n_right"]
    class_counts = (
        cells.select(*by, F.expr(unpivot_expr).alias(label, *count_columns))
        .groupBy(*by, label)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    rates = {
        "precision": ratio_or_zero(F.col("n_right"), F.col("n_guessed")),
        "recall": ratio_or_zero(F.col("n_right"), F.col("n_true")),
    }
    worst = {
        f"worst_{name}": F.row_number().over(
            Window.partitionBy(*by).orderBy(name, label)
        )
        == 1
        for name in rates
    }
    return class_counts.withColumns(rates).withColumns(worst)


def _cumulative_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per distinct score, with running sums in descending score order."""
    counts = df.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    sums = {"pos": F.col("pos"), "neg": F.col("neg"), "point": F.lit(1)}
    return running_sums(counts, [F.desc("threshold")], sums, by)
