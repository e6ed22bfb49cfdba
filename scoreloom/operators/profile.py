"""Data profiling: summary statistics, frequencies, and aggregates for histograms, box plots and scatter plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.numeric import equal_width_bin, is_finite
from scoreloom.functions.sql import quoted
from scoreloom.operators.columns import (
    floating_columns,
    melt,
    column_name_at,
    numeric_columns,
    replace_non_finite,
)
from scoreloom.operators.ordering import running_sums
from scoreloom.operators.quantiles import grouped_quantiles, quantiles
from scoreloom.runtime import (
    materialize_lookup_table,
    side_by_side,
    create_small_dataframe,
)


class ColumnStats(NamedTuple):
    """Statistics of a column's finite values; ``std`` is the population standard deviation."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    maximum: float | None = None


def position_stats(
    df: DataFrame, values: Sequence[str] | Column
) -> dict[int, ColumnStats]:
    """Return statistics for each non-empty column or vector element, by position. A constant column's mean is exact."""
    aggregates = [
        agg_fn("value") for agg_fn in (F.count, F.avg, F.stddev_pop, F.min, F.max)
    ]
    return {
        position: ColumnStats(
            count, *((mean, std) if low < high else (low, 0.0)), low, high
        )
        for position, count, mean, std, low, high in melt(df, values)
        .groupBy("position")
        .agg(*aggregates)
        .collect()
    }


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute the count, mean, standard deviation, minimum and maximum of each numeric column in one pass."""
    stats = position_stats(df, columns)
    return {
        name: stats.get(position, ColumnStats())
        for position, name in enumerate(columns)
    }


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, sample standard deviation, range, exact quartiles and an all-zero flag per column."""
    n_rows, stats, quartiles = side_by_side(
        df.sparkSession,
        df.count,
        lambda: column_stats(df, columns),
        lambda: quantiles(df, columns, [0.25, 0.5, 0.75]),
    )
    rows = []
    for name, (count, mean, std, low, high) in stats.items():
        sample_std = std * (count / (count - 1)) ** 0.5 if count > 1 else None
        all_zero = count == n_rows and low == high == 0
        rows.append(
            (
                name,
                count,
                n_rows - count,
                mean,
                sample_std,
                low,
                *quartiles[name],
                high,
                all_zero,
            )
        )
    schema = (
        "column_name string, n_values bigint, n_missing bigint, mean double, std double, min_value double, "
        "p25 double, p50 double, p75 double, max_value double, all_zero boolean"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def describe_approximately(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles and distinct counts per column in a single pass using mergeable sketches.

    Each quantile is an actual column value with a relative rank error of at most ``rank_error``. Distinct counts have
    a standard error of about 0.6%.
    """
    estimates_df = (
        melt(df, columns)
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "value", list(probabilities.values()), round(1 / rank_error)
            ).alias("quantiles"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(F.col("value") + 0.0), 15)
            ).alias("n_distinct"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return _fill_missing_columns(columns, estimates_df).select(
        "column_name", "n_values", *quantile_cols, "n_distinct"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``(column_name, n_missing)`` for every column; null, NaN and infinite values count as missing."""
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in df.columns)
    melted_df = replace_non_finite(df).selectExpr(
        f"posexplode(array({null_checks})) AS (position, missing)"
    )
    counts_df = (
        melted_df.filter("missing")
        .groupBy("position")
        .agg(F.count("*").alias("n_missing"))
    )
    return _fill_missing_columns(df.columns, counts_df).drop("position")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, kind, missing-value statistics and exact distinct count."""
    float_cols = floating_columns(df)
    # Adding 0 normalises -0 to 0 before values of all types are compared as strings.
    string_casts = ", ".join(
        f"string({quoted(name)}{' + 0D' if name in float_cols else ''})"
        for name in df.columns
    )
    melted_df = replace_non_finite(df).selectExpr(
        f"posexplode(array({string_casts})) AS (position, value)"
    )
    counts_df = (
        melted_df.groupBy("position", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("position")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.isnull("value"), F.col("n"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
        )
    )
    return _fill_missing_columns(df.columns, counts_df).select(
        "column_name",
        (F.col("position") + 1).alias("column_no"),
        F.when(F.col("column_name").isin(numeric_columns(df)), "numeric")
        .otherwise("categorical")
        .alias("kind"),
        "n_rows",
        "n_missing",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
        "n_distinct",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and frequency rank of each non-null value in same-typed columns; ties rank by value."""
    melted_df = df.unpivot(
        [], [F.col(quoted(name)) for name in columns], "column_name", "value"
    )
    counts_df = (
        melted_df.filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    sum_exprs = {"place": F.lit(1), "n": F.col("n_rows")}
    return running_sums(
        counts_df, [F.desc("n_rows"), "value"], sum_exprs, ["column_name"]
    ).selectExpr(
        "column_name",
        "value",
        "n_rows",
        "n_rows / n_total AS share",
        "place_so_far AS frequency_rank",
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 50,
    value_range: Sequence[float | None] | None = None,
) -> DataFrame:
    """Return ``(bin, low, high, n_rows)`` for equal-width bins over a column's finite values, including empty bins.

    Passing the minimum and maximum as ``value_range`` saves a pass.
    """
    melted_df = melt(df, [column])
    low, high = value_range or melted_df.agg(F.min("value"), F.max("value")).first()
    bounds = {"start": F.lit(low).cast("double"), "stop": F.lit(high).cast("double")}
    counts_df = (
        melted_df.withColumns(bounds)
        .groupBy(equal_width_bin("value", "start", "stop", bins).alias("bin"))
        .count()
    )
    bins_df = create_small_dataframe(
        df.sparkSession, [(index,) for index in range(bins)], "bin int"
    ).withColumns(bounds)
    return bins_df.join(F.broadcast(counts_df), "bin", "left").selectExpr(
        "bin",
        f"start + (stop - start) * bin / {bins} AS low",
        f"start + (stop - start) * (bin + 1) / {bins} AS high",
        "coalesce(count, 0) AS n_rows",
    )


def class_histograms(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 50
) -> DataFrame:
    """Return per-class counts as ``(feature, bin, label, n_rows)``, in equal-width bins over each column's range."""
    melted_df = melt(df, columns, [label])
    bounds_df = materialize_lookup_table(
        melted_df.groupBy("position").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    group_cols = [
        column_name_at(columns).alias("feature"),
        equal_width_bin("value", "low", "high", bins).alias("bin"),
        label,
    ]
    return (
        melted_df.join(bounds_df, "position")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"))
    )


def scatter_density(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    label: str | None = None,
    bins: int = 50,
) -> DataFrame:
    """Compute a 2D histogram over ``(bin_<x>, bin_<y>)`` for each group, split by label if given."""
    points_df = df.filter(is_finite(x) & is_finite(y)).withColumn(
        "_group", F.struct(*by) if by else F.lit(0)
    )
    bound_exprs = [
        agg_fn(axis).alias(f"_{agg_fn.__name__}_{axis}")
        for axis in (x, y)
        for agg_fn in (F.min, F.max)
    ]
    if by:
        with_bounds_df = points_df.join(
            materialize_lookup_table(points_df.groupBy("_group").agg(*bound_exprs)),
            "_group",
        )
    else:
        with_bounds_df = points_df.withColumns(
            {
                name: F.lit(bound)
                for name, bound in points_df.agg(*bound_exprs).first().asDict().items()
            }
        )
    bin_cols = [
        equal_width_bin(axis, f"_min_{axis}", f"_max_{axis}", bins).alias(f"bin_{axis}")
        for axis in (x, y)
    ]
    return with_bounds_df.groupBy(*by, *bin_cols, *([label] if label else [])).agg(
        F.count("*").alias("n_points")
    )


def box_stats(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quartiles, whiskers within 1.5 IQR, and the outlier count per measure and group."""
    melted_df = melt(df, measures, by).select(
        F.struct(column_name_at(measures).alias("measure"), *by).alias("box"), "value"
    )
    counts_df = melted_df.groupBy("box", "value").agg(F.count("*").alias("n"))
    quartiles_df = grouped_quantiles(
        counts_df, ["box"], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return _with_whiskers(counts_df.join(materialize_lookup_table(quartiles_df), "box"))


def box_from_quartiles(
    df: DataFrame, measure: str, quartiles: Sequence[float | None]
) -> DataFrame:
    """Compute :func:`box_stats` for an ungrouped column in one pass, using precomputed quartiles."""
    quartile_cols = {
        name: F.lit(value).cast("double")
        for name, value in zip(("q1", "median", "q3"), quartiles, strict=True)
    }
    group_key = F.struct(F.lit(measure).alias("measure"))
    return _with_whiskers(
        melt(df, [measure]).withColumns(
            {"box": group_key, "n": F.lit(1), **quartile_cols}
        )
    )


def _with_whiskers(counts_df: DataFrame) -> DataFrame:
    low_fence = "q1 - 1.5D * (q3 - q1)"
    high_fence = "q3 + 1.5D * (q3 - q1)"
    whisker_exprs = {
        "whisker_low": f"least(q1, min(value) FILTER (WHERE value >= {low_fence}))",
        "whisker_high": f"greatest(q3, max(value) FILTER (WHERE value <= {high_fence}))",
        "n_outliers": f"sum(if(value < {low_fence} OR value > {high_fence}, n, 0))",
    }
    stats_df = counts_df.groupBy("box", "q1", "median", "q3").agg(
        F.sum("n").alias("n_rows"),
        *(F.expr(expr).alias(name) for name, expr in whisker_exprs.items()),
    )
    return stats_df.select("box.*", "n_rows", "q1", "median", "q3", *whisker_exprs)


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return a contingency table in long format. ``kind`` is cell, row_total, column_total or grand_total."""
    non_null_df = df.select(row, column).filter(
        F.col(row).isNotNull() & F.col(column).isNotNull()
    )
    counts_df = non_null_df.groupBy(row, column).agg(F.count("*").alias("n"))
    kind = (
        F.when(F.isnull(row), "column_total")
        .when(F.isnull(column), "row_total")
        .otherwise("cell")
    )
    margins_df = counts_df.groupingSets(
        [[row, column], [row], [column]], row, column
    ).agg(F.sum("n").alias("n_rows"))
    grand_total_df = counts_df.agg(
        F.lit("grand_total").alias("kind"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
    )
    return margins_df.select(kind.alias("kind"), "*").unionByName(
        grand_total_df, allowMissingColumns=True
    )


def daily_calendar(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return ``(key, date_col, n_rows)`` for every date from a key's first to its last, filling gaps with 0."""
    counts_df = (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(key, F.col(date_col).alias("_busy_day"))
        .agg(F.count("*").alias("n"))
    )
    # Aggregation leaves at most one row per key and day, so window partitions stay small even for skewed keys.
    gap_end = F.date_sub(
        F.lead("_busy_day").over(Window.partitionBy(key).orderBy("_busy_day")), 1
    )
    date_ranges_df = counts_df.withColumn(
        "_run", F.sequence("_busy_day", F.coalesce(gap_end, "_busy_day"))
    )
    dates_df = date_ranges_df.withColumn(date_col, F.explode("_run"))
    return dates_df.select(
        key,
        date_col,
        F.when(F.col(date_col) == F.col("_busy_day"), F.col("n"))
        .otherwise(0)
        .alias("n_rows"),
    )


def _fill_missing_columns(columns: Sequence[str], stats_df: DataFrame) -> DataFrame:
    """Join column names to per-position statistics, adding a row with zero counts for columns without values."""
    names_df = create_small_dataframe(
        stats_df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    count_cols = [name for name in stats_df.columns if name.startswith("n_")]
    return names_df.join(F.broadcast(stats_df), "position", "left").fillna(
        0, count_cols
    )
