"""Cohort comparisons. Each produces ``value_a``, ``value_b`` and, where applicable, a boolean ``answer``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.quantiles import column_quantiles


@dataclass(frozen=True)
class Comparison:
    """Two aggregates over the same DataFrame and the result of comparing them. Any of the three may be null."""

    value_a: Column
    value_b: Column | None = None
    answer: Column | None = None


def exceeds(
    aggregate: str, cohort_a: str, cohort_b: str, margin: float = 0.0
) -> Comparison:
    """Check whether a SQL aggregate is larger for ``cohort_a`` than for ``cohort_b`` by more than ``margin``."""
    value_a, value_b = (
        F.expr(f"{aggregate} FILTER (WHERE {cohort})")
        for cohort in (cohort_a, cohort_b)
    )
    return Comparison(value_a, value_b, value_a - value_b > margin)


def is_balanced(cohort_a: str, cohort_b: str, tolerance: float = 1e-6) -> Comparison:
    """Check whether the ratio of the two cohort sizes is within ``tolerance`` of 1."""
    count_a, count_b = (F.count_if(F.expr(cohort)) for cohort in (cohort_a, cohort_b))
    return Comparison(
        count_a, count_b, F.abs(F.try_divide(count_a, count_b) - 1) < tolerance
    )


def share_above_median(
    df: DataFrame, measure: str, cohort: str, condition: str
) -> Comparison:
    """For cohort rows above the overall median, return the fraction matching ``condition`` and the total count."""
    (median,) = column_quantiles(df, measure, [0.5])
    above = F.expr(cohort) & (F.col(measure) > F.lit(median))
    return Comparison(
        F.try_divide(F.count_if(above & F.expr(condition)), F.count_if(above)),
        F.count_if(above),
    )


def compare(df: DataFrame, comparisons: Mapping[int | str, Comparison]) -> DataFrame:
    """Evaluate all comparisons in a single pass and return one row per question."""
    results = [
        F.struct(
            F.lit(question).alias("question"),
            F.lit(comparison.value_a).cast("double").alias("value_a"),
            F.lit(comparison.value_b).cast("double").alias("value_b"),
            F.lit(comparison.answer).cast("boolean").alias("answer"),
        )
        for question, comparison in comparisons.items()
    ]
    return df.agg(F.array(*results).alias("answers")).select(F.inline("answers"))


def group_mean_spread(
    df: DataFrame, question: int | str, group: str, measure: str, margin: float
) -> DataFrame:
    """Check whether the largest and smallest group means differ by more than ``margin``, ignoring null groups."""
    means = (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.avg(measure).alias("mean"))
    )
    max_mean, min_mean = F.max("mean"), F.min("mean")
    return compare(
        means, {question: Comparison(max_mean, min_mean, max_mean - min_mean > margin)}
    )
