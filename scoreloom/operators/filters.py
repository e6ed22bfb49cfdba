"""Filter predicates for selecting training rows.

Each is a simple comparison against literals, so it is pushed down to the Parquet scan when used in ``where``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite
from scoreloom.functions.sql import literal, quoted
from scoreloom.operators.columns import floating_columns
from scoreloom.operators.quantiles import column_quantiles


def in_range(
    column: str,
    low: float | None,
    high: float | None,
    inclusive: bool = True,
    keep_missing: bool = False,
) -> Column:
    """Match values between two bounds. Null, NaN and infinite values match only if ``keep_missing`` is set."""
    op = "<=" if inclusive else "<"
    in_bounds = F.expr(
        f"{literal(low)} {op} {quoted(column)} AND {quoted(column)} {op} {literal(high)}"
    )
    return in_bounds | finite(column).isNull() if keep_missing else in_bounds


def in_quantiles(
    df: DataFrame, column: str, low: float, high: float, inclusive: bool = True
) -> Column:
    """Match values between two exact quantiles of ``column`` in ``df``."""
    return in_range(
        column, *column_quantiles(df, column, [low, high]), inclusive=inclusive
    )


def in_fences(
    df: DataFrame, column: str, iqr_multiplier: float = 1.5, keep_missing: bool = True
) -> Column:
    """Match values within Tukey's fences: ``iqr_multiplier`` IQRs beyond the quartiles of ``column`` in ``df``."""
    q1, q3 = column_quantiles(df, column, [0.25, 0.75])
    bounds = (
        (None, None)
        if q1 is None
        else (q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))
    )
    return in_range(column, *bounds, keep_missing=keep_missing)


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Match rows where none of ``columns`` is null, NaN or infinite."""
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"abs({quoted(name)}) < double('inf')"
        for name in floating_columns(df)
        if name in columns
    ]
    return F.expr(" AND ".join(predicates))


def count_rows(df: DataFrame, conditions: Mapping[str, Column]) -> dict[str, int]:
    """Count all rows (under the key ``rows``) and the rows matching each named condition, in a single pass."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.agg(F.count("*").alias("rows"), *counts).first().asDict()
