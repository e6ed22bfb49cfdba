"""Helpers for selecting, validating, aligning and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from scoreloom.functions.numeric import finite, is_finite
from scoreloom.functions.sql import array_literal, quoted
from scoreloom.functions.vectors import vector


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of all float and double columns, which can hold NaN or infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The input"
) -> DataFrame:
    """Return ``df`` if it has all required columns; otherwise raise a ``ValueError`` listing the missing ones."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}."
        )
    return df


def replace_non_finite(df: DataFrame, replacement: float | None = None) -> DataFrame:
    """Replace null, NaN and infinite values in all floating-point columns with ``replacement`` (null by default)."""
    return df.withColumns(
        {name: finite(name, replacement) for name in floating_columns(df)}
    )


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns`` in the given order, filling missing columns with 0 and dropping extra ones."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            quoted(name) if name in existing else f"0D AS {quoted(name)}"
            for name in columns
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[str | int | bool, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag`` column that identifies the source of each row."""
    return union_all(df.select(F.lit(name).alias(tag), "*") for name, df in dfs.items())


def melt(
    df: DataFrame,
    columns: Sequence[str] | Column,
    id_columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Unpivot numeric columns or a vector column into one ``(*id_columns, position, value)`` row per finite value.

    A single aggregation grouped by position can then replace hundreds of per-column aggregates, which Spark is much
    slower to plan and run.
    """
    values = columns if isinstance(columns, Column) else vector(columns)
    return df.select(
        *id_columns, F.posexplode_outer(values).alias("position", "value")
    ).filter(is_finite("value"))


def column_name_at(columns: Sequence[str], position: str = "position") -> Column:
    """Map a position produced by :func:`melt` back to its column name."""
    return F.expr(f"get({array_literal(columns)}, {quoted(position)})")
