"""Categorical imputation, rare-level grouping and encoding. Strings are compared exactly and sorted by code point."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.features.base import (
    Learner,
    Step,
    categorical_features,
    filter_existing_columns,
)
from scoreloom.features.numbers import FillNulls
from scoreloom.functions.sql import array_literal, literal, quoted
from scoreloom.operators.columns import text_columns
from scoreloom.operators.ordering import with_rank
from scoreloom.runtime import checkpoint, collect_at_most, create_small_dataframe

Level = str | float

MAX_LEVELS = 10_000
_MAX_INLINE_CODES = 64


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null levels as ``(column, text, number, n)`` rows, using ``text`` or ``number`` by column type."""
    string_cols = set(text_columns(df))

    def build_level_struct(name: str) -> str:
        text, number = (
            (quoted(name), "NULL") if name in string_cols else ("NULL", quoted(name))
        )
        return f"named_struct('column', {literal(name)}, 'text', string({text}), 'number', double({number}))"

    unpivoted_df = df.selectExpr(
        f"inline(array({', '.join(map(build_level_struct, columns))}))"
    )
    grouped = unpivoted_df.filter("text IS NOT NULL OR number IS NOT NULL").groupBy(
        "column", "text", "number"
    )
    return grouped.agg(F.count("*").alias("n"))


def most_frequent_levels(
    df: DataFrame, columns: Sequence[str], count: int
) -> dict[str, list[Level]]:
    """Return each column's ``count`` most frequent levels, breaking ties by ascending value."""
    if not columns:
        return {}
    # Spark applies this window limit in each task before the shuffle, so no task receives all of a column's levels.
    rank = F.row_number().over(
        Window.partitionBy("column").orderBy(F.desc("n"), "text", "number")
    )
    top_rows = (
        level_counts(df, columns)
        .withColumn("place", rank)
        .filter(F.col("place") <= count)
        .collect()
    )
    return _group_levels_by_column(columns, sorted(top_rows, key=lambda row: row.place))


def sorted_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[Level]]:
    """Return each column's levels in ascending order. At most ``MAX_LEVELS`` are allowed across all columns."""
    rows = (
        collect_at_most(
            level_counts(df, columns), MAX_LEVELS, "levels; fold the rare ones first"
        )
        if columns
        else []
    )
    return {
        name: sorted(levels)
        for name, levels in _group_levels_by_column(columns, rows).items()
    }


def level_code(name: str, levels: Sequence[Level]) -> Column:
    """Return the 0-based index of a column's value in ``levels``, or -1 if not found."""
    return F.expr(
        f"int(coalesce(array_position({array_literal(levels)}, {quoted(name)}), 0)) - 1"
        if levels
        else "-1"
    )


def _group_levels_by_column(
    columns: Sequence[str], rows: list
) -> dict[str, list[Level]]:
    levels = {name: [] for name in columns}
    for row in rows:
        levels[row.column].append(row.number if row.text is None else row.text)
    return levels


@dataclass(eq=False)
class ConstantImputer(Step):
    """Fill nulls in string features with a constant level."""

    level: str = "missing"
    columns: Sequence[str] | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return FillNulls(
            dict.fromkeys(categorical_features(dataset, self.columns), self.level)
        ).transform(dataset)


@dataclass(eq=False)
class ModeImputer(Learner):
    """Fill nulls with the most frequent training level."""

    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> FillNulls:
        modes = most_frequent_levels(
            dataset, categorical_features(dataset, self.columns), 1
        )
        return FillNulls({name: levels[0] for name, levels in modes.items() if levels})


@dataclass(eq=False)
class GroupRareLevels(Step):
    """Replace nulls and values outside a column's listed levels with ``other``."""

    levels: Mapping[str, Sequence[Level]]
    other: Level

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {
            name: f"if({quoted(name)} IN ({', '.join(map(literal, levels))}), {quoted(name)}, {literal(self.other)})"
            for name, levels in filter_existing_columns(dataset, self.levels).items()
        }
        return dataset.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


@dataclass(eq=False)
class RareLevelGrouper(Learner):
    """For columns with more than ``max_levels`` levels, keep the most frequent and group the rest into ``other``."""

    max_levels: int = 10
    other: Level = "Other"
    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> GroupRareLevels:
        top_levels = most_frequent_levels(
            dataset, categorical_features(dataset, self.columns), self.max_levels + 1
        )
        retained_levels = {
            name: top[: self.max_levels - 1]
            for name, top in top_levels.items()
            if len(top) > self.max_levels
        }
        return GroupRareLevels(retained_levels, self.other)


@dataclass(eq=False)
class OneHotEncode(Step):
    """Replace each column with a 0/1 ``<column>_<level>`` indicator per level. Nulls and unlisted values give zeros."""

    levels: Mapping[str, Sequence[Level]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = []
        for name in dataset.columns:
            if name in self.levels:
                indicators = zip(
                    self.levels[name], _one_hot_column_names(name, self.levels[name])
                )
                exprs += [
                    f"double({quoted(name)} <=> {literal(level)}) AS {quoted(alias)}"
                    for level, alias in indicators
                ]
            else:
                exprs.append(quoted(name))
        return dataset.selectExpr(*exprs)


def _one_hot_column_names(column: str, levels: Sequence[Level]) -> list[str]:
    """Build indicator names, percent-encoded to avoid special characters and case-insensitive collisions in Spark."""

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match.group().encode())

    names = {}
    for level in levels:
        text = level if isinstance(level, str) else repr(level).removesuffix(".0")
        suffix = re.sub(r"[^A-Za-z0-9_ -]", percent_encode, text)
        if suffix.lower() in names:
            suffix = re.sub(r"(?s).", percent_encode, text)
        names[suffix.lower()] = f"{column}_{suffix}"
    return list(names.values())


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """One-hot encode the training levels in ascending order. ``drop_first`` omits the first for dummy encoding."""

    drop_first: bool = False
    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> OneHotEncode:
        levels = sorted_levels(dataset, categorical_features(dataset, self.columns))
        return OneHotEncode(
            {
                name: values[1:] if self.drop_first else values
                for name, values in levels.items()
            }
        )


@dataclass(eq=False)
class OrdinalEncode(Step):
    """Replace each level with its code from ``vocabulary (column, level, code)``. Nulls and unseen levels map to -1.

    Low-cardinality (``short``) vocabularies are also stored as lists and inlined. Each ``long`` column requires a join.
    """

    vocabulary: DataFrame
    short: Mapping[str, Sequence[str]]
    long: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df = dataset.withColumns(
            {
                c: level_code(c, levels)
                for c, levels in filter_existing_columns(dataset, self.short).items()
            }
        )
        for name in filter_existing_columns(dataset, dict.fromkeys(self.long)):
            lookup_df = (
                self.vocabulary.filter(F.col("column") == name)
                .select("level", "code")
                .toDF(name, "_code")
            )
            encoded_df = (
                encoded_df.join(lookup_df, name, "left")
                .withColumn(name, F.coalesce("_code", F.lit(-1)))
                .drop("_code")
            )
        return encoded_df.selectExpr(*map(quoted, dataset.columns))


@dataclass(eq=False)
class OrdinalEncoder(Learner):
    """Assign 0-based codes to the training levels of string columns in ascending order. Supports any cardinality."""

    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> OrdinalEncode:
        columns = categorical_features(dataset, self.columns)
        if not columns:
            raise ValueError("There are no text columns to encode.")
        vocabulary_df = _assign_ordinal_codes(
            level_counts(dataset, columns).selectExpr("column", "text AS level")
        )
        first_levels = {name: [] for name in columns}
        for row in sorted(
            vocabulary_df.filter(F.col("code") <= _MAX_INLINE_CODES).collect()
        ):
            first_levels[row.column].append(row.level)
        inline_levels = {
            name: levels
            for name, levels in first_levels.items()
            if len(levels) <= _MAX_INLINE_CODES
        }
        return OrdinalEncode(
            vocabulary_df,
            inline_levels,
            [name for name in columns if name not in inline_levels],
        )


def _assign_ordinal_codes(levels_df: DataFrame) -> DataFrame:
    """Assign codes to ``(column, level)`` rows, on the driver for small inputs or with a distributed rank otherwise."""
    head_rows = levels_df.limit(MAX_LEVELS + 1).collect()
    if len(head_rows) > MAX_LEVELS:
        return checkpoint(
            with_rank(levels_df, ["level"], ["column"]).selectExpr(
                "column", "level", "int(rank - 1) AS code"
            )
        )
    rows = [
        (*row, code)
        for _, group in groupby(sorted(head_rows), key=itemgetter(0))
        for code, row in enumerate(group)
    ]
    return create_small_dataframe(
        levels_df.sparkSession, rows, "column string, level string, code int"
    )
