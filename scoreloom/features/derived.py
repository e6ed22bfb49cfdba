"""Derived features: date parts, formulas, log transforms and polynomial terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner, Step, numeric_features
from scoreloom.functions.dates import CALENDAR_PARTS, parse_iso_date
from scoreloom.functions.numeric import finite_or_default
from scoreloom.functions.sql import as_double, quoted
from scoreloom.operators.columns import melt

LOG_SUFFIX = "_log"


class Formula(NamedTuple):
    """A SQL expression template whose placeholders (``{0}``, ``{1}``, ...) refer to the ``inputs`` columns."""

    sql: str
    inputs: Sequence[str]


def power(name: str, exponent: int) -> Formula:
    """Build a formula that raises a column to a positive integer power."""
    return Formula(" * ".join(["{0}"] * exponent), [name])


def product(left: str, right: str) -> Formula:
    """Build a formula that multiplies two columns."""
    return Formula("{0} * {1}", [left, right])


def ratio_plus_one(numerator: str, denominator: str) -> Formula:
    """Build the formula ``numerator / (denominator + 1)``, which is defined for a zero denominator."""
    return Formula("try_divide({0}, {1} + 1)", [numerator, denominator])


def log1p(name: str) -> Formula:
    """Build the formula ``ln(1 + x)``, clipping any negative inputs in new data to 0."""
    return Formula("log1p(if({0} < 0, 0, {0}))", [name])


@dataclass(eq=False)
class DeriveFeatures(Step):
    """Add a column for each formula whose input columns exist. Non-finite results are replaced with ``otherwise``."""

    formulas: Mapping[str, Formula]
    otherwise: float | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = set(dataset.columns)
        return dataset.withColumns(
            {
                name: finite_or_default(
                    sql.format(*map(as_double, inputs)), self.otherwise
                )
                for name, (sql, inputs) in self.formulas.items()
                if columns.issuperset(inputs)
            }
        )


@dataclass(eq=False)
class ExtractDateParts(Step):
    """Replace a ``yyyy-MM-dd`` string column with the selected ``CALENDAR_PARTS``. Invalid dates produce nulls."""

    column: str
    prefix: str
    parts: Sequence[str] = ("year", "month", "day")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.column not in dataset.columns:
            return dataset
        parsed_df = dataset.withColumn(self.column, parse_iso_date(self.column))
        columns = [quoted(name) for name in dataset.columns]
        index = dataset.columns.index(self.column)
        part_exprs = [
            f"{CALENDAR_PARTS[part]}({columns[index]}) AS {quoted(self.prefix + part)}"
            for part in self.parts
        ]
        return parsed_df.selectExpr(
            *columns[:index], *part_exprs, *columns[index + 1 :]
        )


@dataclass(eq=False)
class SkewedLogExpander(Learner):
    """Add ``<name>_log`` for every positive feature whose bias-adjusted sample skewness exceeds ``min_skew``."""

    min_skew: float = 1.0

    def _fit(self, dataset: DataFrame) -> DeriveFeatures:
        columns = numeric_features(dataset)
        adjusted_skew_sql = "try_divide(skewness(value) * sqrt(count(*) * (count(*) - 1D)), count(*) - 2)"
        stats_df = (
            melt(dataset, columns)
            .groupBy("position")
            .agg(
                F.min("value").alias("minimum"), F.expr(adjusted_skew_sql).alias("skew")
            )
        )
        skewed_rows = stats_df.filter(
            (F.col("minimum") > 0) & (F.col("skew") > self.min_skew)
        ).collect()
        return DeriveFeatures(
            _build_log_formulas(
                [
                    columns[position]
                    for position in sorted(row.position for row in skewed_rows)
                ]
            )
        )


@dataclass(eq=False)
class FeatureExpander(Learner):
    """Add log, squared and interaction terms. Features should be non-null and ordered by descending importance.

    A log term is added for each feature whose training values are all positive, unless it is a log term or already
    has one. The first ``squares`` features are squared, and the first ``products`` are multiplied pairwise.
    Non-finite results are replaced with 0.
    """

    squares: int
    products: int

    def _fit(self, dataset: DataFrame) -> DeriveFeatures:
        columns = numeric_features(dataset)
        log_candidates = [
            name
            for name in columns
            if not name.endswith(LOG_SUFFIX) and name + LOG_SUFFIX not in columns
        ]
        positive_mask = (
            dataset.selectExpr(
                *(f"min({quoted(name)}) > 0" for name in log_candidates)
            ).first()
            if log_candidates
            else []
        )
        formulas = _build_log_formulas(list(compress(log_candidates, positive_mask)))
        formulas |= {f"{name}^2": power(name, 2) for name in columns[: self.squares]}
        formulas |= {
            f"{a}*{b}": product(a, b)
            for a, b in combinations(columns[: self.products], 2)
        }
        return DeriveFeatures(formulas, otherwise=0.0)


def _build_log_formulas(columns: Sequence[str]) -> dict[str, Formula]:
    return {name + LOG_SUFFIX: log1p(name) for name in columns}
