"""Baseline regression for any table, with features selected by data type."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession

from scoreloom.features.base import (
    FeatureAssembler,
    ParallelBranches,
    SelectFeatures,
    feature_names,
)
from scoreloom.features.categories import OneHotEncoder, RareLevelGrouper
from scoreloom.features.numbers import MedianImputer
from scoreloom.models.linear import LinearModel, SquaredError, append_label
from scoreloom.operators.columns import numeric_columns, require_columns, text_columns
from scoreloom.operators.filters import in_range
from scoreloom.operators.moments import Moments, grouped_moments
from scoreloom.operators.splits import (
    exact_sample_condition,
    fold_number,
    exact_fraction_of,
)
from scoreloom.plans import job
from scoreloom.runtime import side_by_side, create_small_dataframe
from scoreloom.sources.output import Output
from scoreloom.sources.tables import DataSource, load

_KEY, _TARGET = "_row_key", "_row_target"


class RegressionProblem(NamedTuple):
    """A table, its key and target columns, and the columns to exclude from the features."""

    table: str
    key: str | None
    target: str
    excluded: Sequence[str] = ()


DEFAULT_PROBLEMS = (
    RegressionProblem("health_survey", "respondent_id", "cognitive_function"),
    RegressionProblem(
        "loan_applications",
        "loan_id",
        "risk_score",
        ("branch_id", "application_date", "loan_approved"),
    ),
)


class ValidationConfig(NamedTuple):
    """The valid target range, the holdout and cross-validation settings, and the ridge penalty."""

    target_range: Sequence[float]
    holdout_share: float
    folds: int
    seed: int
    alpha: float

    def part_of_row(self, df: DataFrame) -> Column:
        """Return each row's group ID, ``2 * fold + is_held_out``. Rows with the same key get the same ID."""
        keys_df = df.select(_KEY).distinct()
        is_held_out, fold = side_by_side(
            df.sparkSession,
            lambda: exact_sample_condition(
                keys_df,
                _KEY,
                lambda n: math.ceil(exact_fraction_of(n, self.holdout_share)),
                self.seed,
            ),
            lambda: fold_number(keys_df, _KEY, self.folds, self.seed),
        )
        return 2 * fold + is_held_out.cast("int")

    def measures(self) -> dict[str, set[int]]:
        """Map each evaluation split to the group IDs it holds out."""
        by_fold = {
            f"fold_{fold}": {2 * fold, 2 * fold + 1} for fold in range(self.folds)
        }
        return {"holdout": set(range(1, 2 * self.folds, 2))} | by_fold


@job
def any_table_regression(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    table: str | None = None,
    key: str | None = None,
    target: str | None = None,
    excluded: Sequence[str] = (),
    target_range: Sequence[float] = (-100, 150),
    holdout_share: float = 0.3,
    folds: int = 3,
    seed: int = 17,
    alpha: float = 1.0,
) -> DataFrame:
    """Return the holdout and per-fold MSE of a ridge model that predicts one column of a table from the others.

    All numeric and string columns except ``key`` (by default the first column), ``target`` and ``excluded`` are
    features. Numeric columns are median-imputed, and string columns are one-hot encoded on their most frequent levels.
    Rows with a null key, or a target not strictly inside ``target_range``, are dropped. If ``table`` is omitted, the
    job predicts both cognitive function in the health survey and the risk score of the loan applications.

    Two outputs are written under each table's name: a ``summary`` of the selected columns and dropped rows, and the
    holdout model's ``weights`` for the z-scored features.
    """
    if (table is None) != (target is None):
        raise ValueError("Name both a table and its target, or neither.")
    problems = (
        [RegressionProblem(table, key, target, excluded)] if table else DEFAULT_PROBLEMS
    )
    validation = ValidationConfig(target_range, holdout_share, folds, seed, alpha)
    validate = partial(
        _validate, data, validation, Output(spark, "any_table_regression", output_dir)
    )
    results = side_by_side(spark, *(partial(validate, problem) for problem in problems))
    schema = (
        "table_name string, measure string, n_features int, n_rows bigint, mse double"
    )
    return create_small_dataframe(
        spark, (row for rows in results for row in rows), schema
    )


def _validate(
    data: DataSource,
    validation: ValidationConfig,
    output: Output,
    problem: RegressionProblem,
) -> list[tuple]:
    """Fit and evaluate all models from per-group moments, computed in one pass over the preprocessed rows."""
    df = load(output.spark, data, problem.table)
    column_mapping = {problem.key or df.columns[0]: _KEY, problem.target: _TARGET}
    df = require_columns(df, column_mapping, problem.table).withColumnsRenamed(
        column_mapping
    )
    features_df = df.drop(_KEY, _TARGET, *problem.excluded)
    numeric_cols = numeric_columns(features_df)
    categorical_cols = text_columns(features_df)
    in_range_df = df.filter(
        in_range(_TARGET, *validation.target_range, inclusive=False)
    )
    valid_df = in_range_df.filter(f"{_KEY} IS NOT NULL")

    feature_branches = ParallelBranches(
        [[MedianImputer()], [RareLevelGrouper(), OneHotEncoder(drop_first=True)]]
    )
    stages = [
        SelectFeatures([*numeric_cols, *categorical_cols], [_KEY, _TARGET]),
        feature_branches,
        FeatureAssembler(),
    ]
    preprocessor, group_id, n_rows, n_in_range = side_by_side(
        output.spark,
        lambda: Pipeline(stages=stages).fit(valid_df),
        lambda: validation.part_of_row(valid_df),
        df.count,
        in_range_df.count,
    )
    group_moments = grouped_moments(
        preprocessor.transform(valid_df), append_label("features", _TARGET), group_id
    )
    results = {
        name: _evaluate_holdout(group_moments, holdout_ids, validation.alpha)
        for name, holdout_ids in validation.measures().items()
    }

    names = feature_names(preprocessor)
    model = results["holdout"][0]
    weights_df = create_small_dataframe(
        output.spark,
        zip(names, model.weights if model else ()),
        "feature string, weight double",
    )
    output.table(f"{problem.table}/weights", weights_df)
    output.summary(
        f"{problem.table}/summary",
        numeric=numeric_cols,
        categorical=categorical_cols,
        rows=n_rows,
        dropped_for_target=n_rows - n_in_range,
        dropped_for_key=n_in_range
        - sum(moments.count for moments in group_moments.values()),
        intercept=model.intercept if model else None,
    )
    return [
        (problem.table, split_name, len(names), size, mse)
        for split_name, (_, size, mse) in results.items()
    ]


def _evaluate_holdout(
    group_moments: Mapping[int, Moments], holdout_ids: set[int], alpha: float
) -> tuple[LinearModel | None, int, float | None]:
    """Fit a ridge model on the groups not in ``holdout_ids``; return it with the holdout row count and MSE."""
    splits = [
        [
            group_moments[group_id]
            for group_id in sorted(group_moments)
            if (group_id in holdout_ids) == is_held_out
        ]
        for is_held_out in (True, False)
    ]
    if not all(splits):
        return None, sum(moments.count for moments in splits[0]), None
    holdout_moments, train_moments = (reduce(operator.add, split) for split in splits)
    model = (
        SquaredError.scaled(holdout_moments + train_moments, "z_score")
        .over(train_moments)
        .ridge(alpha)
    )
    return model, holdout_moments.count, model.error_over(holdout_moments)
