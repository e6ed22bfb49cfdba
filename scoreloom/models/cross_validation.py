"""Cross-validation by refitting, for any ``pyspark.ml`` estimator whose model adds a ``prediction`` column.

Linear models need no refits; see :class:`scoreloom.models.linear_study.LinearStudy`. For leave-one-out
cross-validation, use :func:`scoreloom.models.leave_one_out.leave_one_out`.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.metrics import regression_scores
from scoreloom.operators.splits import DEFAULT_SEED, fold_number
from scoreloom.runtime import cached, side_by_side, create_small_dataframe


def kfold_errors(
    estimator: Estimator,
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(fold, n_rows, mse)`` for each fold after training on the other folds. Pipelines are fully refitted."""
    with cached(df) as cached_df:
        fold = fold_number(cached_df, key, n_folds, seed)
        scores = _score_holdouts(
            estimator, cached_df, label, [fold == fold_id for fold_id in range(n_folds)]
        )
    results = [(fold_id, *score) for fold_id, score in enumerate(scores)]
    return create_small_dataframe(
        df.sparkSession, results, "fold int, n_rows bigint, mse double"
    )


def _score_holdouts(
    estimator: Estimator, df: DataFrame, label: str, holdout_conditions: list[Column]
) -> list[tuple]:
    def score_holdout(is_held_out: Column) -> tuple[int, float]:
        predictions_df = estimator.fit(df.filter(~is_held_out)).transform(
            df.filter(is_held_out)
        )
        return tuple(
            regression_scores(predictions_df, label, "prediction")
            .select("n_rows", "mse")
            .first()
        )

    return side_by_side(
        df.sparkSession,
        *(partial(score_holdout, condition) for condition in holdout_conditions),
    )
