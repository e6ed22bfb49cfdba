"""Linear risk score models on the base numeric features, with median imputation and z-score scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.base import AssembleVector, SelectFeatures
from scoreloom.features.numbers import MedianImputer, VectorScaler
from scoreloom.functions.numeric import clip
from scoreloom.models.cross_validation import kfold_errors
from scoreloom.models.leave_one_out import leave_one_out
from scoreloom.models.linear import (
    LinearRegression,
    MeanBaseline,
    SquaredError,
    run_minibatch_descents,
    append_label,
)
from scoreloom.models.linear_study import (
    HOLDOUT_FOLD,
    LinearStudy,
    first_least,
    mean_and_std,
)
from scoreloom.operators.columns import union_with_tag
from scoreloom.operators.metrics import regression_scores
from scoreloom.operators.quantiles import column_quantiles
from scoreloom.operators.splits import DEFAULT_SEED, fold_number, holdout
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    KEY,
    RISK,
    load_applications,
    filter_plausible_risk,
)
from scoreloom.runtime import cache_if_small, side_by_side, create_small_dataframe
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import LOAN_NUMERIC_COLUMNS
from scoreloom.sources.tables import DataSource

# Predictions are clipped to these quantiles of the training target.
CLIP_QUANTILES = (0.02, 0.98)
RIDGE_ALPHA = 1.0


def build_numeric_pipeline(
    passthrough_columns: Sequence[str] = (KEY, RISK)
) -> Pipeline:
    """Build a pipeline that imputes the numeric features with their medians and assembles them into a vector."""
    return Pipeline(
        stages=[
            SelectFeatures(LOAN_NUMERIC_COLUMNS, passthrough_columns),
            MedianImputer(),
            AssembleVector(LOAN_NUMERIC_COLUMNS),
        ]
    )


def fit_clipped_ridge(
    training: DataFrame, passthrough_columns: Sequence[str] = (KEY, RISK)
) -> PipelineModel:
    """Fit the standard risk model: a ridge pipeline that maps raw columns to a clipped ``prediction``."""
    preprocessor, bounds = side_by_side(
        training.sparkSession,
        lambda: build_numeric_pipeline(passthrough_columns).fit(training),
        lambda: column_quantiles(training, RISK, CLIP_QUANTILES),
    )
    ridge = LinearRegression(RISK, alpha=RIDGE_ALPHA, scaling="z_score", bounds=bounds)
    return PipelineModel(
        [*preprocessor.stages, ridge.fit(preprocessor.transform(training))]
    )


@job
def least_squares_weights(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the least squares and ridge weights, ranking each model's five largest by magnitude."""
    objective = SquaredError.measure(_load_numeric_features(spark, data), RISK)
    rows = []
    for name, alpha in {"least_squares": 0.0, "ridge": RIDGE_ALPHA}.items():
        model = objective.ridge(alpha)
        ranks = {index: rank for rank, index in enumerate(model.strongest(5), 1)}
        rows += [
            (name, term, model.weights[index], ranks.get(index))
            for index, term in enumerate(LOAN_NUMERIC_COLUMNS)
        ]
        rows.append((name, "intercept", model.intercept, None))
    return create_small_dataframe(
        spark, rows, "model_name string, term string, weight double, top_rank int"
    )


@job
def ridge_holdout_metrics(
    spark: SparkSession,
    data: DataSource,
    holdout_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate a clipped ridge model and a mean baseline on a holdout set excluded from both fits."""
    loans = holdout(
        filter_plausible_risk(load_applications(spark, data)), KEY, holdout_share, seed
    )
    training = loans.filter("split_name = 'train'")
    validation = loans.filter("split_name = 'valid'")
    model, (mean,) = side_by_side(
        spark, lambda: fit_clipped_ridge(training), training.agg(F.avg(RISK)).first
    )
    predictions = model.transform(validation).withColumns(
        {"ridge": F.col("prediction"), "mean_baseline": F.lit(mean)}
    )
    by_model = predictions.unpivot(
        RISK, ["ridge", "mean_baseline"], "model_name", "predicted"
    )
    return regression_scores(
        by_model, RISK, "predicted", ["model_name"]
    ).withColumnRenamed("n_rows", "n_valid")


@job
def gradient_descent_history(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Run full-batch gradient descent, return the loss per step and report the final weights by feature name."""
    objective = SquaredError.measure(_load_numeric_features(spark, data), RISK)
    history = objective.descend(rate=0.01)
    model = objective.model_after(history)
    weights = dict(zip(LOAN_NUMERIC_COLUMNS, model.weights.tolist()))
    Output(spark, "gradient_descent_history", output_dir).summary(
        intercept=model.intercept, weights=weights
    )
    rows = [
        (step, state.loss, state.intercept, np.linalg.norm(state.weights))
        for step, state in enumerate(history)
    ]
    return create_small_dataframe(
        spark, rows, "step int, loss double, intercept double, weight_norm double"
    )


@job
def minibatch_descent_fit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run shuffled mini-batch gradient descent and return the loss and coefficients after each epoch."""
    loans = _load_numeric_features(spark, data)
    (history,) = run_minibatch_descents(
        loans,
        KEY,
        append_label("features", RISK),
        SquaredError.measure(loans, RISK),
        [0.01],
    )
    rows = [
        (epoch, state.loss, state.intercept, state.weights.tolist())
        for epoch, state in enumerate(history)
    ]
    return create_small_dataframe(
        spark, rows, "epoch int, loss double, intercept double, weights array<double>"
    )


@job
def ridge_alpha_search(
    spark: SparkSession, data: DataSource, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune the ridge penalty by k-fold cross-validation of clipped predictions."""
    return _build_study(spark, data, folds, seed).search_alpha()


@job
def clip_quantile_search(spark: SparkSession, data: DataSource) -> DataFrame:
    """Tune the prediction clipping quantile by holdout error and return the bounds for a final model."""
    return _build_study(spark, data).search_clip_quantile()


@job
def learning_rate_search(spark: SparkSession, data: DataSource) -> DataFrame:
    """Tune the gradient descent learning rate by holdout error."""
    return _build_study(spark, data).search_learning_rate()


@job
def normalization_comparison(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare z-score and min-max scaling by the in-sample error of a ridge model."""
    return LinearStudy.of(
        _load_numeric_features(spark, data).withColumn("fold", F.lit(0)), KEY, RISK
    ).compare_scalings()


@job
def leave_one_out_errors(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Return each application's leave-one-out ridge error and report the squared errors' mean and standard deviation."""
    output = Output(spark, "leave_one_out_errors", output_dir)
    errors = output.table(
        "errors", _build_study(spark, data, folds=1).leave_one_out(RIDGE_ALPHA)
    )
    mean, std = errors.agg(
        F.avg("squared_error"), F.stddev_pop("squared_error")
    ).first()
    output.summary(mean_squared_error=mean, std_squared_error=std)
    return errors


def standard_regressors() -> dict[str, Estimator]:
    """Return full-batch gradient descent, least squares and mean baseline estimators for pre-scaled ``features``."""
    return {
        "gradient_descent": LinearRegression(RISK, solver="gradient"),
        "least_squares": LinearRegression(RISK),
        "mean_baseline": MeanBaseline(RISK),
    }


@job
def any_model_leave_one_out(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Run leave-one-out cross-validation for each model and return the error per model and application.

    ``models`` predict ``risk_score`` from ``features`` and default to :func:`standard_regressors`. Preprocessing and
    clipping bounds are fitted once on all applications, not per fold. The ``spread`` output table holds the mean and
    population standard deviation of each model's squared errors.
    """
    loans = filter_plausible_risk(load_applications(spark, data))
    output = Output(spark, "any_model_leave_one_out", output_dir)
    models = models or standard_regressors()
    preprocessor, bounds = side_by_side(
        spark,
        lambda: Pipeline(
            stages=[build_numeric_pipeline(), VectorScaler("z_score")]
        ).fit(loans),
        lambda: column_quantiles(loans, RISK, CLIP_QUANTILES),
    )
    with cache_if_small(preprocessor.transform(loans)) as preprocessed:
        predictions = side_by_side(
            spark,
            *(
                partial(leave_one_out, model, preprocessed, KEY, RISK)
                for model in models.values()
            ),
        )
        clipped = union_with_tag(
            dict(zip(models, predictions)), "model_name"
        ).withColumn("predicted", clip("predicted", *bounds))
        squared_error = F.pow(F.col(RISK) - F.col("predicted"), 2).alias(
            "squared_error"
        )
        errors = output.table(
            "errors",
            clipped.select("model_name", KEY, RISK, "predicted", squared_error),
        )
    mean = F.avg("squared_error").alias("mean")
    std = F.stddev_pop("squared_error").alias("std")
    output.table("spread", errors.groupBy("model_name").agg(mean, std))
    return errors


@job
def cross_validation_summary(
    spark: SparkSession, data: DataSource, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the mean and standard deviation of clipped ridge MSE under k-fold and leave-one-out cross-validation."""
    study = _build_study(spark, data, folds, seed)
    return summarise_cross_validation(
        study, RIDGE_ALPHA, *study.fold_errors([RIDGE_ALPHA])
    )


@job
def refit_cross_validation(
    spark: SparkSession, data: DataSource, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each fold's ridge error, refitting imputation and scaling per fold to prevent data leakage."""
    loans = filter_plausible_risk(load_applications(spark, data)).select(
        KEY, RISK, *LOAN_NUMERIC_COLUMNS
    )
    ridge = LinearRegression(RISK, alpha=RIDGE_ALPHA, scaling="z_score")
    return kfold_errors(
        Pipeline(stages=[build_numeric_pipeline(), ridge]),
        loans,
        KEY,
        RISK,
        folds,
        seed,
    )


@job
def solver_comparison(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Compare the closed-form, full-batch, mini-batch and Spark ML solvers on the same holdout set."""
    output = Output(spark, "solver_comparison", output_dir)
    return compare_solvers(
        _build_study(spark, data), RIDGE_ALPHA, LOAN_NUMERIC_COLUMNS, output
    )


def summarise_cross_validation(
    study: LinearStudy, alpha: float, fold_errors: Sequence[float | None]
) -> DataFrame:
    """Return ``(scheme, n_scores, mean_mse, std_mse)`` for the ``kfold`` and ``leave_one_out`` schemes."""
    kfold_summary = [
        (
            "kfold",
            sum(error is not None for error in fold_errors),
            *mean_and_std(fold_errors),
        )
    ]
    loo_summary = study.leave_one_out(alpha).agg(
        F.lit("leave_one_out"),
        F.count("squared_error"),
        F.avg("squared_error"),
        F.stddev_pop("squared_error"),
    )
    schema = "scheme string, n_scores bigint, mean_mse double, std_mse double"
    return create_small_dataframe(study.rows.sparkSession, kfold_summary, schema).union(
        loo_summary
    )


def compare_solvers(
    study: LinearStudy, alpha: float, feature_names: Sequence[str], output: Output
) -> DataFrame:
    """Return one row per solver. Also write gradient descent losses, fit times and the largest ridge weights."""
    results = study.compare_solvers(alpha)
    losses = [
        (result.solver, step, loss)
        for result in results
        for step, loss in enumerate(result.model.losses)
    ]
    output.table(
        "loss_histories",
        create_small_dataframe(
            output.spark, losses, "solver string, step int, loss double"
        ),
    )
    ridge = results[0].model
    output.summary(
        "solver_summary",
        fitting_seconds={result.solver: round(result.seconds, 4) for result in results},
        largest_ridge_weights={
            feature_names[index]: ridge.weights[index] for index in ridge.strongest(5)
        },
    )
    best_index = first_least([result.mse for result in results])
    n_valid = study.size(HOLDOUT_FOLD)
    rows = [
        (
            solver,
            n_valid,
            learning_rate,
            len(model.losses) if learning_rate else None,
            mse,
            index == best_index,
        )
        for index, (solver, model, learning_rate, mse, _) in enumerate(results)
    ]
    schema = "solver string, n_valid bigint, learning_rate double, n_steps int, mse double, is_best boolean"
    return create_small_dataframe(output.spark, rows, schema)


def _load_numeric_features(spark: SparkSession, data: DataSource) -> DataFrame:
    loans = filter_plausible_risk(load_applications(spark, data))
    return build_numeric_pipeline().fit(loans).transform(loans)


def _build_study(
    spark: SparkSession, data: DataSource, folds: int = 5, seed: int = DEFAULT_SEED
) -> LinearStudy:
    loans = filter_plausible_risk(load_applications(spark, data))
    preprocessor, bounds, fold = side_by_side(
        spark,
        lambda: build_numeric_pipeline().fit(loans),
        lambda: column_quantiles(loans, RISK, CLIP_QUANTILES),
        lambda: fold_number(loans, KEY, folds, seed) if folds > 1 else F.lit(0),
    )
    return LinearStudy.of(
        preprocessor.transform(loans).withColumn("fold", fold), KEY, RISK, folds, bounds
    )
