import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from scoreloom.features.base import ParallelBranches, NotFittedError
from scoreloom.functions.randomness import row_seed, uniform_draws
from scoreloom.models.linear import LinearRegression
from scoreloom.operators import blocks
from scoreloom.operators.splits import DEFAULT_SEED, kfold
from tests import brute
from tests.clusters import pretend_cores


def table(spark, x, y):
    x = np.asarray(x, float).reshape(len(y), -1)
    y = np.asarray(y)
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(y)), "features": list(x), "y": y})
    ).coalesce(2)


@pytest.fixture(scope="module")
def noisy_line():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    return x, x @ [1, -2, 0.5] + 3 + rng.normal(size=400)


def test_ridge_and_single_gradient_step_match_hand_computed_values(spark):
    df = table(spark, [-1, 0, 1], [1, 2, 3])
    ridge_model = LinearRegression("y", alpha=1, bounds=[1.5, 9]).fit(df)
    assert (*ridge_model.weights, ridge_model.intercept) == pytest.approx((2 / 3, 2))
    assert [
        row.prediction for row in ridge_model.transform(df).collect()
    ] == pytest.approx([1.5, 2, 8 / 3])
    gd_model = LinearRegression(
        "y", solver="gradient", learning_rate=0.1, max_steps=1
    ).fit(df)
    assert (*gd_model.losses, *gd_model.weights, gd_model.intercept) == pytest.approx(
        (14 / 3, 2 / 15, 0.4)
    )


def test_collinear_features_get_minimum_norm_weights_regardless_of_other_feature_scales(
    spark,
):
    a, b = np.random.default_rng(0).normal(size=(2, 50))
    model = LinearRegression("y").fit(
        table(spark, np.column_stack([a, 2 * a, np.full(50, 7), 1e-3 * b]), 5 * a + b)
    )
    assert model.weights == pytest.approx([1, 2, 0, 1e3], rel=1e-6)


@pytest.mark.parametrize("solver", ["gradient", "minibatch"])
def test_gradient_solvers_converge_and_stop_on_divergence(spark, noisy_line, solver):
    df = table(spark, *noisy_line)
    optimal_mse = brute.mse(brute.ridge(*noisy_line, 0), *noisy_line)
    converged = LinearRegression(
        "y", solver=solver, key="id", learning_rate=0.05, max_steps=60
    ).fit(df)
    assert converged.losses[-1] == pytest.approx(optimal_mse, rel=0.02)
    diverged = LinearRegression("y", solver=solver, key="id", learning_rate=1e9).fit(df)
    assert 0 < len(diverged.losses) < 30 and np.isfinite(diverged.losses).all()


@pytest.mark.parametrize(("cores", "batch_rows"), [(2, 10_000), (3, 37)])
def test_minibatch_shards_by_key_and_averages_weights_each_epoch(
    spark, noisy_line, monkeypatch, cores, batch_rows
):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 400)
    df, (x, y) = table(spark, *noisy_line), noisy_line
    design = np.column_stack([x, np.ones(len(y))])
    weights = np.zeros(4)
    seeds = (
        df.orderBy("id").select(row_seed("id", DEFAULT_SEED)).toArrow()[0].to_numpy()
    )
    for epoch in range(3):
        initial_weights, weights, order = (
            weights,
            np.zeros(4),
            np.argsort(uniform_draws(seeds, epoch)),
        )
        for shard in (order[seeds[order] % 4 == shard_id] for shard_id in range(4)):
            shard_weights = initial_weights.copy()
            for batch in np.split(shard, range(32, len(shard), 32)):
                shard_weights -= (
                    0.02
                    * design[batch].T
                    @ (design[batch] @ shard_weights - y[batch])
                    / len(batch)
                )
            weights += shard_weights * len(shard) / len(y)
    with pretend_cores(spark, cores, batch_rows):
        model = LinearRegression("y", solver="minibatch", key="id", max_steps=3).fit(df)
    assert (*model.weights, model.intercept) == pytest.approx(weights, rel=1e-12)


def test_rejects_unfitted_model_unknown_solver_and_empty_input(spark):
    df = table(spark, [1], [1])
    with pytest.raises(NotFittedError):
        LinearRegression("y").transform(df)
    with pytest.raises(ValueError, match="Unknown solver"):
        LinearRegression("y", solver="guess").fit(df)
    with pytest.raises(ValueError, match="no rows"):
        LinearRegression("y").fit(df.limit(0))


def test_spark_ml_cross_validator_tunes_hyperparameters(spark, noisy_line):
    learner = LinearRegression("y")
    grid = ParamGridBuilder().addGrid(learner.getParam("alpha"), [1e4, 1.0]).build()
    cross_validator = CrossValidator(
        estimator=Pipeline(stages=[ParallelBranches([[learner]])]),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="y", metricName="mse"),
        numFolds=2,
    )
    high_alpha_mse, low_alpha_mse = cross_validator.fit(
        table(spark, *noisy_line)
    ).avgMetrics
    assert high_alpha_mse > 4 * low_alpha_mse and learner.alpha == 0
    with pytest.raises(ValueError, match="no setting 'beta'"):
        learner.getParam("beta")
