from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml import Pipeline

from scoreloom.models import leave_one_out as validation
from scoreloom.models.leave_one_out import leave_one_out
from scoreloom.models.linear import (
    LinearModel,
    LinearRegression,
    MeanBaseline,
    MomentLearner,
)
from tests import brute
from tests.unit.test_linear_models import table

# The last feature is non-zero in only one row, and the third duplicates the first.
RNG = np.random.default_rng(0)
X = RNG.normal(size=(25, 2)) @ [[1, 0, 1, 0], [0, 1, 0, 0]] + np.outer(
    np.arange(25) == 3, [0, 0, 0, 4]
)
Y = X @ [1, -2, 0, 1] + 5 + RNG.normal(size=25)


def predictions(spark, learner, count=len(Y)) -> list[float]:
    rows = (
        leave_one_out(learner, table(spark, X, Y).filter(f"id < {count}"), "id", "y")
        .orderBy("id")
        .collect()
    )
    return [row.predicted for row in rows]


def brute_force_leave_one_out(fit_predict, count=len(Y)) -> list[float]:
    return [
        fit_predict(np.delete(X[:count], i, 0), np.delete(Y[:count], i), X[i])
        for i in range(count)
    ]


def test_gradient_descent_stops_independently_per_fold(spark):
    def fit_predict(x_train, y_train, x_test):
        history = brute.descend(x_train, y_train, 0.01)
        step_counts.add(len(history))
        return x_test @ history[-1][1] + history[-1][2]

    step_counts = set()
    assert predictions(
        spark, LinearRegression("y", solver="gradient")
    ) == pytest.approx(brute_force_leave_one_out(fit_predict), abs=1e-9)
    assert len(step_counts) > 5


@pytest.mark.parametrize(("scaling", "alpha"), [("none", 0), ("standard", 2)])
def test_linear_models_match_refitting_model_and_scaler_per_fold(spark, scaling, alpha):
    def fit_predict(x_train, y_train, x_test):
        x_train, x_test = (
            brute.standardise(x, x_train) if scaling == "standard" else x
            for x in (x_train, x_test)
        )
        weights, intercept = brute.ridge(x_train, y_train, alpha)
        return np.clip(x_test @ weights + intercept, 2, 8)

    learner = LinearRegression("y", alpha=alpha, scaling=scaling, bounds=[2, 8])
    assert predictions(spark, learner) == pytest.approx(
        brute_force_leave_one_out(fit_predict)
    )


def test_custom_learner_only_requires_fit_moments(spark):
    @dataclass(eq=False)
    class FirstFeatureOnly(MomentLearner):
        def fit_moments(self, moments):
            slope = moments.scatter[0, -1] / moments.scatter[0, 0]
            return LinearModel(
                slope * np.eye(4)[0], moments.mean[-1], moments.mean[:-1], np.ones(4)
            )

    expected = brute_force_leave_one_out(
        lambda x, y, x_test: np.polyval(np.polyfit(x[:, 0], y, 1), x_test[0])
    )
    assert predictions(spark, FirstFeatureOnly("y")) == pytest.approx(expected)


@pytest.mark.parametrize(
    "learner", [MeanBaseline("y", [0, 5]), Pipeline(stages=[MeanBaseline("y", [0, 5])])]
)
def test_generic_estimator_is_refitted_per_row(spark, monkeypatch, learner):
    monkeypatch.setattr(validation, "_REFITS_PER_PAGE", 4)
    assert predictions(spark, learner, 9) == pytest.approx(
        brute_force_leave_one_out(lambda x, y, x_test: min(y.mean(), 5), 9)
    )
    assert (
        predictions(spark, learner, 1) == [None]
        and predictions(spark, learner, 0) == []
    )
