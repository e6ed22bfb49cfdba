import numpy as np
import pandas as pd
import pytest

from scoreloom.plans.risk import linear
from tests import brute
from tests.brute import NUMBERS
from tests.tables import assert_frames_equivalent, read, summary, to_pandas

ALPHAS = [0, 0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1]


class Rows:
    """Scaled features, their target, and the splits and clipping bounds that the jobs use."""

    def __init__(self, loans: pd.DataFrame, x: np.ndarray):
        self.loans = loans
        self.x = brute.z_score(x)
        self.y = loans.risk_score.to_numpy()
        self.bounds = np.quantile(self.y, [0.02, 0.98])
        self.fold = brute.folds(loans.loan_id)
        held_out = brute.is_held_out(loans.loan_id)
        self.train, self.valid = self.part(~held_out), self.part(held_out)

    def part(self, mask):
        return self.x[mask], self.y[mask]

    def fold_errors(self, alpha, *bounds):
        splits = [
            (self.part(self.fold != fold), self.part(self.fold == fold))
            for fold in range(5)
        ]
        return np.array(
            [
                brute.mse(brute.ridge(*train, alpha), *valid, *bounds)
                for train, valid in splits
            ]
        )


@pytest.fixture(scope="module")
def rows(data):
    loans = brute.load_valid_risk_loans(data)
    return Rows(loans, brute.impute_median(loans[NUMBERS]).to_numpy())


@pytest.fixture(scope="module")
def engineered(data):
    loans, x = brute.build_engineered_features(data)
    return loans, x, (loans.dataset == "train").to_numpy()


def flag_best_row(table: dict, error_col: str) -> pd.DataFrame:
    df = pd.DataFrame(table)
    return df.assign(is_best=df.index == df[error_col].idxmin())


def test_least_squares_and_ridge_weights(spark, data, rows):
    expected = []
    for name, alpha in (("least_squares", 0), ("ridge", 1)):
        weights, intercept = brute.ridge(rows.x, rows.y, alpha)
        ranks = (
            pd.Series(np.abs(weights))
            .rank(ascending=False)
            .where(lambda rank: rank <= 5)
        )
        expected += [
            *zip([name] * len(NUMBERS), NUMBERS, weights, ranks),
            (name, "intercept", intercept, None),
        ]
    result = to_pandas(linear.least_squares_weights(spark, data))
    assert_frames_equivalent(
        result, pd.DataFrame(expected, columns=result.columns), ["model_name", "term"]
    )
    assert result.weight[result.term == "legacy_fee"].tolist() == [0, 0]


def test_refit_cross_validation_has_no_data_leakage(spark, data, rows):
    expected = []
    for fold in range(5):
        in_fold = rows.fold == fold
        imputed = brute.impute_median(
            rows.loans[NUMBERS], rows.loans[NUMBERS][~in_fold]
        ).to_numpy()
        x = brute.z_score(imputed, imputed[~in_fold])
        expected.append(
            (
                fold,
                in_fold.sum(),
                brute.mse(
                    brute.ridge(x[~in_fold], rows.y[~in_fold], 1),
                    x[in_fold],
                    rows.y[in_fold],
                ),
            )
        )
    assert_frames_equivalent(
        linear.refit_cross_validation(spark, data),
        pd.DataFrame(expected, columns=["fold", "n_rows", "mse"]),
    )


def test_holdout_metrics_use_training_statistics_only(spark, data, rows):
    held_out = brute.is_held_out(rows.loans.loan_id)
    x = brute.impute_median(
        rows.loans[NUMBERS], rows.loans[NUMBERS][~held_out]
    ).to_numpy()
    x = brute.z_score(x, x[~held_out])
    y_train = rows.y[~held_out]
    y_test = rows.y[held_out]
    weights, intercept = brute.ridge(x[~held_out], y_train, 1)
    clipped = np.clip(
        x[held_out] @ weights + intercept, *np.quantile(y_train, [0.02, 0.98])
    )
    expected = []
    for name, residuals in (
        ("ridge", y_test - clipped),
        ("mean_baseline", y_test - y_train.mean()),
    ):
        mse = np.mean(residuals**2)
        mape = 100 * np.abs(residuals[y_test != 0] / y_test[y_test != 0]).mean()
        expected.append(
            (
                name,
                len(y_test),
                mse,
                np.abs(residuals).mean(),
                1 - mse / y_test.var(),
                mape,
            )
        )
    result = linear.ridge_holdout_metrics(spark, data)
    assert_frames_equivalent(result, pd.DataFrame(expected, columns=result.columns))


def test_gradient_descent(spark, data, rows, tmp_path):
    history = brute.descend(rows.x, rows.y, 0.01)
    expected = [
        (step, loss, intercept, np.linalg.norm(w))
        for step, (loss, w, intercept) in enumerate(history)
    ]
    result = linear.gradient_descent_history(spark, data, tmp_path)
    assert_frames_equivalent(result, pd.DataFrame(expected, columns=result.columns))
    assert summary(tmp_path)["weights"] == pytest.approx(
        dict(zip(NUMBERS, history[-1][1]))
    )


def test_minibatch_descent_reports_full_data_loss_and_approaches_optimum(
    spark, data, rows
):
    epochs = to_pandas(linear.minibatch_descent_fit(spark, data))
    assert epochs.epoch.tolist() == list(range(len(epochs)))
    assert len(epochs) == 100 or abs(epochs.loss.diff().iloc[-1]) < 1e-4
    losses = [
        brute.mse(model, rows.x, rows.y)
        for model in zip(epochs.weights, epochs.intercept)
    ]
    assert epochs.loss.tolist() == pytest.approx(losses)
    assert min(losses) <= 1.05 * brute.mse(
        brute.ridge(rows.x, rows.y, 0), rows.x, rows.y
    )


def test_alpha_search(spark, data, rows):
    errors = np.array([rows.fold_errors(alpha, rows.bounds) for alpha in ALPHAS])
    table = {
        "alpha": ALPHAS,
        "fold_mse": list(errors),
        "mean_mse": errors.mean(axis=1),
        "std_mse": errors.std(axis=1),
    }
    assert_frames_equivalent(
        linear.ridge_alpha_search(spark, data), flag_best_row(table, "mean_mse")
    )


def test_clip_quantile_search(spark, data, rows):
    q = np.arange(10, 41, 5) / 1000
    model = brute.ridge(*rows.train, 0.01)
    errors = [
        brute.mse(model, *rows.valid, np.quantile(rows.train[1], [low, 1 - low]))
        for low in q
    ]
    table = {
        "q": q,
        "mse": errors,
        "low_bound": np.quantile(rows.y, q),
        "high_bound": np.quantile(rows.y, 1 - q),
    }
    assert_frames_equivalent(
        linear.clip_quantile_search(spark, data), flag_best_row(table, "mse")
    )


def test_learning_rate_search(spark, data, rows):
    rates = [0.0001, 0.001, 0.01]
    histories = [brute.descend(*rows.train, rate) for rate in rates]
    errors = [
        brute.mse(history[-1][1:], *rows.valid, rows.bounds) for history in histories
    ]
    table = {"learning_rate": rates, "n_steps": map(len, histories), "mse": errors}
    assert_frames_equivalent(
        linear.learning_rate_search(spark, data), flag_best_row(table, "mse")
    )


def test_scaling_comparison(spark, data, rows):
    x = brute.impute_median(rows.loans[NUMBERS]).to_numpy()
    scaled = [rows.x, (x - x.min(axis=0)) / (np.ptp(x, axis=0) + 1e-8)]
    errors = [
        brute.mse(brute.ridge(features, rows.y, 1), features, rows.y)
        for features in scaled
    ]
    table = {"scaling": ["z_score", "min_max"], "n_rows": len(x), "mse": errors}
    assert_frames_equivalent(
        linear.normalization_comparison(spark, data), flag_best_row(table, "mse")
    )


def test_multi_model_leave_one_out_matches_refitting(spark, data, rows, tmp_path):
    errors = to_pandas(linear.any_model_leave_one_out(spark, data, tmp_path))
    predicted = errors.pivot(
        index="loan_id", columns="model_name", values="predicted"
    ).loc[rows.loans.loan_id]
    assert list(predicted) == [
        "gradient_descent",
        "least_squares",
        "mean_baseline",
    ] and len(errors) == 3 * len(rows.y)
    for i in [*range(3), *np.argsort(-np.square(rows.x).sum(axis=1))[:3]]:
        x, y = rows.part(np.arange(len(rows.y)) != i)
        models = [
            brute.descend(x, y, 0.01)[-1][1:],
            brute.ridge(x, y, 0),
            (np.zeros(x.shape[1]), y.mean()),
        ]
        expected = np.clip(
            [rows.x[i] @ weights + intercept for weights, intercept in models],
            *rows.bounds
        )
        assert predicted.iloc[i].tolist() == pytest.approx(expected)
    np.testing.assert_allclose(
        errors.squared_error, np.square(errors.risk_score - errors.predicted)
    )
    error_stats = errors.groupby("model_name").squared_error.agg(
        mean="mean", std=lambda group: group.std(ddof=0)
    )
    assert_frames_equivalent(
        pd.read_parquet(tmp_path / "spread"), error_stats.reset_index()
    )


def test_leave_one_out_matches_refitting(spark, data, rows, tmp_path):
    errors = (
        to_pandas(linear.leave_one_out_errors(spark, data, tmp_path))
        .set_index("loan_id")
        .loc[rows.loans.loan_id]
    )
    for i in [*range(10), *np.argsort(-np.square(rows.x).sum(axis=1))[:10]]:
        weights, intercept = brute.ridge(*rows.part(np.arange(len(rows.y)) != i), 1)
        assert errors.predicted.iloc[i] == pytest.approx(
            np.clip(rows.x[i] @ weights + intercept, *rows.bounds)
        )
    np.testing.assert_allclose(
        errors.squared_error, np.square(rows.y - errors.predicted)
    )
    error_stats = [errors.squared_error.mean(), errors.squared_error.std(ddof=0)]
    assert list(summary(tmp_path).values()) == pytest.approx(error_stats)

    fold_mse = rows.fold_errors(1, rows.bounds)
    result = linear.cross_validation_summary(spark, data)
    expected = [
        ("kfold", 5, fold_mse.mean(), fold_mse.std()),
        ("leave_one_out", len(errors), *error_stats),
    ]
    assert_frames_equivalent(result, pd.DataFrame(expected, columns=result.columns))


def test_solvers_agree(spark, data, rows, tmp_path):
    solvers = to_pandas(linear.solver_comparison(spark, data, tmp_path)).set_index(
        "solver"
    )
    ridge_mse = brute.mse(brute.ridge(*rows.train, 1), *rows.valid, rows.bounds)
    history = brute.descend(*rows.train, solvers.learning_rate.gradient_descent)
    assert solvers.mse.ridge == pytest.approx(ridge_mse)
    assert solvers.mse.stock_ridge == pytest.approx(ridge_mse)
    assert solvers.mse.minibatch == pytest.approx(ridge_mse, rel=0.1)
    assert solvers.mse.gradient_descent == pytest.approx(
        brute.mse(history[-1][1:], *rows.valid, rows.bounds)
    )
    assert solvers.mse[solvers.is_best].tolist() == pytest.approx([solvers.mse.min()])
    step_counts = pd.read_parquet(tmp_path / "loss_histories").solver.value_counts()
    assert step_counts.to_dict() == solvers.n_steps.dropna().to_dict()
    assert len(summary(tmp_path, "solver_summary")["largest_ridge_weights"]) == 5
