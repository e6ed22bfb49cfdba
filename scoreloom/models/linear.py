"""Linear regression by least squares, ridge, full-batch gradient descent or mini-batch gradient descent.

The squared error of any linear model is a function of the :class:`Moments` of ``[features, label]``. One pass over
the data is therefore enough for the exact solution at any penalty and for every step of full-batch gradient descent.
Only mini-batch gradient descent has to rescan the data.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner, Step
from scoreloom.features.numbers import compute_center_and_scale
from scoreloom.functions.numeric import clip
from scoreloom.functions.randomness import uniform_draws
from scoreloom.functions.vectors import dot, map_vectors, to_matrix
from scoreloom.operators.blocks import Blocks
from scoreloom.operators.moments import Moments, moments
from scoreloom.operators.splits import DEFAULT_SEED

SOLVERS = ("exact", "gradient", "minibatch")
# Gradient descent runs at least this many steps, then stops once the loss changes by less than the tolerance.
MIN_STEPS = 12
LOSS_TOLERANCE = 1e-4
_RANK_TOLERANCE = 1e-12
_MIN_LEVERAGE_GAP = 1e-8
# Gradient descent runs per chunk, sized so that their coefficients fit in the CPU cache.
_DESCENTS_PER_CHUNK = 512

# Takes ``[features, label]`` rows and predicts each with a model trained on all other rows of the dataset.
LeaveOneOutPredictor = Callable[[np.ndarray], np.ndarray]


def append_label(features: str, label: str) -> Column:
    """Return the feature vector with the label appended as its last element."""
    return F.array_append(features, F.col(label).cast("double"))


@dataclass(eq=False)
class LinearModel(Step):
    """Adds ``prediction``: ``intercept + weights . (features - center) / scale``, clipped to ``bounds`` if given."""

    weights: np.ndarray
    intercept: float
    center: np.ndarray
    scale: np.ndarray
    bounds: Sequence[float] | None = None
    losses: Sequence[float] = ()
    features: str = "features"

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a batch of vectors inside a task."""
        slopes, offset = self._unscaled()
        return np.clip(matrix @ slopes + offset, *(self.bounds or (-np.inf, np.inf)))

    def error_over(self, rows: Moments) -> float:
        """Compute the mean squared error of the unclipped predictions from the moments of ``[features, label]``."""
        return SquaredError(rows, self.center, self.scale).loss(
            self.weights, self.intercept
        )

    def strongest(self, count: int = 5) -> list[int]:
        """Return the indices of the ``count`` largest weights by magnitude, breaking ties by lowest index."""
        return np.argsort(-np.abs(self.weights), kind="stable")[:count].tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slopes, offset = self._unscaled()
        predictions_df = dataset.withColumn(
            "prediction", dot(self.features, slopes) + offset
        )
        return (
            predictions_df.withColumn("prediction", clip("prediction", *self.bounds))
            if self.bounds
            else predictions_df
        )

    def _unscaled(self) -> tuple[np.ndarray, float]:
        slopes = self.weights / self.scale
        return slopes, float(self.intercept - slopes @ self.center)


class DescentState(NamedTuple):
    """The loss and coefficients recorded for one step or epoch of gradient descent."""

    loss: float
    intercept: float
    weights: np.ndarray


@dataclass(frozen=True)
class SquaredError:
    """The mean squared error of a dataset as a function of the weights on the scaled features."""

    rows: Moments
    center: np.ndarray
    scale: np.ndarray

    @classmethod
    def scaled(cls, rows: Moments, scaling: str) -> SquaredError:
        """Build the objective, deriving the feature scaling from the same moments."""
        center, scale = compute_center_and_scale(scaling, rows)
        return cls(rows, center[:-1], scale[:-1])

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        label: str,
        scaling: str = "z_score",
        features: str = "features",
    ) -> SquaredError:
        """Build the objective by computing the moments of ``df`` in a single pass."""
        stats = moments(df, append_label(features, label))
        if stats is None:
            raise ValueError("There are no rows to fit.")
        return cls.scaled(stats, scaling)

    def over(self, rows: Moments) -> SquaredError:
        """Return the objective for another dataset's moments, with the scaling unchanged."""
        return replace(self, rows=rows)

    def model(
        self,
        weights: np.ndarray,
        intercept: float,
        bounds: Sequence[float] | None = None,
    ) -> LinearModel:
        """Build a model from the given coefficients and this objective's scaling."""
        return LinearModel(weights, float(intercept), self.center, self.scale, bounds)

    def loss(self, weights: np.ndarray, intercept: float) -> float:
        """Return the mean squared error of the unclipped predictions."""
        return self._loss_and_gradient(weights, intercept)[0]

    def penalised_inverse(self, alpha: float) -> np.ndarray:
        """Invert the scaled features' scatter matrix plus ``alpha * I``, using the pseudo-inverse if ``alpha`` is 0."""
        if alpha < 0:
            raise ValueError("The ridge penalty cannot be negative.")
        gram = self.rows.scatter[:-1, :-1] / np.outer(self.scale, self.scale)
        non_constant = np.flatnonzero(np.diag(gram))
        penalised_gram = gram[np.ix_(non_constant, non_constant)] + alpha * np.eye(
            len(non_constant)
        )
        # Normalise to a unit diagonal so that the numerical rank does not depend on the units of the features.
        inv_sqrt_diag = 1 / np.sqrt(np.diag(penalised_gram))
        eigenvalues, eigenvectors = np.linalg.eigh(
            penalised_gram * np.outer(inv_sqrt_diag, inv_sqrt_diag)
        )
        above_cutoff = eigenvalues > _RANK_TOLERANCE * (
            eigenvalues.max(initial=0) if alpha == 0 else 0.01
        )
        inverse_factor = (
            inv_sqrt_diag[:, None]
            * eigenvectors[:, above_cutoff]
            / np.sqrt(eigenvalues[above_cutoff])
        )
        null_basis, _ = np.linalg.qr(
            inv_sqrt_diag[:, None] * eigenvectors[:, ~above_cutoff]
        )
        inverse_factor -= null_basis @ (null_basis.T @ inverse_factor)
        inverse = np.zeros_like(gram)
        inverse[np.ix_(non_constant, non_constant)] = inverse_factor @ inverse_factor.T
        return inverse

    def ridge(self, alpha: float, bounds: Sequence[float] | None = None) -> LinearModel:
        """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

        The intercept is not penalised. If the solution is not unique, the minimum-norm one is returned, and constant
        features get weight 0. Without a penalty, a linear combination of standardised features is treated as constant
        if its standard deviation is at most a millionth of that of the first principal component.
        """
        weights = self.penalised_inverse(alpha) @ (
            self.rows.scatter[:-1, -1] / self.scale
        )
        return self.model(
            weights, self.rows.mean[-1] - weights @ self._scaled_mean(), bounds
        )

    def descend(
        self, rate: float, max_steps: int = 1000, tolerance: float = LOSS_TOLERANCE
    ) -> list[DescentState]:
        """Run full-batch gradient descent from zero. Each state holds the pre-step loss and post-step coefficients."""
        weights = np.zeros_like(self.scale)
        intercept = 0.0
        history = []
        while len(history) < max_steps and not _has_converged(history, tolerance):
            loss, weight_gradient, intercept_gradient = self._loss_and_gradient(
                weights, intercept
            )
            if not math.isfinite(loss):
                break
            weights = weights - rate * weight_gradient
            intercept = intercept - rate * intercept_gradient
            history.append(DescentState(loss, intercept, weights))
        return history

    def ridge_without_each(self, alpha: float) -> LeaveOneOutPredictor:
        """Return an unclipped leave-one-out predictor for :meth:`ridge`.

        No refit is needed: holding out a row divides its residual by one minus its leverage. The exception is a row
        that alone determines a weight of an unpenalised model; there are at most as many such rows as features.
        """
        model = self.ridge(alpha)
        inverse = self.penalised_inverse(alpha)

        def predict_held_out(matrix: np.ndarray) -> np.ndarray:
            features, labels = matrix[:, :-1], matrix[:, -1]
            deviations = (features - self.rows.mean[:-1]) / self.scale
            leverage_gap = (
                1
                - 1 / self.rows.count
                - np.einsum("ij,ij->i", deviations @ inverse, deviations)
            )
            predictions = labels - (labels - model.predict(features)) / np.maximum(
                leverage_gap, _MIN_LEVERAGE_GAP
            )
            for index in np.flatnonzero(leverage_gap < _MIN_LEVERAGE_GAP):
                predictions[index] = (
                    self.over(self.rows.without(matrix[index]))
                    .ridge(alpha)
                    .predict(features[index])
                )
            return predictions

        return predict_held_out

    def descend_without_each(
        self, rate: float, max_steps: int = 1000, tolerance: float = LOSS_TOLERANCE
    ) -> LeaveOneOutPredictor:
        """Return an unclipped leave-one-out predictor for :meth:`descend`.

        Each held-out row gets a full gradient descent run, with early stopping based on its own losses.
        """
        center = np.append(self.center, 0)
        scale = np.append(self.scale, 1)
        mean = np.append(1, (self.rows.mean - center) / scale)
        n_train = self.rows.count - 1
        gram = np.pad(
            self.rows.scatter / np.outer(scale, scale), (1, 0)
        ) + self.rows.count * np.outer(mean, mean)

        def predict_held_out(matrix: np.ndarray) -> np.ndarray:
            rows = np.column_stack([np.ones(len(matrix)), (matrix - center) / scale])
            chunks = np.array_split(rows, math.ceil(len(rows) / _DESCENTS_PER_CHUNK))
            return np.concatenate(
                [
                    _run_leave_one_out_descents(
                        chunk, gram, n_train, rate, max_steps, tolerance
                    )
                    for chunk in chunks
                ]
            )

        return predict_held_out

    def model_after(
        self, history: Sequence[DescentState], bounds: Sequence[float] | None = None
    ) -> LinearModel:
        """Build a model from the last recorded gradient descent state and attach the loss history."""
        _, intercept, weights = (
            history[-1] if history else (None, 0.0, np.zeros_like(self.scale))
        )
        return replace(
            self.model(weights, intercept, bounds),
            losses=[state.loss for state in history],
        )

    def _scaled_mean(self) -> np.ndarray:
        return (self.rows.mean[:-1] - self.center) / self.scale

    @np.errstate(all="ignore")
    def _loss_and_gradient(
        self, weights: np.ndarray, intercept: float
    ) -> tuple[float, np.ndarray, float]:
        coefficients = np.append(weights / self.scale, -1.0)
        covariances = self.rows.scatter @ coefficients / self.rows.count
        mean_residual = intercept + weights @ self._scaled_mean() - self.rows.mean[-1]
        loss = np.maximum(coefficients @ covariances, 0) + mean_residual * mean_residual
        return (
            float(loss),
            2 * (covariances[:-1] / self.scale + mean_residual * self._scaled_mean()),
            float(2 * mean_residual),
        )


@np.errstate(all="ignore")
def _run_leave_one_out_descents(
    rows: np.ndarray,
    products: np.ndarray,
    others: int,
    rate: float,
    max_steps: int,
    tolerance: float,
) -> np.ndarray:
    """Predict each held-out ``[1, features, label]`` row with its own gradient descent run, vectorised across rows.

    Each run uses the full Gram matrix ``products`` minus that row's contribution. ``others`` is the training row count.
    """
    # Fixing the label's coefficient at -1 gives the residuals in a single dot product.
    coefficients = np.zeros_like(rows)
    products = products / others
    coefficients[:, -1] = -1
    predictions = np.zeros(len(rows))
    is_active = np.ones(len(rows), bool)
    previous_loss = np.zeros(len(rows))
    residuals = -rows[:, -1]
    for step in range(1, max_steps + 1):
        half_gradients = coefficients @ products - rows * (residuals / others)[:, None]
        loss = np.einsum("ij,ij->i", half_gradients, coefficients)
        is_active &= np.isfinite(loss)
        coefficients -= 2 * rate * half_gradients
        coefficients[:, -1] = -1
        residuals = np.einsum("ij,ij->i", rows, coefficients)
        np.copyto(predictions, residuals + rows[:, -1], where=is_active)
        is_active &= (step < MIN_STEPS) | (np.abs(loss - previous_loss) >= tolerance)
        previous_loss = loss
        if not is_active.any():
            break
    return predictions


def run_minibatch_descents(
    df: DataFrame,
    key: str,
    vectors: Column,
    objective: SquaredError,
    rates: Sequence[float],
    max_epochs: int = 100,
    batch_size: int = 32,
    tolerance: float = LOSS_TOLERANCE,
    seed: int = DEFAULT_SEED,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> list[list[DescentState]]:
    """Run mini-batch gradient descent and return the epoch history per learning rate. All rates share each pass.

    An epoch is one pass in which every block of rows is reshuffled and trained independently. The coefficients are
    then averaged, weighted by row count (Zinkevich et al., 2010), and recorded with their exact loss over all rows.
    All blocks start the next epoch from that average. Block assignment and shuffle order derive from the keys, so they
    are the same on any cluster. If ``vectors`` refers to ``expand(df)``, it is computed after the rows have been
    partitioned into blocks.
    """

    def build_block(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        matrix = to_matrix(batch["vector"])
        scaled_features = (matrix[:, :-1] - objective.center) / objective.scale
        return batch["row_seed"].to_numpy(), np.column_stack(
            [scaled_features, np.ones(len(matrix)), matrix[:, -1]]
        )

    histories: list[list[DescentState]] = [[] for _ in rates]
    coefficients, active_runs = np.zeros((len(rates), len(objective.scale) + 1)), list(
        range(len(rates))
    )
    n_cells = objective.rows.count * coefficients.shape[1]
    with Blocks(
        df, key, [vectors.alias("vector")], build_block, n_cells, seed, expand=expand
    ) as blocks:
        for epoch in range(max_epochs):
            train_block = partial(
                _run_epoch,
                epoch,
                coefficients[active_runs],
                np.take(rates, active_runs),
                batch_size,
            )
            coefficients[active_runs] = (
                blocks.summarise(train_block) / objective.rows.count
            )
            for run_index in active_runs:
                weights, intercept = coefficients[run_index, :-1].copy(), float(
                    coefficients[run_index, -1]
                )
                if math.isfinite(loss := objective.loss(weights, intercept)):
                    histories[run_index].append(DescentState(loss, intercept, weights))
            active_runs = [
                i
                for i in active_runs
                if len(histories[i]) > epoch
                and not _has_converged(histories[i], tolerance)
            ]
            if not active_runs:
                break
    return histories


@np.errstate(all="ignore")
def _run_epoch(
    epoch: int, start: np.ndarray, rates: np.ndarray, batch_size: int, block: tuple
) -> np.ndarray:
    """Run one epoch on a block and return ``[weights, intercept]`` per rate, multiplied by the block's row count."""
    row_seeds, rows = block
    # Fixing the label's coefficient at -1 gives the residuals in a single dot product.
    coefficients = np.column_stack([start, np.full(len(start), -1.0)])
    step_sizes = 2 * np.outer(rates, np.arange(rows.shape[1]) < start.shape[1])
    shuffled_indices = np.argsort(uniform_draws(row_seeds, epoch))
    for offset in range(0, len(rows), batch_size):
        batch = rows.take(shuffled_indices[offset : offset + batch_size], axis=0)
        coefficients -= step_sizes * ((coefficients @ batch.T / len(batch)) @ batch)
    return coefficients[:, :-1] * len(rows)


def _has_converged(history: Sequence[DescentState], tolerance: float) -> bool:
    return (
        len(history) >= MIN_STEPS
        and abs(history[-1].loss - history[-2].loss) < tolerance
    )


@dataclass(eq=False)
class MomentLearner(Learner):
    """Base class for learners whose sufficient statistics are the moments of ``[features, label]``.

    Subclasses only need to implement :meth:`fit_moments`. Fitting then takes one pass. For leave-one-out validation,
    each task refits locally for each of its rows, using the moments of all other rows.
    """

    label: str
    features: str = "features"

    @abstractmethod
    def fit_moments(self, rows: Moments) -> LinearModel:
        """Fit a model from the given moments. May return any fitted stage that also supports ``predict(matrix)``."""

    def left_out_prediction(self, dataset: DataFrame) -> Column | None:
        """Return each row's leave-one-out prediction, using one pass to compute the moments."""

        def predict_held_out(matrix: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    self.fit_moments(total_moments.without(row)).predict(row[None, :-1])
                    for row in matrix
                ]
            )

        total_moments = self._moments(dataset)
        return map_vectors(
            dataset.sparkSession,
            append_label(self.features, self.label),
            predict_held_out,
            "double",
        )

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return self.fit_moments(self._moments(dataset))

    def _moments(self, dataset: DataFrame) -> Moments:
        return SquaredError.measure(dataset, self.label, "none", self.features).rows


@dataclass(eq=False)
class LinearRegression(MomentLearner):
    """Fit a :class:`LinearModel` to a vector column with one of the ``SOLVERS``.

    ``alpha`` is the ridge penalty of the exact solver; the gradient solvers are not penalised. ``max_steps`` counts
    epochs for the mini-batch solver, which shuffles by the unique ``key``. ``tolerance=0`` disables early stopping.
    """

    solver: str = "exact"
    alpha: float = 0.0
    scaling: str = "none"
    bounds: Sequence[float] | None = None
    learning_rate: float = 0.01
    max_steps: int = 1000
    batch_size: int = 32
    tolerance: float = LOSS_TOLERANCE
    key: str | None = None
    seed: int = DEFAULT_SEED

    def left_out_prediction(self, dataset: DataFrame) -> Column | None:
        """Return each row's leave-one-out prediction, using one pass to compute the moments.

        Returns ``None`` for the mini-batch solver and min-max scaling, which need more than the other rows' moments.
        """
        if self.solver not in ("exact", "gradient") or self.scaling == "min_max":
            return None
        if self.scaling != "none":
            return super().left_out_prediction(dataset)
        objective = SquaredError.measure(
            dataset, self.label, self.scaling, self.features
        )
        if self.solver == "exact":
            predict_held_out = objective.ridge_without_each(self.alpha)
        else:
            predict_held_out = objective.descend_without_each(
                self.learning_rate, self.max_steps, self.tolerance
            )
        bounds = self.bounds or (-np.inf, np.inf)
        vectors = append_label(self.features, self.label)
        return map_vectors(
            dataset.sparkSession,
            vectors,
            lambda rows: np.clip(predict_held_out(rows), *bounds),
            "double",
        )

    def fit_moments(self, rows: Moments) -> LinearModel:
        """Fit a model from the given moments with the exact solver or full-batch gradient descent."""
        objective = SquaredError.scaled(rows, self.scaling)
        if self.solver == "exact":
            return replace(
                objective.ridge(self.alpha, self.bounds), features=self.features
            )
        history = objective.descend(self.learning_rate, self.max_steps, self.tolerance)
        return replace(
            objective.model_after(history, self.bounds), features=self.features
        )

    def _fit(self, dataset: DataFrame) -> LinearModel:
        if self.solver not in SOLVERS:
            raise ValueError(
                f"Unknown solver {self.solver!r}; choose from {', '.join(SOLVERS)}."
            )
        if self.solver != "minibatch":
            return super()._fit(dataset)
        if self.key is None:
            raise ValueError("The mini-batch solver needs a key column to shuffle by.")
        objective = SquaredError.measure(
            dataset, self.label, self.scaling, self.features
        )
        vectors = append_label(self.features, self.label)
        solver_args = self.max_steps, self.batch_size, self.tolerance, self.seed
        (history,) = run_minibatch_descents(
            dataset, self.key, vectors, objective, [self.learning_rate], *solver_args
        )
        return replace(
            objective.model_after(history, self.bounds), features=self.features
        )


@dataclass(eq=False)
class MeanBaseline(Learner):
    """A baseline that predicts the mean ``label`` for every row, clipped to ``bounds`` if given."""

    label: str
    bounds: Sequence[float] | None = None

    def left_out_prediction(self, dataset: DataFrame) -> Column:
        """Return each row's leave-one-out prediction: the mean label of all other rows."""
        count, mean = self._count_and_mean(dataset)
        train_mean = mean + F.try_divide(
            mean - F.coalesce(self.label, F.lit(mean)), F.lit(count - 1)
        )
        lower, upper = self.bounds or (-math.inf, math.inf)
        return (
            F.when(train_mean < lower, lower)
            .when(train_mean > upper, upper)
            .otherwise(train_mean)
        )

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return LinearModel(
            np.empty(0),
            self._count_and_mean(dataset)[1],
            np.empty(0),
            np.empty(0),
            self.bounds,
        )

    def _count_and_mean(self, dataset: DataFrame) -> tuple[int, float]:
        count, mean = dataset.agg(
            F.count(self.label), F.avg(F.col(self.label).cast("double"))
        ).first()
        if not count:
            raise ValueError("There are no rows to fit.")
        return count, mean
