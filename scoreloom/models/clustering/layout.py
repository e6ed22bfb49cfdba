"""A neighbourhood-preserving 2D embedding using landmark t-SNE (van der Maaten and Hinton, 2008).

Standard t-SNE compares all pairs of rows. Here a distributed step reduces the rows to landmarks, the landmarks are
embedded, and each task then embeds its rows independently relative to them. As in standard t-SNE, the area of the
embedding grows with the row count, so distances are comparable across tables of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner, Step
from scoreloom.functions.vectors import map_vectors
from scoreloom.models.clustering.kmeans import (
    apply_in_chunks,
    fit_micro_clusters,
    points_of,
    squared_distances,
)
from scoreloom.operators.splits import DEFAULT_SEED

# (steps, exaggeration, momentum) for each of the two phases of embedding the landmarks.
_OPTIMIZATION_PHASES = ((150, 12.0, 0.5), (450, 1.0, 0.8))
_PLACEMENT_STEPS = 15
_BISECTION_STEPS = 20
# A row's outlier score is the distance to its third nearest landmark, because an outlier may itself be a landmark.
_OUTLIER_NEIGHBOUR_RANK = 3
_OUTLIER_FACTOR = 3.0
_DENSITY_NEIGHBOURS = 8


@dataclass(eq=False)
class LandmarkMap(Step):
    """Add embedding coordinates ``x1`` and ``x2`` that keep each row close to its nearest landmarks.

    Coordinates are scaled by ``zoom``. A row whose outlier score exceeds ``stray_distance`` has no close neighbours,
    so it is placed outside the populated region, at a radius proportional to its score.
    """

    landmarks: np.ndarray
    spots: np.ndarray
    perplexity: float
    zoom: float
    stray_distance: float

    def place(self, matrix: np.ndarray) -> np.ndarray:
        """Embed each vector by gradient descent on its KL divergence, starting from its nearest landmark."""
        return apply_in_chunks(self._place_slice, matrix, len(self.landmarks))

    def _place_slice(self, matrix: np.ndarray) -> np.ndarray:
        distances = squared_distances(matrix, self.landmarks)
        affinities = _compute_affinities(distances, self.perplexity)
        coords = self.spots[affinities.argmax(axis=1)]
        for _ in range(_PLACEMENT_STEPS):
            kernel = 1 / (1 + squared_distances(coords, self.spots))
            coords = coords + _attractive_force(
                coords,
                self.spots,
                (affinities - kernel / kernel.sum(axis=1)[:, None]) * kernel,
            )

        outlier_scores = _kth_neighbour_distance(distances)
        is_outlier = outlier_scores > self.stray_distance
        outer_radius = 2 * np.linalg.norm(self.spots, axis=1).max()
        directions = coords[is_outlier] / np.linalg.norm(
            coords[is_outlier], axis=1, keepdims=True
        )
        coords[is_outlier] = (
            directions
            * outer_radius
            * outlier_scores[is_outlier, None]
            / self.stray_distance
        )
        return coords * self.zoom

    def _transform(self, dataset: DataFrame) -> DataFrame:
        embedded = dataset.withColumn(
            "_spot",
            map_vectors(dataset.sparkSession, "features", self.place, "array<double>"),
        )
        return embedded.withColumns(
            {"x1": F.col("_spot")[0], "x2": F.col("_spot")[1]}
        ).drop("_spot")


@dataclass(eq=False)
class NeighbourLayout(Learner):
    """Fit a :class:`LandmarkMap` whose populated regions hold about ``density`` rows per unit area.

    By default the number of ``landmarks`` grows with the square root of the row count. ``perplexity`` is the effective
    number of neighbouring landmarks. A row is an outlier if its outlier score exceeds three times the mean.
    """

    key: str
    perplexity: float = 40.0
    landmarks: int | None = None
    density: float = 0.5
    seed: int = DEFAULT_SEED

    def _fit(self, dataset: DataFrame) -> LandmarkMap:
        with points_of(dataset, self.key, self.seed) as points:
            landmarks, sizes = fit_micro_clusters(points, self.landmarks)
            outlier_score_sum = points.summarise(
                lambda block: _kth_neighbour_distance(
                    squared_distances(block.vectors, landmarks)
                ).sum()
            )
        perplexity = max(1.0, min(self.perplexity, len(landmarks) / 3))
        coords = _embed_landmarks(landmarks, perplexity, self.seed)
        scale = float(np.sqrt(_median_density(coords, sizes) / self.density))
        return LandmarkMap(
            landmarks,
            coords,
            perplexity,
            scale,
            _OUTLIER_FACTOR * outlier_score_sum / sizes.sum() or np.inf,
        )


def _kth_neighbour_distance(distances: np.ndarray) -> np.ndarray:
    kth = min(_OUTLIER_NEIGHBOUR_RANK, distances.shape[1]) - 1
    return np.sqrt(np.partition(distances, kth, axis=1)[:, kth])


def _median_density(coords: np.ndarray, sizes: np.ndarray) -> float:
    """Return the median k-nearest-neighbour density of the embedded landmarks, in rows per unit area."""
    distances = squared_distances(coords, coords)
    nearest = np.argsort(distances, axis=1)[:, :_DENSITY_NEIGHBOURS]
    areas = np.pi * np.take_along_axis(distances, nearest, axis=1).max(axis=1)
    return float(np.median(sizes[nearest].sum(axis=1) / areas.clip(1e-6)))


def _embed_landmarks(landmarks: np.ndarray, perplexity: float, seed: int) -> np.ndarray:
    coords = np.random.default_rng(seed).normal(scale=1e-4, size=(len(landmarks), 2))
    if len(landmarks) == 1:
        return coords
    distances = squared_distances(landmarks, landmarks)
    np.fill_diagonal(distances, np.inf)
    conditional_probs = _compute_affinities(distances, perplexity)
    joint_probs = (conditional_probs + conditional_probs.T) / (2 * len(landmarks))
    velocity = np.zeros_like(coords)
    for steps, exaggeration, momentum in _OPTIMIZATION_PHASES:
        for _ in range(steps):
            kernel = 1 / (1 + squared_distances(coords, coords))
            np.fill_diagonal(kernel, 0)
            force = _attractive_force(
                coords,
                coords,
                (exaggeration * joint_probs - kernel / kernel.sum()) * kernel,
            )
            velocity = momentum * velocity + len(landmarks) / exaggeration * force
            coords += velocity
    return coords


def _compute_affinities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Return row-normalised Gaussian affinities, bisecting each row's bandwidth to match the target perplexity."""
    distances = distances - distances.min(axis=1, keepdims=True)
    finite_distances = np.where(np.isfinite(distances), distances, 0)
    log_precision = -np.log(finite_distances.mean(axis=1, keepdims=True) + 1e-100)
    step = 8.0
    for _ in range(_BISECTION_STEPS):
        weights = np.exp(-np.exp(log_precision) * distances)
        total = weights.sum(axis=1, keepdims=True)
        entropy = (
            np.log(total)
            + np.exp(log_precision)
            * (weights * finite_distances).sum(axis=1, keepdims=True)
            / total
        )
        log_precision = log_precision + np.where(
            entropy > np.log(perplexity), step, -step
        )
        step = step / 2
    return weights / total


def _attractive_force(
    coords: np.ndarray, landmark_coords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return weights @ landmark_coords - weights.sum(axis=1, keepdims=True) * coords
