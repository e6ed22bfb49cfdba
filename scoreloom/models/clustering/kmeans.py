"""Multi-start k-means. Each pass over the data is shared by all starts and all cluster counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner, Step
from scoreloom.functions.randomness import uniform_draws
from scoreloom.functions.vectors import map_vectors, to_matrix
from scoreloom.operators.blocks import Blocks
from scoreloom.operators.splits import DEFAULT_SEED
from scoreloom.runtime import log

MAX_ITERATIONS = 300
# A start has converged when an iteration reduces its inertia by less than this fraction.
INERTIA_TOLERANCE = 1e-6
_SUMMARY_TOLERANCE = 1e-3
# By default, n rows are summarised by 8 * sqrt(n) micro-clusters, clipped to these limits.
MICRO_CLUSTER_LIMITS = (400, 2000)
# Sized so that the distances and the few arrays derived from them fit in the CPU cache.
_DISTANCES_PER_CHUNK = 2**16


class PointBlock(NamedTuple):
    """A block of vectors inside a task."""

    row_seeds: np.ndarray
    vectors: np.ndarray


@contextmanager
def points_of(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> Iterator[Blocks[PointBlock]]:
    """Cache the ``features`` column for the duration of a ``with`` block. ``key`` must be unique."""
    n_rows, n_features = df.agg(F.count("*"), F.max(F.size("features"))).first()
    if not n_rows:
        raise ValueError("There are no rows to cluster.")

    def build_block(batch: pa.RecordBatch) -> PointBlock:
        return PointBlock(batch["row_seed"].to_numpy(), to_matrix(batch["features"]))

    # The size estimate covers each row's features plus its distances to about a thousand centres.
    with Blocks(
        df, key, ["features"], build_block, n_rows * (n_features + 1_000), seed
    ) as blocks:
        yield blocks


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance of each vector to each centre. ``centers`` may have leading dimensions."""
    flat_centers = centers.reshape(int(np.prod(centers.shape[:-1])), centers.shape[-1])
    distances = vectors @ (-2 * flat_centers.T)
    distances += np.square(flat_centers).sum(axis=1)
    distances += np.square(vectors).sum(axis=1)[:, None]
    return np.maximum(distances, 0, out=distances).reshape(
        len(vectors), *centers.shape[:-1]
    )


def apply_in_chunks(
    function: Callable[[np.ndarray], np.ndarray], vectors: np.ndarray, n_centers: int
) -> np.ndarray:
    """Apply a function that compares each vector with ``n_centers`` centres, in chunks that fit the CPU cache."""
    chunk_size = math.ceil(_DISTANCES_PER_CHUNK / n_centers)
    return np.concatenate(
        [
            function(chunk)
            for chunk in np.split(vectors, range(chunk_size, len(vectors), chunk_size))
        ]
    )


@dataclass(eq=False)
class NearestCenter(Step):
    """Assign each row the label of the centre nearest to its ``features``."""

    centers: np.ndarray
    labels: np.ndarray
    inertia: float | None = None
    column: str = "cluster"

    def numbered_by(self, df: DataFrame, key: str) -> NearestCenter:
        """Return a copy with the clusters relabelled from 0, ordered by their smallest key in ``df``."""
        min_keys = self.transform(df).groupBy(self.column).agg(F.min(key)).collect()
        order = [label for label, _ in sorted(min_keys, key=lambda row: row[1])]
        order += sorted(set(self.labels.tolist()) - set(order))
        return replace(
            self, labels=np.array([order.index(label) for label in self.labels])
        )

    def nearest_labels(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the labels for a batch of vectors inside a task."""
        nearest = apply_in_chunks(
            lambda x: squared_distances(x, self.centers).argmin(axis=1),
            matrix,
            len(self.centers),
        )
        return self.labels[nearest].astype(np.int32)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = map_vectors(
            dataset.sparkSession, "features", self.nearest_labels, "int"
        )
        return dataset.withColumn(self.column, labels)


@dataclass(eq=False)
class KMeans(Learner):
    """Run k-means ``starts`` times and keep the fit with the lowest inertia (within-cluster sum of squares)."""

    key: str
    clusters: int
    starts: int = 100
    seed: int = DEFAULT_SEED

    def _fit(self, dataset: DataFrame) -> NearestCenter:
        with points_of(dataset, self.key, self.seed) as points:
            return fit_best_kmeans(points, [self.clusters], self.starts)[0]


def fit_best_kmeans(
    points: Blocks[PointBlock], cluster_counts: Sequence[int], n_starts: int
) -> list[NearestCenter]:
    """Return the best of ``n_starts`` fits for each of the ascending ``cluster_counts``. Inertia is non-increasing."""
    initial_centers = _init_kmeans_plus_plus(points, max(cluster_counts), n_starts)
    runs = [
        initial_centers[: n_starts if count > 1 else 1, :count].copy()
        for count in cluster_counts
    ]
    models = []
    for centers, (inertia, _) in zip(runs, _run_lloyd(points, runs, INERTIA_TOLERANCE)):
        best = int(inertia.argmin())
        model = NearestCenter(
            centers[best], np.arange(centers.shape[1]), float(inertia[best])
        )
        models.append(
            models[-1] if models and models[-1].inertia < model.inertia else model
        )
    return models


def fit_micro_clusters(
    points: Blocks[PointBlock], max_clusters: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Summarise the rows as at most ``max_clusters`` k-means micro-clusters and return their centres and sizes."""
    max_clusters = max_clusters or int(
        np.clip(
            8 * math.sqrt(points.summarise(lambda block: len(block.vectors))),
            *MICRO_CLUSTER_LIMITS,
        )
    )

    def sample_distinct(
        row_seeds: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(row_seeds)
        sampled = order[
            np.sort(np.unique(vectors[order], axis=0, return_index=True)[1])[
                :max_clusters
            ]
        ]
        return row_seeds[sampled], vectors[sampled]

    _, initial_centers = points.summarise(
        lambda block: sample_distinct(*block),
        lambda *pair: sample_distinct(*map(np.concatenate, zip(*pair))),
    )
    centers = initial_centers[None].copy()
    ((_, (sizes,)),) = _run_lloyd(points, [centers], _SUMMARY_TOLERANCE)
    return centers[0, sizes > 0], sizes[sizes > 0]


def _init_kmeans_plus_plus(
    points: Blocks[PointBlock], count: int, n_starts: int
) -> np.ndarray:
    """Return k-means++ initial centres (Arthur and Vassilvitskii, 2007), indexed by ``[start, centre]``.

    Each pass samples the next centre for every start. A row's sampling key is an exponential variate divided by its
    squared distance to the nearest existing centre. Taking the minimum key samples in proportion to that squared
    distance, and samples from two blocks can be merged by comparing their keys.
    """

    def sample_block(
        centers: np.ndarray | None, block: PointBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        n_centers = 0 if centers is None else centers.shape[1]
        sampling_keys = -np.log(
            uniform_draws(
                block.row_seeds[:, None], n_centers * n_starts + np.arange(n_starts)
            )
        )
        if n_centers:
            sampling_keys /= np.maximum(
                squared_distances(block.vectors, centers).min(axis=2), 1e-200
            )
        return sampling_keys.min(axis=0), block.vectors[sampling_keys.argmin(axis=0)]

    def merge_samples(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(left[0], right[0]), np.where(
            (left[0] <= right[0])[:, None], left[1], right[1]
        )

    centers = None
    for _ in range(count):
        next_centers = points.summarise(partial(sample_block, centers), merge_samples)[
            1
        ][:, None]
        centers = (
            next_centers
            if centers is None
            else np.concatenate([centers, next_centers], axis=1)
        )
    return centers


def _run_lloyd(
    points: Blocks[PointBlock], runs: list[np.ndarray], tolerance: float
) -> list[tuple[np.ndarray, ...]]:
    """Update each run's ``[start, centre]`` centres in place and return each start's inertia and cluster sizes."""
    results = [
        (np.full(len(centers), np.inf), np.zeros(centers.shape[:2])) for centers in runs
    ]
    active = [np.arange(len(centers)) for centers in runs]
    for iteration in range(1, MAX_ITERATIONS + 1):
        stats = points.summarise(
            partial(
                _assign_to_centers,
                [centers[starts] for centers, starts in zip(runs, active)],
            )
        )
        for run_index, (inertia, sizes, sums) in enumerate(stats):
            starts, (last_inertia, last_sizes) = active[run_index], results[run_index]
            improved = inertia < last_inertia[starts] * (1 - tolerance)
            if iteration == MAX_ITERATIONS and improved.any():
                log.warning(
                    "%d k-means starts had not settled after %d iterations.",
                    improved.sum(),
                    iteration,
                )
                improved[:] = False
            last_inertia[starts], last_sizes[starts] = inertia, sizes
            means = np.where(
                sizes[..., None] > 0,
                sums / np.maximum(sizes, 1)[..., None],
                runs[run_index][starts],
            )
            active[run_index] = starts[improved]
            runs[run_index][active[run_index]] = means[improved]
        if not any(len(starts) for starts in active):
            break
    return results


def _assign_to_centers(
    runs: list[np.ndarray], block: PointBlock
) -> list[list[np.ndarray]]:
    results = []
    for centers in runs:
        distances = squared_distances(block.vectors, centers)
        nearest = distances.argmin(axis=2)[..., None]
        inertia = np.take_along_axis(distances, nearest, axis=2).sum(axis=(0, 2))
        membership = (nearest == np.arange(centers.shape[1])).astype(float)
        results.append(
            [
                inertia,
                membership.sum(axis=0),
                np.tensordot(membership, block.vectors, (0, 0)),
            ]
        )
    return results
