"""Ward agglomerative clustering over micro-clusters.

Merging individual rows takes quadratic time in the row count. The increase in squared error from a merge depends only
on the sizes and centroids of the two clusters, so rows are first aggregated into micro-clusters, and only those are
merged. By default their number grows with the square root of the row count, with no upper limit.

K-means produces a bounded number of cells. If more micro-clusters are needed, each cell is subdivided using seeds
sampled from its own rows. Seeds and micro-clusters remain DataFrames, and each row is compared only with the cell
centroids and the seeds of its own cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.base import Learner
from scoreloom.functions.vectors import to_matrix, vector_mean
from scoreloom.models.clustering import kmeans
from scoreloom.models.clustering.agglomeration import cut_hierarchy, compute_ward_merges
from scoreloom.models.clustering.kmeans import (
    NearestCenter,
    PointBlock,
    fit_micro_clusters,
    points_of,
    squared_distances,
)
from scoreloom.operators.blocks import Blocks
from scoreloom.operators.pieces import apply_by_piece
from scoreloom.operators.splits import DEFAULT_SEED, class_index
from scoreloom.runtime import checkpoint, create_small_dataframe

_HASH_RANGE = 2**52
_DISTANCES_PER_CHUNK = 2**22


@dataclass(eq=False)
class Ward(Learner):
    """Merge about ``groups`` micro-clusters into ``clusters``, minimising the increase in squared error at each step.

    With one micro-cluster per row, this is exact Ward clustering.
    """

    key: str
    clusters: int
    groups: int | None = None
    seed: int = DEFAULT_SEED

    def _fit(self, dataset: DataFrame) -> NearestCenter:
        with points_of(dataset, self.key, self.seed) as points:
            return fit_ward(dataset, points, self.clusters, self.groups, self.seed)


@dataclass(eq=False)
class NearestSeed(NearestCenter):
    """Assigns each row to the nearest cell in ``centers``, then to the nearest of that cell's ``seeds``.

    ``seeds`` has the schema ``(cell, features, label)``, where ``label`` is an index into ``labels``.
    """

    seeds: DataFrame = field(kw_only=True)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assigned_df = _assign_cells(
            dataset.select(F.struct("*").alias("row"), "features"), self.centers
        )
        label = F.lit(self.labels.tolist())[F.col("label")].cast("int")
        labelled_df = _with_seed_label(assigned_df, self.seeds).withColumn(
            "row", F.col("row").withField(self.column, label)
        )
        return labelled_df.select("row.*")


def fit_ward(
    df: DataFrame,
    points: Blocks[PointBlock],
    n_clusters: int,
    n_micro_clusters: int | None = None,
    seed: int = DEFAULT_SEED,
) -> NearestCenter:
    """Fit :class:`Ward` to ``df``, whose rows are already cached as ``points``."""
    min_micro_clusters, max_cells = kmeans.MICRO_CLUSTER_LIMITS
    n_micro_clusters = n_micro_clusters or max(
        min_micro_clusters,
        int(8 * math.sqrt(points.summarise(lambda block: len(block.vectors)))),
    )
    centers, sizes = fit_micro_clusters(points, min(n_micro_clusters, max_cells))
    cell_records = zip(range(len(sizes)), sizes.astype(int), centers.tolist())
    cells_df = create_small_dataframe(
        df.sparkSession, cell_records, "id bigint, size bigint, center array<double>"
    )
    if n_micro_clusters <= max_cells:
        roots = sorted(
            cut_hierarchy(cells_df, compute_ward_merges(cells_df), n_clusters).collect()
        )
        return NearestCenter(
            centers, np.unique([root for _, root in roots], return_inverse=True)[1]
        )

    vectors_df = _assign_cells(df.select("features"), centers)
    seeds = checkpoint(
        _sample_seeds(
            vectors_df,
            cells_df,
            _seed_sampling_fractions(sizes, n_micro_clusters),
            seed,
        )
    )
    grouped_by_seed = _with_seed_label(vectors_df, seeds).groupBy(
        F.col("label").alias("id")
    )
    micro_clusters_df = checkpoint(
        grouped_by_seed.agg(
            F.count("*").alias("size"), vector_mean("features").alias("center")
        )
    )
    assignments_df = checkpoint(
        cut_hierarchy(
            micro_clusters_df, compute_ward_merges(micro_clusters_df), n_clusters
        )
    )
    roots = sorted(
        row.root for row in assignments_df.select("root").distinct().collect()
    )
    labelled_df = seeds.join(assignments_df.toDF("label", "root"), "label").withColumn(
        "label", class_index("root", roots)
    )
    return NearestSeed(
        centers,
        np.arange(len(roots)),
        seeds=checkpoint(labelled_df.select(seeds.columns)),
    )


def _assign_cells(df: DataFrame, centers: np.ndarray) -> DataFrame:
    return NearestCenter(centers, np.arange(len(centers)), column="cell").transform(df)


def _seed_sampling_fractions(sizes: np.ndarray, n_micro_clusters: int) -> np.ndarray:
    """Return sampling fractions that target the same number of seeds in every cell, capped at the cell's row count."""
    quotas = np.append(0, np.unique(sizes))
    return (
        np.interp(n_micro_clusters, np.minimum.outer(quotas, sizes).sum(axis=1), quotas)
        / sizes
    )


def _sample_seeds(
    vectors_df: DataFrame, cells_df: DataFrame, fractions: np.ndarray, seed: int
) -> DataFrame:
    """Return every cell's centroid and a sample of its distinct vectors, each with a hash as its ``label``."""
    label = F.xxhash64(F.lit(seed), "cell", "features")
    sampled_df = vectors_df.filter(
        F.pmod(label, F.lit(_HASH_RANGE))
        < F.lit(fractions.tolist())[F.col("cell")] * _HASH_RANGE
    )
    candidates_df = sampled_df.select("cell", "features").union(
        cells_df.selectExpr("int(id)", "center")
    )
    return candidates_df.withColumn("label", label).dropDuplicates(["label"])


def _with_seed_label(df: DataFrame, seeds: DataFrame) -> DataFrame:
    unlabelled_df = df.withColumn(
        "label", F.lit(None).cast(seeds.schema["label"].dataType)
    )
    return apply_by_piece(unlabelled_df, seeds, ["cell"], _load_seeds)


def _load_seeds(seeds: pa.Table) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    def label_rows(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        vectors = to_matrix(batch["features"]) - seed_vectors[0]
        chunks = np.array_split(
            vectors, 1 + len(vectors) * len(seed_vectors) // _DISTANCES_PER_CHUNK
        )
        nearest_indices = [
            squared_distances(chunk, seed_vectors - seed_vectors[0]).argmin(axis=1)
            for chunk in chunks
        ]
        return {"label": labels.take(np.concatenate(nearest_indices))}

    seeds = seeds.sort_by("label")
    seed_vectors = to_matrix(seeds["features"].combine_chunks())
    labels = seeds["label"].combine_chunks()
    return label_rows
