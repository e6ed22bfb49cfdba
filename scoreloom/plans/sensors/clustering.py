"""Unsupervised clustering of sensor windows on their principal components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.models.clustering.density import dbscan
from scoreloom.models.clustering.kmeans import fit_best_kmeans, points_of
from scoreloom.models.clustering.layout import NeighbourLayout
from scoreloom.models.clustering.ward import fit_ward
from scoreloom.models.pca import Components, PrincipalComponents
from scoreloom.operators.metrics import adjusted_rand_index, class_concentration
from scoreloom.operators.profile import crosstab
from scoreloom.operators.splits import class_labels
from scoreloom.plans import job
from scoreloom.plans.geometry.points import MIN_NEIGHBOURS, RADIUS, cluster_sizes
from scoreloom.plans.sensors.windows import (
    ACTIVITY,
    EXPLAINED_VARIANCE,
    KEY,
    load_windows,
    is_known_activity,
    has_valid_vector,
    report_excluded_windows,
)
from scoreloom.runtime import (
    cached,
    checkpoint,
    materialize_lookup_table,
    side_by_side,
    create_small_dataframe,
    spread,
)
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import ACTIVITIES
from scoreloom.sources.tables import DataSource

KMEANS_STARTS = 100
MAP_COMPONENTS = 50


@job
def sensor_activity_clustering(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    ward_groups: int | None = None,
) -> DataFrame:
    """Cluster the windows with k-means and Ward linkage, using as many clusters as there are activities.

    Clusters are numbered by their smallest window ID. Also writes a crosstab of activity by k-means cluster, each
    method's adjusted Rand index against the activities (``agreement``), and each activity's ``concentration`` in a
    single cluster. Ward starts from ``ward_groups`` micro-clusters, which defaults to 8 times the square root of the
    window count, with a minimum of 400.
    """
    delivered = load_windows(spark, data)
    output = Output(spark, "sensor_activity_clustering", output_dir)
    with _cached_pca_projection(delivered, EXPLAINED_VARIANCE) as (
        components,
        windows,
    ), points_of(windows, KEY) as points:
        n_clusters = max(
            1, len(class_labels(windows.filter(is_known_activity()), ACTIVITY))
        )
        kmeans_model, ward_model = side_by_side(
            spark,
            lambda: fit_best_kmeans(points, [n_clusters], KMEANS_STARTS)[0].numbered_by(
                windows, KEY
            ),
            lambda: fit_ward(windows, points, n_clusters, ward_groups).numbered_by(
                windows, KEY
            ),
        )
        clustered = replace(kmeans_model, column="kmeans_cluster").transform(windows)
        clustered = replace(ward_model, column="ward_cluster").transform(clustered)
        clusters = output.table("clusters", clustered.drop("features"))

    labelled = clusters.filter(is_known_activity())
    by_method = labelled.unpivot(
        ACTIVITY, ["kmeans_cluster", "ward_cluster"], "method", "cluster"
    )
    side_by_side(
        spark,
        lambda: report_excluded_windows(delivered, data, output),
        lambda: output.summary(
            components=components.count, first_share=float(components.shares[:1].sum())
        ),
        lambda: output.table(
            "activity_by_cluster", crosstab(labelled, ACTIVITY, "kmeans_cluster")
        ),
        lambda: output.table(
            "agreement", adjusted_rand_index(by_method, ACTIVITY, "cluster", ["method"])
        ),
        lambda: output.table(
            "concentration",
            class_concentration(by_method, ACTIVITY, "cluster", ["method"]),
        ),
    )
    return clusters


@job
def kmeans_elbow(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the lowest k-means inertia for each k from 1 to 6, for choosing k by the elbow method."""
    delivered = load_windows(spark, data)
    k_values = range(1, len(ACTIVITIES) + 1)
    with _cached_pca_projection(delivered, EXPLAINED_VARIANCE) as (
        components,
        windows,
    ), points_of(windows, KEY) as points:
        n_windows = windows.count()
        models = fit_best_kmeans(points, k_values, KMEANS_STARTS)
    rows = [
        (k, n_windows, components.count, model.inertia)
        for k, model in zip(k_values, models)
    ]
    return create_small_dataframe(
        spark, rows, "k int, n_windows bigint, n_components int, inertia double"
    )


@job
def sensor_density_map(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    landmarks: int | None = None,
) -> DataFrame:
    """Compute a neighbour-preserving 2D embedding of the windows and cluster it with DBSCAN.

    Returns one row per valid window with its coordinates, DBSCAN role, cluster (-1 for noise) and cluster size. The
    embedding's area grows with the window count. Windows are embedded relative to ``landmarks`` reference points, which
    defaults to 8 times the square root of the window count, clamped between 400 and 2,000.
    """
    with _cached_pca_projection(load_windows(spark, data), MAP_COMPONENTS) as (
        _,
        windows,
    ):
        layout = NeighbourLayout(KEY, landmarks=landmarks).fit(windows)
        embedded = checkpoint(layout.transform(spread(windows)).drop("features"))
    output = Output(spark, "sensor_density_map", output_dir)
    clustered = output.table(
        "map", dbscan(embedded, KEY, ["x1", "x2"], RADIUS, MIN_NEIGHBOURS)
    )
    sizes = materialize_lookup_table(
        output.table("cluster_sizes", cluster_sizes(clustered))
    )
    return clustered.join(sizes, "cluster_id").select(
        *clustered.columns, F.col("n_points").alias("cluster_size")
    )


@contextmanager
def _cached_pca_projection(
    delivered: DataFrame, keep: int | float
) -> Iterator[tuple[Components, DataFrame]]:
    windows = delivered.filter(has_valid_vector()).select(KEY, ACTIVITY, "features")
    components = PrincipalComponents(keep).fit(windows)
    with cached(components.transform(windows)) as projected:
        yield components, projected
