"""Density clustering and scatter density jobs for 2D points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.models.clustering.density import dbscan
from scoreloom.operators.profile import scatter_density
from scoreloom.plans import job
from scoreloom.sources.output import Output
from scoreloom.sources.tables import DataSource, load

# DBSCAN parameters: a core point has at least MIN_NEIGHBOURS points within RADIUS.
RADIUS = 5.0
MIN_NEIGHBOURS = 10


@job
def density_clusters(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Assign each map point to a DBSCAN cluster or to noise, and write the cluster sizes."""
    output = Output(spark, "density_clusters", output_dir)
    clustered = dbscan(
        load(spark, data, "map_points"),
        "point_id",
        ["x1", "x2"],
        RADIUS,
        MIN_NEIGHBOURS,
    )
    points = output.table(
        "points", clustered.select("point_id", "n_neighbours", "role", "cluster_id")
    )
    output.table("cluster_sizes", cluster_sizes(points))
    return points


def cluster_sizes(points: DataFrame) -> DataFrame:
    """Return ``(cluster_id, n_points)`` for each cluster, counting noise as cluster -1."""
    return points.groupBy("cluster_id").agg(F.count("*").alias("n_points"))


@job
def shape_scatter_density(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count each shape's points by grid cell and class, assigning unlabelled points to class -1."""
    points = load(spark, data, "shape_points").fillna({"class_label": -1})
    return scatter_density(points, "x1", "x2", by=["shape"], label="class_label")
