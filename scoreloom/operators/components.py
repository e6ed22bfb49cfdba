"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime import (
    checkpoint,
    materialize_lookup_table,
    ship_package,
    checkpoint_to_parquet,
)

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(vertex, component)`` for each integer vertex that ``edges (a, b)`` connects to another vertex.

    The component ID is its smallest vertex. While the graph is large, it is contracted by merging each vertex into
    the neighbour (or itself) with the lowest hash (Łącki et al., 2018). Each round removes a constant fraction of
    the vertices regardless of path length. Once at most ``edges_per_task`` edges remain, a single task processes them.
    """
    edges = checkpoint(_deduplicate_edges(edges))
    mappings = []
    while edges.count() > edges_per_task:
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (vertex, neighbour)"
        )
        priority = F.xxhash64(F.lit(len(mappings)), "neighbour")
        mapping = checkpoint(
            neighbours.groupBy("vertex").agg(
                F.min_by("neighbour", priority).alias("merged")
            )
        )
        for endpoint in "ab":
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = checkpoint_to_parquet(_deduplicate_edges(edges))
        mappings.append(mapping)

    ship_package(edges.sparkSession)
    components = edges.repartition(1).mapInArrow(
        _compute_local_components, "vertex bigint, component bigint"
    )
    if not mappings:
        return components
    for mapping in reversed(mappings):
        labelled = mapping.join(
            components.toDF("merged", "component"), "merged", "left"
        )
        components = labelled.select(
            "vertex", F.coalesce("component", "merged").alias("component")
        )
    components = checkpoint(components)
    min_vertices = materialize_lookup_table(
        components.groupBy("component").agg(F.min("vertex").alias("smallest"))
    )
    return components.join(min_vertices, "component").select(
        "vertex", F.col("smallest").alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
        .distinct()
    )


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add ``edges`` (2 x n) to the union-find forest ``roots`` and map each vertex to the smallest in its component.

    Each iteration links the larger root of every edge to the smaller one and applies path compression, until no edge
    connects two different trees.
    """
    roots, edges = roots.copy(), roots[edges]
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        vertices, edges = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {
                "vertex": vertices,
                "component": vertices[merge_roots(np.arange(len(vertices)), edges)],
            }
        )
