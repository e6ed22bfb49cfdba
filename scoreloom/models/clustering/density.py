"""Exact DBSCAN (Ester et al., 1996) for low-dimensional points.

Points with identical coordinates are deduplicated into one weighted site. Sites are assigned to grid cells small
enough that all sites in a cell are neighbours, and oversized cells are split recursively. Cell pairs are then pruned
by bounding box: if they are entirely outside or entirely within the radius, no sites are compared. Only leaf cells on
the boundary of each other's neighbourhood are compared site by site, which avoids an all-pairs join in dense regions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.functions.sql import literal
from scoreloom.operators.columns import union_all
from scoreloom.operators.components import connected_components
from scoreloom.operators.joins import salted_join
from scoreloom.runtime import (
    checkpoint,
    materialize_lookup_table,
    ship_package,
    get_shuffle_partitions,
)

NOISE = -1
SITES_PER_CELL = 128
MAX_DIMENSIONS = 3
_MAX_PARTS_PER_AXIS = 6
_MAX_GRID_INDEX = 2**50
_COMPARISONS_PER_CHUNK = 12_000


def dbscan(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    radius: float,
    min_points: int,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add ``n_neighbours``, ``role`` and ``cluster_id`` to the rows with finite coordinates. Requires an integer key.

    A core point has at least ``min_points`` points within ``radius``, including itself. A cluster's id is the
    smallest key among its core points. A border point is assigned to the neighbouring cluster with the smallest id,
    and noise is labelled -1.
    """
    if not 1 <= len(coordinates) <= MAX_DIMENSIONS or radius <= 0:
        raise ValueError(
            f"DBSCAN needs a positive radius and 1 to {MAX_DIMENSIONS} coordinates."
        )
    for name in coordinates:
        df = df.filter(is_finite(name))
    grid = _SpatialGrid([f"_x{index}" for index in range(len(coordinates))], radius)
    points = df.withColumns(
        {axis: F.col(name).cast("double") for axis, name in zip(grid.axes, coordinates)}
    )
    sites = points.groupBy(*grid.axes).agg(
        F.count("*").alias("weight"), F.min(key).cast("bigint").alias("site")
    )

    sites, cell_levels = _partition_into_cells(sites, grid, sites_per_cell)
    enclosed_pairs, boundary_pairs = _find_cell_pairs(cell_levels, grid, min_points)
    leaf_cells = _collect_sites_by_cell(sites.withColumn("core", F.lit(False)), grid)
    neighbour_pairs = checkpoint(
        _find_neighbouring_cells(boundary_pairs, leaf_cells, leaf_cells, grid).select(
            "a", "b", "both_full", "sites.site", "reached"
        )
    )
    enclosed_counts = materialize_lookup_table(
        enclosed_pairs.groupBy("a_cell", "a").agg(F.sum("b_points").alias("reached"))
    )
    site_counts = _count_neighbours(sites, enclosed_counts, neighbour_pairs).withColumn(
        "core", F.col("n_neighbours") >= min_points
    )
    labelled = _label_sites(
        checkpoint(site_counts), enclosed_pairs, enclosed_counts, neighbour_pairs, grid
    )
    clustered = salted_join(
        points, labelled, grid.axes, sizes=sites.select(*grid.axes, "weight")
    )
    return clustered.select(*df.columns, "n_neighbours", "role", "cluster_id")


class _SpatialGrid:
    """Grid geometry and distance predicates on the bounding boxes of two cells ``a`` and ``b``."""

    def __init__(self, axes: list[str], radius: float):
        self.axes, self.radius = axes, radius
        self.cell_side = 0.99 * radius / math.sqrt(len(axes))
        self.boxes_touch = self.within(
            "greatest(a.low{0} - b.high{0}, b.low{0} - a.high{0}, 0D)"
        )
        self.boxes_enclosed = self.within(
            "greatest(a.high{0} - b.low{0}, b.high{0} - a.low{0})"
        )

    def within(self, delta_template: str) -> Column:
        squared_distance = " + ".join(
            f"({delta_template.format(axis)}) * ({delta_template.format(axis)})"
            for axis in self.axes
        )
        return F.expr(f"{squared_distance} <= {literal(self.radius * self.radius)}")

    def grid_line(self, value: str) -> str:
        return f"floor(greatest(least({value} / {literal(self.cell_side)}, {_MAX_GRID_INDEX}), -{_MAX_GRID_INDEX}))"


def _partition_into_cells(
    sites: DataFrame, grid: _SpatialGrid, sites_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sites with their leaf ``cell`` and its ``lineage``, and the cells at each subdivision level."""
    grid_cell = F.expr(f"concat_ws(',', {', '.join(map(grid.grid_line, grid.axes))})")
    sites = sites.withColumn("cell", grid_cell).withColumn("lineage", F.array("cell"))
    bbox = [
        agg(axis).alias(side + axis)
        for axis in grid.axes
        for side, agg in (("low", F.min), ("high", F.max))
    ]
    # Aim for child cells at about half capacity: smaller cells produce more pairs to compare.
    n_buckets = f"least(floor(pow(sites / {sites_per_cell}, {1 / len(grid.axes)})) + 2, {_MAX_PARTS_PER_AXIS})"
    buckets = [
        f"coalesce(width_bucket({x}, low{x}, high{x}, {n_buckets}), 0)"
        for x in grid.axes
    ]
    leaf_sites, levels = [], []
    while True:
        sites = checkpoint(sites)
        cell_stats = sites.groupBy(
            "cell", F.expr("try_element_at(lineage, -2)").alias("parent")
        ).agg(
            F.count("*").alias("sites"),
            F.sum("weight").alias("points"),
            F.min("site").alias("first_site"),
            *bbox,
        )
        is_leaf = (F.col("sites") <= sites_per_cell) & grid.within("high{0} - low{0}")
        levels.append(checkpoint(cell_stats.withColumn("is_small", is_leaf)))
        oversized = materialize_lookup_table(levels[-1].filter("NOT is_small"))
        if oversized.isEmpty():
            return union_all([*leaf_sites, sites]), levels
        leaf_sites.append(checkpoint(sites.join(oversized, "cell", "left_anti")))
        subdivided = sites.join(oversized, "cell").withColumn(
            "cell", F.expr(f"concat_ws('/', cell, {', '.join(buckets)})")
        )
        sites = subdivided.withColumn(
            "lineage", F.array_append("lineage", F.col("cell"))
        ).select(sites.columns)


def _find_cell_pairs(
    levels: list[DataFrame], grid: _SpatialGrid, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ordered cell pairs that are enclosed (entirely within the radius), and the boundary pairs of leaves.

    ``a`` and ``b`` identify cells by their smallest site id. A cell is dense if it has at least ``min_points`` points,
    which makes any point within the radius of all of them a core point. A pair only counts as enclosed if both cells
    are dense (``both_full``).
    """
    max_offset = math.ceil(grid.radius / grid.cell_side)
    offsets = F.lit(
        [
            list(offset)
            for offset in product(
                range(-max_offset, max_offset + 1), repeat=len(grid.axes)
            )
        ]
    )
    join_keys = {f"line{axis}": grid.grid_line(f"low{axis}") for axis in grid.axes}
    indexed = levels[0].selectExpr(
        "struct(*) AS b", *(f"{expr} AS {name}" for name, expr in join_keys.items())
    )
    exploded = indexed.withColumn("step", F.explode(offsets))
    shifted = exploded.selectExpr(
        "b AS a",
        *(f"{name} + step[{index}] AS {name}" for index, name in enumerate(join_keys)),
    )

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        both_dense = F.expr(f"least(a.points, b.points) >= {min_points}")
        pair_type = F.when(grid.boxes_enclosed & both_dense, "whole").when(
            F.expr("a.is_small AND b.is_small"), "rim"
        )
        candidates = pairs.filter(grid.boxes_touch).withColumns(
            {"both_full": both_dense, "verdict": pair_type}
        )
        columns = [
            "a.first_site AS a",
            "b.first_site AS b",
            "a.cell AS a_cell",
            "b.points AS b_points",
        ]
        return checkpoint(
            candidates.selectExpr(
                *columns,
                "both_full",
                "verdict",
                "if(isnull(verdict), (a, b), NULL) AS open",
            )
        )

    classified = [classify_pairs(shifted.join(indexed, list(join_keys)))]
    for level in levels[1:]:
        pairs, children = classified[-1].filter("verdict IS NULL").select(
            "open.*"
        ), level.selectExpr("struct(*) AS part")
        for side in "ab":
            repartitioned = pairs.repartition(
                get_shuffle_partitions(pairs.sparkSession), f"{side}.cell"
            )
            with_children = repartitioned.join(
                children, F.col(f"{side}.cell") == F.col("part.parent"), "left"
            )
            pairs = with_children.withColumn(side, F.coalesce("part", side)).select(
                "a", "b"
            )
        classified.append(classify_pairs(pairs))
    all_pairs = union_all(classified)
    return all_pairs.filter("verdict = 'whole'"), all_pairs.filter(
        "verdict = 'rim'"
    ).select("a", "b", "both_full")


def _collect_sites_by_cell(sites: DataFrame, grid: _SpatialGrid) -> DataFrame:
    """Collect each leaf cell's ``sites``, with its smallest site id as ``id`` and smallest core id as ``anchor``."""
    return sites.groupBy("cell", "lineage").agg(
        F.min("site").alias("id"),
        F.expr("min(site) FILTER (WHERE core) AS anchor"),
        F.collect_list(F.struct("site", "core", "weight", *grid.axes)).alias("sites"),
    )


def _find_neighbouring_cells(
    pairs: DataFrame, left: DataFrame, right: DataFrame, grid: _SpatialGrid
) -> DataFrame:
    """Return the cell pairs that have at least one pair of sites within the radius.

    Each row holds the ``sites`` of ``a`` and, in ``reached``, the total weight of each site's neighbours in ``b``.
    """
    axes, radius = grid.axes, grid.radius
    ship_package(pairs.sparkSession)
    # Mark the UDF nondeterministic so that Spark does not evaluate it twice, for the filter and for the projection.
    weight_udf = F.arrow_udf(
        lambda a, b: _weight_within_radius(a, b, axes, radius), "array<bigint>"
    ).asNondeterministic()
    with_b = pairs.join(
        right.selectExpr("id AS b", "anchor AS b_anchor", "sites AS b_sites"), "b"
    )
    repartitioned = with_b.repartition(get_shuffle_partitions(pairs.sparkSession), "a")
    joined = repartitioned.join(left.selectExpr("id AS a", "anchor", "sites"), "a")
    return joined.withColumn("reached", weight_udf("sites", "b_sites")).filter(
        "array_max(reached) > 0"
    )


def _weight_within_radius(
    a: pa.ListArray, b: pa.ListArray, axes: list[str], radius: float
) -> pa.ListArray:
    """For each site in ``a``, sum the weights of the sites in the same row of ``b`` that lie within the radius."""
    a_sizes = a.value_lengths().to_numpy()
    b_sizes = b.value_lengths().to_numpy()
    a_coords, b_coords = (
        [side.flatten().field(axis).to_numpy() for axis in axes] for side in (a, b)
    )
    weights = b.flatten().field("weight").to_numpy()
    totals = np.zeros(a_sizes.sum(), np.int64)
    n_candidates = b_sizes.repeat(a_sizes)
    first_candidate = (b_sizes.cumsum() - b_sizes).repeat(a_sizes)
    # Batch sites with similar candidate counts together, in chunks that fit the CPU cache.
    for sites in np.array_split(
        np.argsort(n_candidates, kind="stable"),
        1 + n_candidates.sum() // _COMPARISONS_PER_CHUNK,
    ):
        offsets = np.arange(n_candidates[sites].max(initial=0))
        candidates = first_candidate[sites, None] + offsets
        sq_distances = sum(
            np.square(x[sites, None] - y.take(candidates, mode="clip"))
            for x, y in zip(a_coords, b_coords)
        )
        is_neighbour = (sq_distances <= radius * radius) & (
            offsets < n_candidates[sites, None]
        )
        totals[sites] = (weights.take(candidates, mode="clip") * is_neighbour).sum(
            axis=1
        )
    return pa.ListArray.from_arrays(
        np.append(0, a_sizes.cumsum()).astype(np.int32), totals
    )


def _count_neighbours(
    sites: DataFrame, enclosed_counts: DataFrame, neighbour_pairs: DataFrame
) -> DataFrame:
    """Sum each site's neighbour counts from boundary pairs and from the enclosed pairs of all cells in its lineage."""
    from_boundary = neighbour_pairs.selectExpr("inline(arrays_zip(site, reached))")
    from_enclosed = sites.selectExpr("site", "explode(lineage) AS a_cell").join(
        enclosed_counts, "a_cell"
    )
    partial_counts = from_boundary.union(from_enclosed.select(from_boundary.columns))
    return sites.join(
        partial_counts.groupBy("site").agg(F.sum("reached").alias("n_neighbours")),
        "site",
    )


def _label_sites(
    sites: DataFrame,
    enclosed_pairs: DataFrame,
    enclosed_counts: DataFrame,
    neighbour_pairs: DataFrame,
    grid: _SpatialGrid,
) -> DataFrame:
    """Find connected components of cells, each represented by its ``anchor``, and propagate the labels to the sites."""
    cells = _collect_sites_by_cell(sites, grid)
    core_cells = cells.filter("anchor IS NOT NULL").withColumn(
        "sites", F.expr("filter(sites, s -> s.core)")
    )
    # Neighbouring dense cells are always connected. For other pairs, connectivity depends on which sites are core.
    core_pairs = _find_neighbouring_cells(
        neighbour_pairs.filter("NOT both_full").select("a", "b"),
        cells,
        core_cells,
        grid,
    )
    by_site = core_pairs.selectExpr(
        "anchor", "b_anchor", "inline(arrays_zip(sites, reached)) AS (s, n)"
    ).filter("n > 0")
    site_edges = checkpoint(
        by_site.selectExpr(
            "s.core", "if(s.core, anchor, s.site) AS a", "b_anchor AS b"
        ).distinct()
    )

    lineage_edges = core_cells.selectExpr(
        "anchor AS b", "explode(lineage) AS a_cell"
    ).join(enclosed_counts, "a_cell")
    edges = [
        site_edges.filter("core"),
        neighbour_pairs.filter("both_full"),
        enclosed_pairs,
        lineage_edges,
    ]
    components = connected_components(
        union_all(edge_df.select("a", "b") for edge_df in edges)
    )

    site_anchors = core_cells.selectExpr("explode(sites.site) AS site", "anchor").union(
        site_edges.filter("NOT core").select("a", "b")
    )
    site_components = site_anchors.join(
        components, F.col("anchor") == F.col("vertex"), "left"
    )
    clusters = site_components.groupBy("site").agg(
        F.min(F.coalesce("component", "anchor")).alias("cluster_id")
    )
    return sites.join(clusters, "site", "left").select(
        *grid.axes,
        "n_neighbours",
        F.expr(
            "CASE WHEN core THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END"
        ).alias("role"),
        F.coalesce("cluster_id", F.lit(NOISE)).alias("cluster_id"),
    )
