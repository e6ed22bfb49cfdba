"""Ward hierarchical clustering of weighted groups, using reciprocal nearest neighbours (Murtagh, 1983).

Ward linkage is reducible: a merged group is never closer to a third group than the closer of its two children was.
Reciprocal nearest neighbours therefore merge regardless of other merges, and each round can merge all such pairs at
once. The result is the same as greedily merging the lowest-cost pair. The cost matrix is computed in tiles, and no
process holds more than one tile at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.vectors import to_matrix
from scoreloom.models.clustering.kmeans import squared_distances
from scoreloom.operators.columns import union_all
from scoreloom.operators.components import connected_components
from scoreloom.runtime import (
    checkpoint,
    ship_package,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)

# A tile compares two blocks of about this many groups. Once one block is left, a single task runs the remaining rounds.
GROUPS_PER_BLOCK = 2048
_MERGE_COLUMNS = ["kept", "merged", "cost", "round_no"]


def compute_ward_merges(groups: DataFrame) -> DataFrame:
    """Merge the ``(id, size, center)`` groups down to one and return each merge as ``(kept, merged, cost, round_no)``.

    A merged group keeps the smaller of the two ids. ``cost`` is the increase in the sum of squared errors. Ties
    between nearest neighbours are broken by the smaller id.
    """
    ship_package(groups.sparkSession)
    merges = []
    while (n_groups := groups.count()) > GROUPS_PER_BLOCK:
        next_groups = checkpoint_to_parquet(
            _merge_reciprocal_neighbours(
                groups,
                _find_nearest_neighbours(
                    groups, math.ceil(n_groups / GROUPS_PER_BLOCK)
                ),
            )
        )
        round_merges = next_groups.filter("merged IS NOT NULL")
        merges.append(
            round_merges.selectExpr(
                "id AS kept", "merged", "cost", f"{len(merges)}L AS round_no"
            )
        )
        groups = next_groups.select("id", "size", "center")

    def merge_final_block(block: pa.Table) -> pa.Table:
        return _run_remaining_rounds(block.sort_by("id"), first_round)

    first_round = len(merges)
    schema = "kept bigint, merged bigint, cost double, round_no bigint"
    return checkpoint(
        union_all([*merges, groups.groupBy().applyInArrow(merge_final_block, schema)])
    )


def cut_hierarchy(ids: DataFrame, merges: DataFrame, n_clusters: int) -> DataFrame:
    """Cut the dendrogram into ``n_clusters`` by dropping the highest-cost merges.

    Return ``(id, root)`` for each group, where ``root`` is the smallest id in its cluster.
    """
    dropped = (
        merges.orderBy(F.desc("cost"), F.desc("round_no"), "merged")
        .limit(n_clusters - 1)
        .collect()
    )
    edges = merges.filter(
        ~F.col("merged").isin([merge.merged for merge in dropped])
    ).select("kept", "merged")
    roots = connected_components(edges.toDF("a", "b")).toDF("id", "root")
    return ids.join(roots, "id", "left").select(
        "id", F.coalesce("root", "id").alias("root")
    )


def _find_nearest_neighbours(groups: DataFrame, n_blocks: int) -> DataFrame:
    """Find each group's nearest neighbour, ``other``. Each pair is in exactly one tile, so ``cost`` is symmetric."""
    bucketed = groups.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    replicated = bucketed.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tiles = replicated.withColumn(
        "tile", F.least("block", "facing") * n_blocks + F.greatest("block", "facing")
    )
    by_tile = tiles.repartition(
        get_shuffle_partitions(groups.sparkSession), "tile"
    ).groupBy("tile")
    candidates = by_tile.applyInArrow(
        _find_nearest_in_tile, "id bigint, cost double, other bigint"
    )
    return (
        candidates.groupBy("id")
        .agg(F.min(F.struct("cost", "other")).alias("best"))
        .select("id", "best.*")
    )


def _find_nearest_in_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("id")
    (ids, sizes, centers), blocks = _groups_to_arrays(tile), tile["block"].to_numpy()
    other_blocks = tile["facing"].to_numpy()
    left = np.flatnonzero(blocks <= other_blocks)
    right = np.flatnonzero(blocks >= other_blocks)
    if not len(left) or not len(right):
        return pa.table({"id": ids[:0], "cost": sizes[:0], "other": ids[:0]})
    if blocks[0] == other_blocks[0]:
        costs = _pairwise_ward_costs(sizes, centers)
    else:
        costs = _ward_costs(sizes[left], centers[left], sizes[right], centers[right])
    return pa.table(
        {
            "id": ids[np.append(left, right)],
            "cost": np.append(costs.min(axis=1), costs.min(axis=0)),
            "other": ids[
                np.append(right[costs.argmin(axis=1)], left[costs.argmin(axis=0)])
            ],
        }
    )


def _merge_reciprocal_neighbours(groups: DataFrame, nearest: DataFrame) -> DataFrame:
    """Merge reciprocal nearest neighbours by grouping on the sorted id pair. Other groups pass through unchanged."""
    members = F.sort_array(F.collect_list(F.struct("id", "size", "center", "cost")))
    by_pair = groups.join(nearest, "id").groupBy(
        F.least("id", "other"), F.greatest("id", "other")
    )
    weighted_mean = "zip_with(a.center, b.center, (x, y) -> x + (y - x) * (b.size / (a.size + b.size)))"
    return by_pair.agg(members[0].alias("a"), F.get(members, 1).alias("b")).selectExpr(
        "a.id",
        "a.size + coalesce(b.size, 0) AS size",
        f"coalesce({weighted_mean}, a.center) AS center",
        "b.id AS merged",
        "a.cost",
    )


def _run_remaining_rounds(block: pa.Table, first_round: int) -> pa.Table:
    (ids, sizes, centers), merges = _groups_to_arrays(block), []
    while len(ids) > 1 or not merges:
        costs = _pairwise_ward_costs(sizes, centers)
        indices = np.arange(len(ids))
        nearest = costs.argmin(axis=1)
        targets = np.flatnonzero((nearest[nearest] == indices) & (indices < nearest))
        sources, rounds = nearest[targets], np.full(
            len(targets), first_round + len(merges)
        )
        merges.append(
            pa.table(
                [ids[targets], ids[sources], costs[targets, sources], rounds],
                _MERGE_COLUMNS,
            )
        )
        sizes[targets] += sizes[sources]
        centers[targets] += (centers[sources] - centers[targets]) * (
            sizes[sources] / sizes[targets]
        )[:, None]
        ids, sizes, centers = (
            np.delete(values, sources, axis=0) for values in (ids, sizes, centers)
        )
    return pa.concat_tables(merges)


def _groups_to_arrays(groups: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, sizes and centres. The mean is subtracted from the centres to keep small distances accurate."""
    centers = to_matrix(groups["center"].combine_chunks())
    return (
        groups["id"].to_numpy(),
        groups["size"].to_numpy().astype(float),
        centers - centers.mean(axis=0),
    )


def _ward_costs(
    sizes: np.ndarray,
    centers: np.ndarray,
    other_sizes: np.ndarray,
    other_centers: np.ndarray,
) -> np.ndarray:
    return squared_distances(centers, other_centers) / np.add.outer(
        1 / sizes, 1 / other_sizes
    )


def _pairwise_ward_costs(sizes: np.ndarray, centers: np.ndarray) -> np.ndarray:
    costs = _ward_costs(sizes, centers, sizes, centers)
    np.fill_diagonal(costs, np.inf)
    return np.maximum(costs, costs.T)
