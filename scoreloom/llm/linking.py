"""Find connected components of similar members within groups of any size, without materializing all pairs.

Each group is hash-partitioned into blocks of bounded weight. A task compares the members of a block pairwise, skips
pairs it has already connected, and emits at most one edge per member. This fully resolves single-block groups. Larger
groups are partitioned twice, which connects nearly all of a large cluster of near-duplicates in linear time. Only the
members still outside the largest component are then compared with all others, block by block, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import find_run_offsets
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import Batches, map_batches
from scoreloom.operators.components import connected_components, merge_roots
from scoreloom.runtime import materialize_lookup_table

# Takes a table of members and returns a vectorized similarity predicate over pairs of row indices.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def link_within_groups(
    members: DataFrame, test: PairPredicateFactory, block_weight: int
) -> DataFrame:
    """Return ``doc_id`` and ``component`` (the smallest connected id) for members that match another in their group.

    ``members`` is a materialized table of ``group, doc_id, weight`` plus any columns read by ``test``, which builds the
    similarity predicate. A document may belong to multiple groups.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    large_groups = materialize_lookup_table(block_counts.filter("blocks > 1"))
    replicated = members.join(large_groups, "group", "left").selectExpr(
        "*", "explode(nvl2(blocks, array(0, 1), array(0))) AS deal"
    )
    blocks = replicated.selectExpr(
        "*",
        "xxhash64(group, deal, pmod(xxhash64(group, deal, doc_id), blocks)) AS tile",
        "doc_id AS component",
        "true AS probes",
    )
    initial_components = _find_components(_find_edges(blocks, test))
    if large_groups.isEmpty():
        return initial_components

    labelled = members.join(large_groups, "group").join(
        initial_components, "doc_id", "left"
    )
    tiles = _build_residual_tiles(
        labelled.withColumn("component", F.coalesce("component", "doc_id")),
        block_weight,
    )
    return _find_components(_find_edges(tiles, test).union(initial_components))


def _find_components(edges: DataFrame) -> DataFrame:
    return stored(connected_components(edges).toDF("doc_id", "component"))


def _build_residual_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles pairing each block of members outside a group's heaviest component with every block of the group."""
    weights = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    heaviest = weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("heaviest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outer_blocks"
        ),
    )
    members = members.join(
        materialize_lookup_table(heaviest.filter("outer_blocks > 0")), "group"
    )
    probe_rows = members.filter("component != heaviest").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), outer_blocks) AS i",
        "explode(sequence(0L, blocks - 1)) AS j",
        "true AS probes",
    )
    target_rows = members.selectExpr(
        "*",
        "explode(sequence(0L, outer_blocks - 1)) AS i",
        "pmod(xxhash64(doc_id), blocks) AS j",
        "false AS probes",
    )
    return probe_rows.unionByName(target_rows).withColumn(
        "tile", F.xxhash64("group", "i", "j")
    )


def _find_edges(tiles: DataFrame, test: PairPredicateFactory) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", F.desc("probes")
    )
    return map_batches(
        sorted_tiles,
        lambda batches: map(
            partial(_build_spanning_forest, test), _rebatch_by_tile(batches)
        ),
        "a long, b long",
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile so that no tile is split across output tables."""
    buffered = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if (
            last_tile_start
            or buffered
            and buffered[-1]["tile"][0].as_py() != tile_ids[0]
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_spanning_forest(test: PairPredicateFactory, tiles: pa.Table) -> dict:
    """Return spanning forest edges by comparing each probe row with all later rows in its tile.

    Comparisons are vectorized across all tiles, one row offset at a time.
    """
    are_similar = test(tiles)
    bounds = find_run_offsets(tiles["tile"].to_numpy())
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    components, vertices = np.unique(tiles["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(components))
    probe_rows = np.flatnonzero(tiles["probes"].to_numpy())
    offset = 1
    while len(probe_rows := probe_rows[probe_rows + offset < tile_end[probe_rows]]):
        unconnected = probe_rows[
            roots[vertices[probe_rows]] != roots[vertices[probe_rows + offset]]
        ]
        matched = unconnected[are_similar(unconnected, unconnected + offset)]
        if len(matched):
            roots = merge_roots(
                roots, np.stack([vertices[matched], vertices[matched + offset]])
            )
        offset += 1
    is_merged = roots != np.arange(len(roots))
    return {"a": components[is_merged], "b": components[roots[is_merged]]}
