"""Training rows and their current node assignments, stored as two separate tables.

Feature vectors are partitioned and sorted by row ID once and never reshuffled. Each level stores only a narrow table
of row IDs and nodes. Combining the two takes one sort-merge join that shuffles only the narrow table, so the query
plan is the same at every depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime import cached, get_shuffle_partitions

ROW_ID = "row_id"


@dataclass(frozen=True)
class NodeAssignments:
    """Each row's ``tree`` and ``node``, stored in ``places``. Without ``vectors``, ``places`` holds the full rows."""

    places: DataFrame
    vectors: DataFrame | None = None

    def whole(self) -> DataFrame:
        """Return the full rows with their assignments and a ``node_key`` that identifies the node across all trees."""
        return self._with_vectors(self._keyed())

    def joined(self, node_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join :meth:`whole` to ``node_df`` on ``node_key``. Vectors are not shuffled, even if ``node_df`` is large."""
        return self._with_vectors(self._keyed().join(node_df, "node_key", how))

    def at(self, assignments_df: DataFrame) -> NodeAssignments:
        """Return a copy with the same vectors and new assignments. Unassigned rows are dropped."""
        return replace(self, places=assignments_df)

    def _keyed(self) -> DataFrame:
        return self.places.withColumn("node_key", node_key())

    def _with_vectors(self, assignments_df: DataFrame) -> DataFrame:
        return (
            assignments_df
            if self.vectors is None
            else self.vectors.hint("merge").join(assignments_df, ROW_ID)
        )


def node_key() -> Column:
    """Hash ``tree`` and ``node`` into a numeric join key."""
    # xxhash64 skips null fields, so also hash the tree key cast to a string.
    return F.xxhash64("tree", F.col("tree").cast("string"), "node")


@contextmanager
def stored_apart(rows: DataFrame) -> Iterator[NodeAssignments]:
    """Cache the vectors of root-level rows separately from their node assignments within a ``with`` block.

    The row ID is a 128-bit content hash, so a lost partition is recomputed with the same IDs. Identical rows are
    deduplicated before the shuffle and their weights are summed.
    """
    content_cols = [name for name in rows.columns if name not in ("node", "weight")]
    hashes = [
        F.xxhash64(F.lit(salt), F.col("tree").cast("string"), *content_cols)
        for salt in (0, 1)
    ]
    row_id = F.unhex(
        F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes))
    ).alias(ROW_ID)
    deduplicated_df = rows.groupBy(row_id).agg(
        F.sum("weight").alias("weight"), *(F.first(c).alias(c) for c in content_cols)
    )
    partitioned_df = deduplicated_df.repartition(
        get_shuffle_partitions(rows.sparkSession), ROW_ID
    ).sortWithinPartitions(ROW_ID)
    with cached(partitioned_df) as cached_df:
        # Spark only uses a cache's partitioning and sort order once the cache is materialized.
        cached_df.count()
        yield NodeAssignments(
            cached_df.select(ROW_ID, "tree", F.lit("1").alias("node")),
            cached_df.drop("tree"),
        )
