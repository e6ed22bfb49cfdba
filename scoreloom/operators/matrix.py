"""Multiplication of sparse matrices in COO format, ``(row_id, column_id, value)``. Duplicate entries are summed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.runtime import (
    checkpoint,
    materialize_lookup_table,
    get_shuffle_partitions,
)

TILE_SIDE = 1_000
# Each task keeps its entries and their products in hash tables, where they take up many times their shuffle size.
TERMS_PER_TASK = 1_000_000


def to_sparse_matrix(df: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Convert ``df`` to sparse matrix entries, dropping rows with a null index or a non-finite value."""
    valid_df = df.filter(
        F.col(row).isNotNull() & F.col(column).isNotNull() & is_finite(value)
    )
    return valid_df.select(row, column, F.col(value).cast("double")).toDF(
        "row_id", "column_id", "value"
    )


def multiply(
    left: DataFrame, right: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Multiply two sparse matrices, producing an entry wherever a row and a column share an inner index.

    Each inner index contributes the outer product of its entries on both sides. If any index has more than
    ``tile_side`` entries on one side, its outer product is split into tiles that are distributed across tasks. The
    partition count is derived from the number of entries and product terms.
    """
    a = left.selectExpr("column_id AS inner_id", "row_id", "value AS a")
    b = right.selectExpr("row_id AS inner_id", "column_id", "value AS b")
    n_entries, n_terms, max_entries_per_index = (
        _count_entries_by_index(a, b)
        .selectExpr(
            "coalesce(sum(n_a + n_b), 0)",
            "coalesce(sum(double(n_a) * n_b), 0)",
            "coalesce(max(greatest(n_a, n_b)), 0)",
        )
        .first()
    )
    if max_entries_per_index <= tile_side:
        # Shuffle each side once; the aggregation and the join reuse the same partitioning.
        n_tasks = _num_tasks(n_entries + n_terms)
        partitioning = (
            [n_tasks, "inner_id"]
            if n_tasks > left.sparkSession.sparkContext.defaultParallelism
            else ["inner_id"]
        )
        terms = _sum_entries(a.repartition(*partitioning)).join(
            _sum_entries(b.repartition(*partitioning)), "inner_id"
        )
    else:
        a = checkpoint(_sum_entries(a))
        b = checkpoint(_sum_entries(b))
        skewed_indices = materialize_lookup_table(_find_skewed_indices(a, b, tile_side))
        tile_keys = ["inner_id", "a_band", "b_band"]
        a_tiles = _assign_tiles(
            a.join(skewed_indices, "inner_id", "left"), "row_id", own="a", other="b"
        )
        b_tiles = _assign_tiles(
            b.join(skewed_indices, "inner_id", "left"), "column_id", own="b", other="a"
        )
        # Recount, since merging duplicate entries may leave far fewer product terms.
        n_terms = (
            _count_entries_by_index(a, b)
            .selectExpr("sum(double(n_a) * n_b)")
            .first()[0]
        )
        n_tasks = max(
            get_shuffle_partitions(left.sparkSession), _num_tasks(n_entries + n_terms)
        )
        terms = a_tiles.repartition(n_tasks, *tile_keys).join(
            b_tiles.repartition(n_tasks, *tile_keys), tile_keys
        )
    if n_terms > TERMS_PER_TASK * get_shuffle_partitions(
        left.sparkSession
    ) and _can_skip_partial_aggregation(a, b, n_terms):
        terms = terms.repartition(_num_tasks(n_terms), "row_id", "column_id")
    return terms.groupBy("row_id", "column_id").agg(
        F.sum(F.col("a") * F.col("b")).alias("value")
    )


def _num_tasks(n_terms: float) -> int:
    return math.ceil(n_terms / TERMS_PER_TASK)


def _count_entries_by_index(a: DataFrame, b: DataFrame) -> DataFrame:
    """Count the entries on each side per inner index."""
    tagged = a.selectExpr("inner_id", "1 AS in_a", "0 AS in_b").union(
        b.selectExpr("inner_id", "0", "1")
    )
    return tagged.groupBy("inner_id").agg(
        F.sum("in_a").alias("n_a"), F.sum("in_b").alias("n_b")
    )


def _can_skip_partial_aggregation(a: DataFrame, b: DataFrame, n_terms: float) -> bool:
    """Check if terms can be shuffled unaggregated: they don't outnumber output cells, and no cell overloads a task."""
    (n_rows, max_row_entries), (n_columns, max_column_entries) = (
        side.groupBy(index).count().agg(F.count("*"), F.max("count")).first()
        for side, index in ((a, "row_id"), (b, "column_id"))
    )
    return (
        n_rows * n_columns >= n_terms
        and min(max_row_entries, max_column_entries) <= TERMS_PER_TASK
    )


def _find_skewed_indices(a: DataFrame, b: DataFrame, tile_side: int) -> DataFrame:
    """Return the inner indices that need more than one tile, with the number of bands to split each side into."""
    band_counts = [
        f"greatest(ceil(n_{side} / {tile_side}), 1) AS {side}_bands" for side in "ab"
    ]
    return (
        _count_entries_by_index(a, b)
        .selectExpr("inner_id", *band_counts)
        .filter("a_bands > 1 OR b_bands > 1")
    )


def _sum_entries(entries: DataFrame) -> DataFrame:
    *indices, value = entries.columns
    return entries.groupBy(*indices).agg(F.sum(value).alias(value))


def _assign_tiles(
    entries: DataFrame, outer_index: str, own: str, other: str
) -> DataFrame:
    """Hash each entry into one band of its own side and replicate it across all bands of the other side."""

    def get_band_count(side: str) -> Column:
        return F.coalesce(f"{side}_bands", F.lit(1))

    banded = entries.withColumn(
        f"{own}_band", F.pmod(F.xxhash64(outer_index), get_band_count(own))
    )
    return banded.withColumn(
        f"{other}_band", F.explode(F.sequence(F.lit(0), get_band_count(other) - 1))
    ).drop("a_bands", "b_bands")
