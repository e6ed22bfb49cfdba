"""Bin packing of document pieces into fixed-capacity sequences, with a provable optimality gap.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit decreasing. Dual
feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences per partition. A partition
that meets its bound is optimal. The others are paired up, and each pair's underfilled sequences are repacked together.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import lengths_to_offsets
from scoreloom.llm.storage import stored
from scoreloom.runtime import (
    broadcast_if_small,
    collect_at_most,
    ship_package,
    create_small_dataframe,
)

PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "lower_bound")
MAX_PARTITIONS = 2_000_000

_ROUNDING_FUNCTIONS = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_columns: tuple[str, ...] = ("doc_id", "piece"),
    partition_pieces: int = 100_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, with sequence length capped at ``capacity``.

    Input columns are preserved, so drop large ones first. Each row also gets its ``partition`` and that partition's
    ``lower_bound``, which :func:`compute_optimality_gaps` summarises; existing columns with any of these four names are
    overwritten. ``key_columns`` determine the partitioning and break ties, so the result is independent of the cluster.
    Partitions with an optimality gap are repacked in pairs for up to ``exchanges`` rounds, or until nothing improves.

    Duplicate rows are placed separately. A null ``length`` counts as 0; one outside 0 to ``capacity`` raises an error.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = stored(pieces.drop(*PLACEMENT_COLUMNS))
    num_pieces, num_invalid = pieces.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}.")

    partition_id = F.pmod(
        F.xxhash64(*key_columns),
        F.lit(max(1, math.ceil(num_pieces / partition_pieces))),
    )
    partitioned = pieces.withColumns(
        dict.fromkeys(PLACEMENT_COLUMNS, F.lit(0).cast("bigint"))
        | {"partition": partition_id}
    )

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(
            partition.sort_by([(name, "ascending") for name in key_columns]), capacity
        )

    def repack(pair: pa.Table) -> pa.Table:
        sorted_pair = pair.sort_by(
            [(name, "ascending") for name in (*key_columns, "sequence_id")]
        )
        return _repack_partition_pair(sorted_pair.select(columns), capacity)

    columns = partitioned.columns
    placements = stored(
        partitioned.groupBy("partition").applyInArrow(pack, partitioned.schema)
    )
    prev_num_sequences = math.inf
    for seed in range(exchanges):
        partition_stats = collect_at_most(
            compute_optimality_gaps(placements),
            MAX_PARTITIONS,
            "partitions; raise partition_pieces",
        )
        ids_with_gap = sorted(row.partition for row in partition_stats if row.gap)
        num_sequences = sum(row.n_sequences for row in partition_stats)
        if len(ids_with_gap) < 2 or num_sequences == prev_num_sequences:
            break
        paired_ids = (
            np.random.default_rng(seed)
            .permutation(ids_with_gap)[len(ids_with_gap) % 2 :]
            .tolist()
        )
        pair_col = "pair_" + max(columns, key=len)
        pairs = create_small_dataframe(
            spark,
            ((p, i // 2) for i, p in enumerate(paired_ids)),
            "partition bigint, pair bigint",
        )
        joined = placements.join(
            broadcast_if_small(pairs.toDF("partition", pair_col), len(paired_ids)),
            "partition",
            "left",
        )
        repacked = (
            joined.filter(F.isnotnull(pair_col))
            .groupBy(pair_col)
            .applyInArrow(repack, partitioned.schema)
        )
        placements = stored(
            repacked.unionByName(joined.filter(F.isnull(pair_col)).drop(pair_col))
        )
        prev_num_sequences = num_sequences
    return placements


def compute_optimality_gaps(placements: DataFrame) -> DataFrame:
    """Return ``n_sequences``, ``lower_bound`` and their ``gap`` per ``partition``. A gap of 0 proves optimality."""
    sequence_counts = placements.groupBy("partition", "lower_bound").agg(
        (F.max("sequence_id") - F.min("sequence_id") + 1).alias("n_sequences")
    )
    return sequence_counts.selectExpr(
        "partition", "n_sequences", "lower_bound", "n_sequences - lower_bound AS gap"
    )


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of ``pieces`` per sequence, returning ``sequence_id, doc_ids, offsets, ids``."""
    piece_tokens = pieces.select("doc_id", "piece", "ids").dropDuplicates(
        ["doc_id", "piece"]
    )
    joined = placements.select("doc_id", "piece", "sequence_id", "offset").join(
        piece_tokens, ["doc_id", "piece"]
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids"
    )
    sequences = joined.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_ids_expr,
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin that fits them."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    residuals = []
    bins_by_residual = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bins[item] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function transforms lengths so that items that fit in a bin together still fit, so the transformed
    total also bounds the bin count. Here, items below a cutoff count as 0, items that leave less free space than the
    cutoff count as a full bin, and the rest are either unchanged or rounded down to a multiple of 1/k of a bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - lengths_to_offsets(counts)[capacity - cutoffs + 1]
    functions = [(sizes, capacity)]
    for k in range(1, _ROUNDING_FUNCTIONS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        functions.append(
            (np.where(remainder == 0, k * sizes, quotient * capacity), k * capacity)
        )
    best_bound = min(len(lengths), 1)
    for values, scaled_capacity in functions:
        prefix_sums = lengths_to_offsets(values * counts)
        best_bound = max(
            best_bound,
            int(
                (
                    full_bins
                    - (prefix_sums[cutoffs] - prefix_sums[capacity - cutoffs + 1])
                    // scaled_capacity
                ).max()
            ),
        )
    return best_bound


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    return _assign_placement(
        pieces,
        best_fit_decreasing(_lengths(pieces), capacity),
        pieces["partition"][0].as_py(),
        capacity,
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Jointly repack and redistribute two partitions' underfilled sequences, if that reduces the sequence count."""
    lengths = _lengths(pair)
    partition = pair["partition"].to_numpy().copy()
    partition_ids = np.unique(partition)
    bins = np.unique(pair["sequence_id"].to_numpy(), return_inverse=True)[1]
    is_underfilled = np.bincount(bins, lengths) < capacity
    repack_mask = is_underfilled[bins]
    new_bins = best_fit_decreasing(lengths[repack_mask], capacity)
    if new_bins.max(initial=-1) + 1 >= is_underfilled.sum():
        return pair
    bins[repack_mask], partition[repack_mask] = (
        len(is_underfilled) + new_bins,
        partition_ids[new_bins % 2],
    )
    assign = partial(_assign_placement, capacity=capacity)
    return pa.concat_tables(
        assign(pair.filter(partition == pid), bins[partition == pid], pid)
        for pid in partition_ids
    )


def _assign_placement(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Populate the placement columns for one partition, numbering its sequences consecutively."""
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(order)
    lengths = _lengths(pieces)
    _, first_piece, sequence_idx = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    offsets = lengths_to_offsets(lengths)[:-1]
    constants = (
        np.full(len(bins), value)
        for value in (partition, lower_bound(lengths, capacity))
    )
    placement = (
        (partition << 32) + sequence_idx,
        offsets - offsets[first_piece][sequence_idx],
        *constants,
    )
    for name, values in zip(PLACEMENT_COLUMNS, placement):
        pieces = pieces.set_column(
            pieces.schema.get_field_index(name), name, pa.array(values)
        )
    return pieces


def _lengths(pieces: pa.Table) -> np.ndarray:
    return pieces["length"].fill_null(0).to_numpy().astype(np.int64)
