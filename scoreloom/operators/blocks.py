"""Cache a DataFrame as NumPy blocks for iterative training, where each pass produces a model-sized summary.

These blocks are the only RDDs in the library. Iterative training makes hundreds of short passes over the same rows,
and a cached RDD avoids query planning and row-to-array conversion on each one. For a single pass, use
:func:`scoreloom.operators.summaries.summarise`.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from itertools import accumulate, groupby
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.randomness import row_seed
from scoreloom.operators.passes import RepeatedPass, map_promptly, one_pass
from scoreloom.operators.summaries import Summary
from scoreloom.runtime import get_checkpoint_dir, ship_package

Block = TypeVar("Block")
State = TypeVar("State")

# Overhead dominates tasks smaller than one block; tasks above the byte limit put pressure on executor memory.
CELLS_PER_BLOCK = 1_000_000
MAX_BYTES_PER_TASK = 256 * 2**20
_UPDATES_PER_CHECKPOINT = 10
_MIN_COALESCED_BLOCKS = 32
# Tasks with fewer cells finish so quickly that cores would spend much of their time idle between passes.
_SMALL_TASK_CELLS = 16_000_000
# PySpark compresses serialized caches, and decompression takes as long as a short pass itself.
_PACKED = StorageLevel.MEMORY_AND_DISK
_UNPACKED = StorageLevel.MEMORY_AND_DISK_DESER


def add_parts(left: Any, right: Any) -> Any:
    """Add two summaries of the same shape: arrays or numbers, optionally nested in tuples or lists."""
    if isinstance(left, (tuple, list)):
        return [add_parts(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


class Blocks(Generic[Block]):
    """Context manager that caches a DataFrame's rows as NumPy blocks for repeated passes.

    A hash of each row's key determines its block and position, and the number of blocks depends only on the table size.
    Each block is therefore a random sample that is identical on any cluster and is recomputed deterministically after
    executor loss. Cluster size only affects the number of blocks per task.

    ``build`` converts an Arrow batch of ``row_seed`` and ``columns`` into a block. ``n_cells`` is the row count times the
    values per row, and each value takes ``cell_bytes`` in the shuffle and in a block. If enough blocks would remain, up
    to ``coalesce_factor`` adjacent blocks (a power of two) are coalesced, with ``block_no`` identifying the originals.
    ``expand`` is a row-wise transform deriving the inputs of ``columns``. It runs after the shuffle to keep rows narrow.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        columns: list[str | Column],
        build: Callable[[pa.RecordBatch], Block],
        n_cells: int,
        seed: int,
        cell_bytes: int = 8,
        coalesce_factor: int = 1,
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ):
        def build_pickled_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_block_batches(batches, coalesce_factor):
                yield pa.record_batch({"block": [pickle.dumps(build(batch))]})

        self.spark = df.sparkSession
        get_checkpoint_dir(self.spark)
        ship_package(self.spark)
        n_cores = self.spark.sparkContext.defaultParallelism
        n_waves = max(1, math.ceil(n_cells * cell_bytes / MAX_BYTES_PER_TASK / n_cores))
        n_base_blocks = 2 ** round(math.log2(max(n_cells / CELLS_PER_BLOCK, 2)))
        coalesce_factor = min(
            coalesce_factor, max(1, n_base_blocks // _MIN_COALESCED_BLOCKS)
        )
        self.count = n_base_blocks // coalesce_factor
        self.tasks = min(self.count, max(2, n_waves * n_cores))
        self.passes_at_once = max(
            2 if n_cells <= _SMALL_TASK_CELLS * n_cores else 1, n_cores // self.tasks
        )

        seed_col = row_seed(key, seed)
        block_no = F.pmod(seed_col, F.lit(n_base_blocks))
        select_cols = [seed_col.alias("row_seed"), *columns, block_no.alias("block_no")]

        def repartition_by_block(
            input_df: DataFrame, block_no: Column, seed_col: Column
        ) -> DataFrame:
            partition_id = F.floor(
                F.floor(block_no / coalesce_factor) * self.tasks / self.count
            ).cast("int")
            return input_df.repartitionById(
                self.tasks, partition_id
            ).sortWithinPartitions(block_no, seed_col)

        if expand:
            partitioned_df = expand(
                repartition_by_block(df, block_no, seed_col)
            ).select(select_cols)
        else:
            partitioned_df = repartition_by_block(
                df.select(select_cols), F.col("block_no"), F.col("row_seed")
            )
        self.rdd = _kept(
            partitioned_df.mapInArrow(build_pickled_blocks, "block binary").rdd.map(
                lambda row: pickle.loads(row.block)
            )
        )
        if n_waves == 1:
            # Truncate the lineage: it is serialized with every task, which adds noticeable overhead to short passes.
            self.rdd.checkpoint()
        self.rdd.count()

    def __enter__(self) -> Blocks[Block]:
        return self

    def __exit__(self, *_: object) -> None:
        self.rdd.unpersist()

    def summarise(
        self,
        map_fn: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary] = add_parts,
    ) -> Summary:
        """Compute and merge per-block summaries in one pass, using tree aggregation unless there are few tasks."""
        return one_pass(self.rdd, self.tasks, map_fn, merge)

    def regrouped(
        self, regroup_fn: Callable[[Iterator[Block]], Iterator[Block]]
    ) -> AbstractContextManager[Blocks[Block]]:
        """Regroup each partition's blocks with ``regroup_fn``, for algorithms that do not depend on the grouping."""
        if self.count <= self.tasks:
            return nullcontext(self)
        regrouped_blocks = copy.copy(self)
        regrouped_blocks.rdd = _kept(self.rdd.mapPartitions(regroup_fn), _UNPACKED)
        regrouped_blocks.count = regrouped_blocks.rdd.count()
        return regrouped_blocks

    def with_states(
        self, initial: Callable[[Block], State]
    ) -> BlockStates[Block, State]:
        """Initialize per-block state for a long series of short passes."""
        return BlockStates(
            self,
            self.rdd.map(initial),
            RepeatedPass(self.spark.sparkContext),
            _UNPACKED,
        )

    def with_numbered_states(
        self, initial: Callable[[int, Block], State], size: Callable[[Block], int]
    ) -> BlockStates[Block, State]:
        """Initialize per-block state, passing the block's global row offset as the first argument to ``initial``."""
        partition_sizes = self.rdd.mapPartitions(
            lambda blocks: [sum(map(size, blocks))]
        ).collect()
        partition_offsets = list(accumulate(partition_sizes, initial=0))

        def init_states(partition_id: int, blocks: Iterator[Block]) -> Iterator[State]:
            offset = partition_offsets[partition_id]
            for block in blocks:
                yield initial(offset, block)
                offset += size(block)

        return BlockStates(self, self.rdd.mapPartitionsWithIndex(init_states))


class BlockStates(Generic[Block, State]):
    """Context manager for per-block training state, such as row scores.

    States are cached and checkpointed separately from the immutable blocks. Checkpoints limit how many updates Spark
    must recompute after executor loss.
    """

    def __init__(
        self,
        blocks: Blocks[Block],
        states: RDD,
        make_pass: Callable = one_pass,
        level: StorageLevel = _PACKED,
    ):
        self._blocks = blocks
        self._make_pass = make_pass
        self._level = level
        self._updates = 0
        self._outdated: list[RDD] = []
        self._hold(states)

    def __enter__(self) -> BlockStates[Block, State]:
        return self

    def __exit__(self, *_: object) -> None:
        self._outdated.append(self._states)
        self._release_outdated()

    def summarise(
        self,
        map_fn: Callable[[Block, State], Summary],
        merge: Callable[[Summary, Summary], Summary] = add_parts,
    ) -> Summary:
        """Compute a summary from each block and its state, and merge the results in one pass."""
        summary = self._make_pass(
            self._pairs, self._blocks.tasks, partial(_apply_to_pair, map_fn), merge
        )
        self._release_outdated()
        return summary

    def update(self, update_fn: Callable[[Block, State], State]) -> None:
        """Update every state with ``update_fn``. Evaluation is deferred to the next pass unless a checkpoint is due."""
        self._outdated.append(self._states)
        self._hold(
            self._pairs.mapPartitions(
                partial(map_promptly, partial(_apply_to_pair, update_fn))
            )
        )
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._states.checkpoint()
            self._states._jrdd.count()

    def _hold(self, states: RDD) -> None:
        self._states = _kept(states, self._level)
        self._pairs = self._blocks.rdd.zip(self._states)

    def _release_outdated(self) -> None:
        outdated, self._outdated = self._outdated, []
        for states in outdated:
            states.unpersist()


def _kept(rdd: RDD, level: StorageLevel = _PACKED) -> RDD:
    """Persist an RDD with unbatched serialization, so the JVM can zip two such RDDs without a Python round trip."""
    return rdd._reserialize(CPickleSerializer()).persist(level)


def _coalesce_block_batches(
    batches: Iterator[pa.RecordBatch], coalesce_factor: int
) -> Iterator[pa.RecordBatch]:
    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["block_no"].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, sizes)

    for _, block_slices in groupby(
        split_by_block(),
        lambda block_slice: block_slice["block_no"][0].as_py() // coalesce_factor,
    ):
        yield pa.concat_batches(list(block_slices))


def _apply_to_pair(function: Callable, pair: tuple) -> Any:
    return function(*pair)
