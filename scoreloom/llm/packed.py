"""Pack tables of mostly small integers into compressed blocks to reduce shuffle size.

An n-gram holds a few bytes of information but takes about thirty as a Spark row. Instead, each task sorts its rows,
partitions them by shard, and emits one binary value per shard: delta-encoded, split into byte planes and compressed.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import find_run_offsets
from scoreloom.llm.texts import Batches, map_batches

Columns = Sequence[np.ndarray]

BLOCK_SCHEMA = "shard int, block binary"

# Values at or above this limit are stored separately, so that a few large values do not widen the whole column.
SHORT_LIMIT = 2**16 - 1

# Byte planes contain few real repeats, and accidental matches cost more than they save, so minimize match searching.
_ENTROPY_CODING = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, hash_log=6, min_match=7
)


def pack(keys: Columns, values: Columns = ()) -> bytes:
    """Compress integer columns losslessly. Any row order is preserved, but rows sorted by ``keys`` compress best."""
    parts, restarts = [], np.arange(len(keys[0])) == 0
    for column in keys:
        # Delta-encode each key column, restarting whenever a preceding key column changes. Deltas are much smaller
        # than the base values at restart points, so the two are compressed separately.
        deltas = np.diff(column, prepend=column[:1])
        parts += [column[restarts], deltas[~restarts]]
        restarts |= deltas != 0
    compress = zstandard.ZstdCompressor(compression_params=_ENTROPY_CODING).compress
    return pickle.dumps(
        (len(keys), [_compress_column(part, compress) for part in (*parts, *values)])
    )


def unpack(block: bytes) -> list[np.ndarray]:
    """Decompress a block into its key columns followed by its value columns."""
    n_keys, compressed_parts = pickle.loads(block)
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [_decompress_column(*part, decompress) for part in compressed_parts]
    keys = []
    restarts = np.arange(len(parts[0]) + len(parts[1])) == 0
    for bases, deltas in zip(parts[: 2 * n_keys : 2], parts[1::2]):
        all_deltas = np.zeros(len(restarts), deltas.dtype)
        starts = np.flatnonzero(restarts)
        all_deltas[~restarts] = deltas
        totals = np.cumsum(all_deltas, dtype=deltas.dtype)
        keys.append(
            totals
            + np.repeat(bases - totals[starts], np.diff(starts, append=len(totals)))
        )
        restarts |= all_deltas != 0
    return keys + parts[2 * n_keys :]


def unpack_all(blocks: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Unpack multiple blocks and concatenate each column in block order."""
    return [
        np.concatenate(parts)
        for parts in zip(*(unpack(block.as_py()) for block in blocks))
    ]


def split_by_shard(
    shard_ids: np.ndarray, columns: Columns, order: np.ndarray | None = None
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (shard id, columns) for each non-empty shard, with rows in ``order`` if given, otherwise in input order."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    rows = (
        shard_ids.argsort(kind="stable")
        if order is None
        else order.take(shard_ids.take(order).argsort(kind="stable"))
    )
    bounds = find_run_offsets(shard_ids.take(rows)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield int(shard_ids[rows[start]]), [
            column.take(rows[start:end]) for column in columns
        ]


def pack_by_shard(shard_ids: np.ndarray, keys: Columns, values: Columns) -> dict:
    """Pack the columns into one ``BLOCK_SCHEMA`` row per non-empty shard."""
    packed = {
        shard: pack(part[: len(keys)], part[len(keys) :])
        for shard, part in split_by_shard(shard_ids, [*keys, *values])
    }
    return {"shard": list(packed), "block": list(packed.values())}


def reshard_blocks(blocks: DataFrame, reshard_fn: Callable[..., dict]) -> DataFrame:
    """Unpack each block within its current partition and apply ``reshard_fn`` to its columns.

    ``reshard_fn`` must return new blocks in the format produced by :func:`pack_by_shard`.
    """

    def reshard_partition(batches: Batches) -> Iterable[dict]:
        return (
            reshard_fn(*unpack(block.as_py()))
            for batch in batches
            for block in batch["block"]
        )

    return map_batches(blocks, reshard_partition, BLOCK_SCHEMA)


def sort_key(keys: Columns) -> np.ndarray:
    """Combine the key columns into one order-preserving integer per row. Multi-column keys must be non-negative."""
    if len(keys) == 1:
        return keys[0]
    composite_key = np.zeros(len(keys[0]), np.int64)
    for column in keys:
        ranks = column.astype(np.int64)
        is_overflow = column >= SHORT_LIMIT
        ranks[is_overflow] = (
            SHORT_LIMIT + np.unique_inverse(ranks[is_overflow]).inverse_indices
        )
        bits = int(ranks.max(initial=0)).bit_length()
        if int(composite_key.max(initial=0)).bit_length() + bits > 63:
            composite_key = np.unique_inverse(composite_key).inverse_indices
        composite_key <<= bits
        composite_key |= ranks
    return composite_key


def sum_by_key(
    keys: Columns, values: Columns
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the sorted distinct keys and the per-key sum of each value column."""
    composite_key = sort_key(keys)
    order = np.argsort(composite_key, kind="stable")
    starts = find_run_offsets(composite_key[order])[:-1]
    sums = [np.add.reduceat(column[order], starts, dtype=np.int64) for column in values]
    return [column[order[starts]] for column in keys], sums


def sum_shards(blocks: DataFrame, n_keys: int) -> DataFrame:
    """Group blocks by shard and sum their values by key, returning one block per shard."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        columns = unpack_all(shard["block"])
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "block": [pack(*sum_by_key(columns[:n_keys], columns[n_keys:]))],
            }
        )

    return blocks.groupBy("shard").applyInArrow(aggregate_shard, BLOCK_SCHEMA)


def _compress_column(
    column: np.ndarray, compress: Callable
) -> tuple[str, list[bytes], list[bytes]]:
    """Return the dtype and the compressed byte planes of the values capped at ``SHORT_LIMIT`` and of the overflow.

    The overflow holds the full values of entries at or above the limit.
    """
    values = column.view(f"<u{column.itemsize}")
    capped = values.astype("<u2")
    overflow_idx = np.flatnonzero(values >= SHORT_LIMIT)
    capped[overflow_idx], overflow = SHORT_LIMIT, values.take(overflow_idx)
    return (
        column.dtype.str,
        list(map(compress, _to_byte_planes(capped))),
        list(map(compress, _to_byte_planes(overflow))),
    )


def _decompress_column(
    dtype: str, capped: list[bytes], overflow: list[bytes], decompress: Callable
) -> np.ndarray:
    values = _from_byte_planes(list(map(decompress, capped)), np.dtype("<u2"))
    column = values.astype(dtype)
    if overflow:
        column[np.flatnonzero(values == SHORT_LIMIT)] = _from_byte_planes(
            list(map(decompress, overflow)), column.dtype
        )
    return column


def _to_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split values into byte planes, least significant first, omitting high-order planes that are all zero."""
    n_planes = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 0
    return [
        values.view(np.uint8)[byte :: values.itemsize].copy().tobytes()
        for byte in range(n_planes)
    ]


def _from_byte_planes(planes: list[bytes], dtype: np.dtype) -> np.ndarray:
    column = np.zeros(len(planes[0]) if planes else 0, dtype)
    for byte, plane in enumerate(planes):
        column.view(np.uint8)[byte :: dtype.itemsize] = np.frombuffer(plane, np.uint8)
    return column
