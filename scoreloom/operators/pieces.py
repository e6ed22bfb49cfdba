"""Apply a model that is too large to broadcast, where each row needs only one bounded shard of it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scoreloom.operators.joins import SALT_COLUMN, find_skewed_keys, with_salt
from scoreloom.runtime import ship_package

# Takes the records of one model shard and returns a function that maps a batch of input rows to its updated columns.
Loader = Callable[[pa.Table], Callable[[pa.RecordBatch], dict[str, pa.Array]]]


def apply_by_piece(
    rows: DataFrame, parts: DataFrame, keys: Sequence[str], load: Loader
) -> DataFrame:
    """Transform ``rows`` with the model shard that matches their ``keys``; unmatched rows are returned unchanged.

    ``parts`` stores each shard as a bounded number of records. Both sides are shuffled once. Skewed keys are salted
    and their shards replicated to spread the rows across tasks. Input rows are streamed rather than buffered.

    Use empty arrays rather than nulls as placeholders: the time to send consecutive null arrays to Python is
    quadratic in their number.
    """
    ship_package(rows.sparkSession)
    keyed_rows = rows.select(_hash_keys(keys), F.struct("*").alias("row"))
    keyed_parts = parts.select(_hash_keys(keys), F.struct("*").alias("part"))
    salted_rows, replicated_parts = with_salt(
        keyed_rows, keyed_parts, find_skewed_keys(keyed_rows.groupBy("piece").count())
    )
    union_df = salted_rows.unionByName(replicated_parts, allowMissingColumns=True)
    tagged_df = union_df.select(
        F.xxhash64("piece", SALT_COLUMN).alias("meeting"),
        F.isnull("part").alias("is_row"),
        "part",
        "row",
    )
    schema = StructType(
        [
            StructField(field.name, field.dataType, True, field.metadata)
            for field in rows.schema
        ]
    )
    sorted_df = tagged_df.repartition("meeting").sortWithinPartitions(
        "meeting", "is_row"
    )
    wrapped_df = sorted_df.select(
        "meeting", "is_row", _wrap_struct_in_array("part"), _wrap_struct_in_array("row")
    )
    return wrapped_df.mapInArrow(partial(_apply_in_task, load), schema)


def _wrap_struct_in_array(name: str) -> Column:
    """Wrap a struct in an array, empty if the struct is null, so its nested arrays are not serialised as nulls."""
    return F.when(F.isnotnull(name), F.array(name)).otherwise(F.array()).alias(name)


def _hash_keys(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash the string representation of the keys.
    return F.xxhash64(*keys, F.struct(*keys).cast("string")).alias("piece")


def _apply_in_task(
    load: Loader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_keys = batch["meeting"].to_numpy()
            row_flags = batch["is_row"].to_numpy(zero_copy_only=False)
            boundaries = (
                np.flatnonzero(
                    (group_keys[1:] != group_keys[:-1])
                    | (row_flags[1:] != row_flags[:-1])
                )
                + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    shard_cache: dict[int, list[pa.RecordBatch]] = {}
    for (group_key, is_row), chunks in groupby(
        split_batches(),
        lambda chunk: (chunk["meeting"][0].as_py(), chunk["is_row"][0].as_py()),
    ):
        group_batches = (
            pa.RecordBatch.from_struct_array(
                chunk["row" if is_row else "part"].flatten()
            )
            for chunk in chunks
        )
        if not is_row:
            shard_cache = {group_key: list(group_batches)}
            continue
        transform = (
            load(pa.Table.from_batches(shard_cache[group_key]))
            if group_key in shard_cache
            else lambda batch: {}
        )
        for batch in group_batches:
            output_columns = dict(zip(batch.schema.names, batch.columns)) | transform(
                batch
            )
            yield pa.RecordBatch.from_arrays(
                list(output_columns.values()), schema=_to_nullable_schema(batch.schema)
            )


def _to_nullable_schema(schema: pa.Schema) -> pa.Schema:
    return pa.schema(field.with_nullable(True) for field in schema)
