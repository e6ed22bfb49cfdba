"""Handing the texts of a table to Python tasks in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.llm.arrays import lengths_to_offsets
from scoreloom.runtime import materialize_lookup_table, settle_worker, ship_package

# Work on a chunk takes many times its size, and is fastest while that fits into the processor's caches.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2048

Batches = Iterator[pa.RecordBatch]


def sanitise_text(column: str) -> Column:
    """A text column in which null is empty and bytes that are not UTF-8 are replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(
    docs: DataFrame, key: str, text: str, **more: Column
) -> DataFrame:
    """The rows that have an id, as ``doc_id``, ``text`` and any ``more`` columns."""
    named = {"doc_id": F.col(key).cast("bigint"), "text": sanitise_text(text), **more}
    return docs.select(*(column.alias(name) for name, column in named.items())).where(
        "doc_id IS NOT NULL"
    )


def map_batches(
    df: DataFrame, work: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields its results as dictionaries of columns."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def task(batches: Batches) -> Batches:
        settle_worker()
        for columns in work(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(task, struct)


def map_texts(
    df: DataFrame,
    of_chunk: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply a function to all :func:`chunks` of a table, where they lie."""
    return map_batches(
        df,
        lambda batches: map(of_chunk, iter_chunks(batches, max_rows=max_rows)),
        schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Batches:
    """Cut batches between rows, so that each chunk holds at most ``max_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        bounds = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        first = 0
        while first < batch.num_rows:
            fitting = (
                np.searchsorted(bounds, bounds[first] + max_bytes, side="right")
                - 1
                - first
            )
            rows = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(first, rows)
            first += rows


def sample_per_label(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``doc_id, text, label, draw`` for at most ``size`` documents of each label in ``labels (doc_id, label)``.

    Those whose ids have the lowest hashes are taken, and ``draw`` counts them from 1. Each label's count tells which
    hashes have a chance, so only about twice ``size`` ids are ranked however frequent it is, and no other text moves.
    """
    ticket = F.xxhash64("doc_id") / 2.0**64 + 0.5
    counted = labels.select("doc_id", "label").join(
        materialize_lookup_table(labels.groupBy("label").count()), "label"
    )
    shortlist = (
        counted.where(ticket * F.col("count") < 2 * size + 100).drop("count").distinct()
    )
    ranked = shortlist.withColumn(
        "draw",
        F.row_number().over(Window.partitionBy("label").orderBy(ticket, "doc_id")),
    )
    return texts.select("doc_id", "text").join(
        materialize_lookup_table(ranked.where(F.col("draw") <= size)), "doc_id"
    )


def limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Each label's first draws of a :func:`sample_per_label`, as long as their whole texts fit into ``max_bytes``."""
    size = F.octet_length("text")
    so_far = F.sum(size).over(Window.partitionBy("label").orderBy("draw"))
    return (
        sample.where(size <= max_bytes)
        .withColumn("fits", so_far <= max_bytes)
        .where("fits")
        .drop("fits")
    )
