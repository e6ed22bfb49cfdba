"""Custom aggregations with matrix or histogram state, for which Spark SQL has no aggregate function."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime import settle_worker, ship_package

Summary = TypeVar("Summary")

# Approximate limit on the number of summaries merged by a single task or by the driver.
MERGE_FAN_IN = 32


def summarise(
    df: DataFrame,
    summarise_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = operator.add,
) -> Summary | None:
    """Summarise each Arrow batch within its partition and tree-reduce the results. Return ``None`` for empty input.

    The rows are read once and never shuffled. ``summarise_batch`` must access the columns of ``df`` by position.
    """

    def merge_and_serialise(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for first in summaries:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            summarise_batch(batch) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["summary"]
        )

    ship_package(df.sparkSession)
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    partials_df = positional_df.mapInArrow(summarise_partition, "summary binary")
    n_partitions = partials_df.rdd.getNumPartitions()
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        # A deterministic merge order keeps floating-point sums reproducible across runs.
        repartitioned_df = partials_df.withColumn(
            "task", F.spark_partition_id()
        ).repartition(n_partitions, "task")
        partials_df = repartitioned_df.sortWithinPartitions("task").mapInArrow(
            merge_partials, "summary binary"
        )
    summaries = [pickle.loads(row.summary) for row in partials_df.collect()]
    return reduce(merge, summaries) if summaries else None
