"""Distributed ranks and running sums that avoid moving a whole table or group into a single partition.

A standard window function sorts each group in a single task. Here, the sort order is first split into buckets. The
window runs within each bucket and the totals of the preceding buckets are added as an offset, so the only per-group
sort is over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.runtime import (
    checkpoint,
    materialize_lookup_table,
    get_shuffle_partitions,
)

Order = Sequence[str | Column]

_PARTITION_KEYS = ["_group", "_bucket"]
_BUCKET_WINDOW = "PARTITION BY _group ORDER BY _bucket"
_PRECEDING_BUCKETS_WINDOW = (
    f"{_BUCKET_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_ALL_BUCKETS_WINDOW = (
    f"{_BUCKET_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def running_sums(
    df: DataFrame,
    order: Order,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    following: str | None = None,
) -> DataFrame:
    """Add ``<name>_so_far`` (including the current row) and ``<name>_total`` for each entry of ``sums``.

    ``order`` must be unique within each group. ``bucket`` must be deterministic and non-decreasing in that order.
    If it is omitted, rows are range partitioned, then checkpointed because Spark resamples the range bounds on every
    evaluation. ``following`` names an ascending column whose value in the next row (``lead``) is added as
    ``next_<following>``.
    """
    if bucket is None:
        partitioned = checkpoint(
            df.repartitionByRange(*by, *order).withColumn(
                "_bucket", F.spark_partition_id()
            )
        )
        rows = _with_partition_keys(partitioned, by)
        offsets = materialize_lookup_table(_offsets(rows, sums, following))
        # There are only as many buckets as tasks, so hash partitioning would give some tasks several and others none.
        rows = rows.repartitionById(get_shuffle_partitions(df.sparkSession), "_bucket")
    else:
        rows = _with_partition_keys(df.withColumn("_bucket", F.struct(bucket)), by)
        offsets = _offsets(rows, sums, following)

    window = Window.partitionBy(*_PARTITION_KEYS).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    output_columns = []
    for name, value in sums.items():
        output_columns.append(
            (F.col(f"_{name}_before") + F.sum(value).over(running_window)).alias(
                f"{name}_so_far"
            )
        )
        output_columns.append(f"{name}_total")
    if following:
        output_columns.append(
            F.coalesce(F.lead(following).over(window), "_next_first").alias(
                f"next_{following}"
            )
        )
    return rows.join(offsets, _PARTITION_KEYS).select(*df.columns, *output_columns)


def with_rank(
    df: DataFrame, order: Order, by: Sequence[str] = (), bucket: Column | None = None
) -> DataFrame:
    """Add each row's 1-based ``rank`` in its group and the ``group_size``. See :func:`running_sums` for arguments."""
    if bucket is not None:
        counted = running_sums(df, order, {"row": F.lit(1)}, by, bucket)
        return counted.withColumnsRenamed(
            {"row_so_far": "rank", "row_total": "group_size"}
        )

    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    rows = checkpoint(
        sorted_df.withColumns(
            {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    return with_presorted_rank(rows, by, "_task", "_row").drop("_task", "_row")


def with_presorted_rank(
    df: DataFrame, by: Sequence[str], bucket: str, row_id: str
) -> DataFrame:
    """Rank like :func:`with_rank` without a shuffle. ``row_id`` must be consecutive in each ``bucket`` of a group."""
    rows = _with_partition_keys(df.withColumn("_bucket", F.col(bucket)), by)
    offsets = (
        rows.groupBy(*_PARTITION_KEYS)
        .agg(F.count("*").alias("n"), F.max(row_id).alias("last_row"))
        .selectExpr(
            *_PARTITION_KEYS,
            f"sum(n) OVER ({_BUCKET_WINDOW}) - last_row AS _offset",
            f"sum(n) OVER ({_ALL_BUCKETS_WINDOW}) AS group_size",
        )
    )
    rank = (F.col(row_id) + F.col("_offset")).alias("rank")
    return rows.join(materialize_lookup_table(offsets), _PARTITION_KEYS).select(
        *df.columns, rank, "group_size"
    )


def sort_positions(df: DataFrame, column: str | int, key: str) -> DataFrame:
    """Add a 1-based ``sort_position`` by ``column`` (name or index), ascending with nulls last; ``key`` breaks ties."""
    name = df.columns[column] if isinstance(column, int) else column
    return (
        with_rank(df, [F.asc_nulls_last(name), key])
        .withColumnRenamed("rank", "sort_position")
        .drop("group_size")
    )


def select_best_per_group(
    df: DataFrame, by: Sequence[str], cost: Column, tie_order: Order
) -> DataFrame:
    """Return one row per group: the first by ``tie_order`` among those whose ``cost`` is within 1 of the minimum.

    Callers express the cost in units of their tolerance, so that floating-point summation order cannot decide
    between equally good candidates.
    """
    window = Window.partitionBy(*by)
    # Spark applies the rank limit within each partition, so only each partition's top candidates are shuffled.
    cost_rank = F.dense_rank().over(window.orderBy(F.rint("_cost")))
    candidates = (
        df.withColumn("_cost", cost).withColumn("_tier", cost_rank).filter("_tier <= 3")
    )
    tied = candidates.withColumn("_least", F.min("_cost").over(window)).filter(
        "_cost <= _least + 1"
    )
    best = tied.withColumn(
        "_place", F.row_number().over(window.orderBy(*tie_order))
    ).filter("_place = 1")
    return best.select(*df.columns)


def _with_partition_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Wrap the group keys in a ``_group`` struct, which makes joins on them null-safe."""
    return df.withColumn("_group", F.struct(*by) if by else F.lit(0))


def _offsets(
    rows: DataFrame, sums: Mapping[str, Column], following: str | None
) -> DataFrame:
    """For each bucket, compute the sums of preceding buckets, the group totals and the next bucket's first value."""
    agg_exprs = [F.sum(value).alias(f"_{name}") for name, value in sums.items()]
    window_exprs = []
    for name in sums:
        window_exprs.append(
            f"coalesce(sum(_{name}) OVER ({_PRECEDING_BUCKETS_WINDOW}), 0) AS _{name}_before"
        )
        window_exprs.append(
            f"sum(_{name}) OVER ({_ALL_BUCKETS_WINDOW}) AS {name}_total"
        )
    if following:
        agg_exprs.append(F.min(following).alias("_first"))
        window_exprs.append(f"lead(_first) OVER ({_BUCKET_WINDOW}) AS _next_first")
    return (
        rows.groupBy(*_PARTITION_KEYS)
        .agg(*agg_exprs)
        .selectExpr(*_PARTITION_KEYS, *window_exprs)
    )
