"""Read tables as streams, and append or upsert streams into result tables.

Every query processes the available files and then stops. Its checkpoint is stored in the job's output directory, so
rerunning the job with that directory resumes where it left off. A table and its checkpoint must stay in sync: to
reprocess from scratch, use a new output directory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.runtime import (
    cached,
    collect_at_most,
    glob_paths,
    path_exists,
    create_small_dataframe,
)
from scoreloom.sources.output import Output
from scoreloom.sources.tables import DataSource, resolve_table_path

MAX_BYTES_PER_BATCH = 64 * 2**30
BATCHES_PER_SNAPSHOT = 32
_MAX_PARTITIONS_PER_BATCH = 100_000

Transform = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession, data: DataSource, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a table's existing and new Parquet files as a stream with an explicit schema."""
    parent_dir, _, basename = (
        resolve_table_path(spark, data, table).rstrip("/").rpartition("/")
    )
    reader = spark.readStream.schema(
        ", ".join(f"{column} {data_type}" for column, data_type in column_types.items())
    )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        f"{parent_dir or '.'}/{{{basename}}}"
    )


def append(stream_df: DataFrame, output: Output, table: str) -> DataFrame:
    """Append the stream to a table with exactly-once semantics, and return that table."""
    _run(
        stream_df.writeStream.format("parquet").option("path", output.path(table)),
        output,
        table,
    )
    return _read_existing_table(stream_df, output.path(table))


def upsert(
    stream_df: DataFrame,
    compute_changes: Transform,
    merge_rows: Transform,
    partition_column: str,
    output: Output,
    table: str,
) -> DataFrame:
    """Merge each micro-batch into a partitioned Parquet table, and return that table.

    ``compute_changes`` transforms a batch into rows with the table's schema. These are unioned with the existing rows
    of the affected partitions, and ``merge_rows`` reduces them to one row per key. The result is fully staged before
    any partition is overwritten. Retries are idempotent: a batch replayed after a failure reuses its staged rows and
    only repeats the overwrite, so no changes are lost or applied twice.
    """
    spark = output.spark
    table_path = output.path(table)
    staging_dir = output.path(f"staging/{table}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_batch_path = f"{staging_dir}/batch={batch_id}"
        changes_df = compute_changes(batch_df)
        if not (
            path_exists(spark, staged_batch_path)
            and path_exists(spark, f"{staging_dir}/_SUCCESS")
        ):
            with cached(changes_df):
                affected_partitions = collect_at_most(
                    changes_df.select(partition_column).distinct(),
                    _MAX_PARTITIONS_PER_BATCH,
                    "partitions",
                )
                if not affected_partitions:
                    return
                existing_df = _read_existing_table(changes_df, table_path).filter(
                    F.col(partition_column).isin(
                        [row[0] for row in affected_partitions]
                    )
                )
                merged_df = merge_rows(changes_df.unionByName(existing_df)).withColumn(
                    "batch", F.lit(batch_id)
                )
                merged_df.write.option("partitionOverwriteMode", "static").parquet(
                    staging_dir, "overwrite", "batch"
                )
        staged_df = _read_existing_table(changes_df, staged_batch_path).hint(
            "rebalance", partition_column
        )
        staged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            table_path, "overwrite", partition_column
        )

    _run(stream_df.writeStream.foreachBatch(process_batch), output, table)
    return _read_existing_table(
        compute_changes(create_small_dataframe(spark, [], stream_df.schema)), table_path
    )


def upsert_with_changelog(
    stream_df: DataFrame,
    compute_changes: Transform,
    deduplicate: Transform,
    output: Output,
    table: str,
) -> DataFrame:
    """Merge-on-read variant of :func:`upsert` for large tables that get small updates and are deduplicated by key.

    Each batch only appends its own deduplicated rows under ``changes``. Every ``BATCHES_PER_SNAPSHOT`` batches, these
    are compacted into a new directory under ``snapshots``. The table is the result of applying ``deduplicate`` to the
    latest snapshot and subsequent changes; older directories are never read again. Rows written twice are
    deduplicated on read, so replaying a batch is idempotent.
    """
    spark = output.spark
    table_path = output.path(table)
    empty_df = compute_changes(create_small_dataframe(spark, [], stream_df.schema))

    def list_committed_batch_ids(subdir: str) -> list[int]:
        success_markers = glob_paths(spark, f"{table_path}/{subdir}/*/_SUCCESS")
        return sorted(int(marker.split("/")[-2]) for marker in success_markers)

    def list_active_paths() -> list[str]:
        latest_snapshot_ids = list_committed_batch_ids("snapshots")[-1:]
        uncompacted_ids = [
            batch_id
            for batch_id in list_committed_batch_ids("changes")
            if [batch_id] > latest_snapshot_ids
        ]
        return [f"{table_path}/snapshots/{n}" for n in latest_snapshot_ids] + [
            f"{table_path}/changes/{n}" for n in uncompacted_ids
        ]

    def read_deduplicated(paths: list[str]) -> DataFrame:
        return (
            deduplicate(spark.read.schema(empty_df.schema).parquet(*paths))
            if paths
            else empty_df
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not path_exists(spark, f"{table_path}/changes/{batch_id}/_SUCCESS"):
            compute_changes(batch_df).write.parquet(
                f"{table_path}/changes/{batch_id}", "append"
            )
        if len(paths := list_active_paths()) > BATCHES_PER_SNAPSHOT:
            read_deduplicated(paths).write.parquet(
                f"{table_path}/snapshots/{batch_id}", "append"
            )

    _run(stream_df.writeStream.foreachBatch(process_batch), output, table)
    return read_deduplicated(list_active_paths())


def _run(writer: DataStreamWriter, output: Output, table: str) -> None:
    checkpointed_writer = writer.option(
        "checkpointLocation", output.path(f"progress/{table}")
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def _read_existing_table(reference_df: DataFrame, path: str) -> DataFrame:
    spark = reference_df.sparkSession
    if not path_exists(spark, path):
        return create_small_dataframe(spark, [], reference_df.schema)
    return (
        spark.read.schema(reference_df.schema)
        .parquet(path)
        .select(reference_df.columns)
    )
