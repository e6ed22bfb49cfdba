"""Read raw text files as a table of numbered lines: ``(batch_id, file_name, line_no, line_text)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.ordering import with_rank, with_presorted_rank
from scoreloom.runtime import checkpoint, materialize_lookup_table


def read_lines(
    spark: SparkSession, path: str, pattern: str = "*", batch_per_folder: bool = False
) -> DataFrame:
    """Read and number the lines of a file, or of all files under a directory whose names match ``pattern``.

    Each file is one batch, or each directory if ``batch_per_folder`` is set. Batch IDs follow path order, and the
    ``path`` column is retained. Large files are read in parallel without a shuffle: each input split numbers its
    own lines, offset by the line counts of the preceding splits.
    """
    lines = spark.read.text(
        path, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    batch_key = (
        F.regexp_replace("path", "/[^/]*$", "") if batch_per_folder else F.col("path")
    )
    # Checkpoint to keep read_order stable: Spark may pack splits into tasks differently on each scan.
    lines = checkpoint(lines.withColumn("batch", batch_key))
    batches = with_rank(lines.select("batch").distinct(), ["batch"]).select(
        "batch", F.col("rank").alias("batch_id")
    )
    numbered_df = with_presorted_rank(
        lines, ["path"], "split_start", "read_order"
    ).join(materialize_lookup_table(batches), "batch")
    return numbered_df.selectExpr(
        "batch_id", "file_name", "rank AS line_no", "line_text", "path"
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, without the rejection metadata columns."""
    return parsed_df.filter("reason IS NULL").drop(
        "file_name", "path", "line_text", "reason"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number, raw text and rejection reason."""
    source_cols = [
        name
        for name in ("batch_id", "path", "file_name", "line_no")
        if name in parsed_df.columns
    ]
    return parsed_df.filter("reason IS NOT NULL").select(
        *source_cols, "line_text", "reason"
    )
