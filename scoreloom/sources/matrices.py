"""Parse labelled vectors from paired files: one vector per line in ``x_<split>.txt``, labels in ``y_<split>.txt``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.text import parse_number_row
from scoreloom.functions.vectors import is_complete_vector
from scoreloom.operators.ordering import with_rank

MATRIX_FILES = ("x_train.txt", "y_train.txt", "x_test.txt", "y_test.txt")

_LINES_PER_BUCKET = 16_384
_SPLIT_KEY = ["batch_id", "split_name"]


def parse_matrix_lines(
    lines: DataFrame, n_features: int, labels: Collection[int]
) -> DataFrame:
    """Parse each non-blank line into ``numbers``, with its ``row_no`` and a rejection ``reason`` if it is invalid."""
    data_df = lines.filter(
        F.col("file_name").isin(*MATRIX_FILES) & F.col("line_text").rlike(r"[^ \t]")
    )
    is_vector_file = F.col("file_name").startswith("x")
    is_valid_label = is_complete_vector("numbers", 1) & F.floor(
        F.get("numbers", 0)
    ).isin(*labels)
    reason = F.when(
        is_vector_file & ~is_complete_vector("numbers", n_features),
        f"not {n_features} finite numbers",
    ).when(~is_vector_file & ~is_valid_label, "not a known label")
    parsed_df = data_df.withColumn("numbers", parse_number_row("line_text")).withColumn(
        "reason", reason
    )
    # Keep the raw text only for rejected lines, since it is twice the size of the parsed values.
    pruned_df = parsed_df.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )
    numbered_df = with_rank(
        pruned_df,
        ["line_no"],
        ["batch_id", "file_name"],
        F.floor(F.col("line_no") / _LINES_PER_BUCKET),
    )
    return numbered_df.withColumnsRenamed(
        {"rank": "row_no", "group_size": "file_rows"}
    ).withColumn("split_name", F.regexp_extract("file_name", r"_(.*)\.", 1))


def pair_matrix_lines(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join vectors to labels by row number, returning the labelled rows and the rejected lines with their ``reason``.

    If the two files have different row counts, they may be misaligned, so all of their lines are rejected.
    """

    def select_by_prefix(prefix: str) -> DataFrame:
        line = F.struct(
            *(name for name in parsed_df.columns if name not in (*_SPLIT_KEY, "row_no"))
        )
        return parsed_df.filter(F.col("file_name").startswith(prefix)).select(
            *_SPLIT_KEY, "row_no", line.alias(prefix)
        )

    pairs = select_by_prefix("x").join(
        select_by_prefix("y"), [*_SPLIT_KEY, "row_no"], "full"
    )
    row_counts_match = F.col("x.file_rows").eqNullSafe(F.col("y.file_rows"))
    is_accepted = row_counts_match & F.isnull("x.reason") & F.isnull("y.reason")
    accepted_df = pairs.filter(is_accepted).selectExpr(
        *_SPLIT_KEY, "row_no", "int(y.numbers[0]) AS label", "x.numbers AS features"
    )

    rejected_df = pairs.filter(~is_accepted).select(
        "batch_id",
        row_counts_match.alias("lengths_agree"),
        F.inline(F.array_compact(F.array("x", "y"))),
    )
    reason = F.when(
        ~F.col("lengths_agree"), "vector and label files differ in length"
    ).otherwise(F.coalesce("reason", F.lit("its partner line is unreadable")))
    return accepted_df, rejected_df.withColumn("reason", reason)
