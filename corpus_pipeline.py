"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages but the last
filter ``docs`` without modifying rows, preserving any extra columns. Rows with a null ``doc_id`` are dropped, and empty
input produces empty output. Null text is treated as an empty string, and text is never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.exact_duplicates import find_exact_duplicates
from scoreloom.llm.language import identify_languages
from scoreloom.llm.near_duplicates import find_near_duplicates
from scoreloom.llm.queries import build_packing_plan, build_training_sequences
from scoreloom.llm.selection import deduplicate_by_id, exclude_ids
from scoreloom.llm.storage import new_folder, scratch_space, stored
from scoreloom.runtime import build_session, log, spread
from scoreloom.sources.tables import load

# Shorter benchmark items, such as "Yes.", are too common to be evidence of contamination.
MIN_ITEM_WORDS = 3


def drop_rejected_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language identification on rows with a ``lang``, then drop texts that match no language or have no letters.

    Duplicate rows are kept or dropped together. If no row has a ``lang``, log a warning and skip language filtering.
    """
    if (
        "lang" not in docs.columns
        or docs.filter("doc_id IS NOT NULL AND lang IS NOT NULL").isEmpty()
    ):
        log.warning(
            "No document has a lang to learn from, so none is dropped for its language."
        )
        return docs.filter("doc_id IS NOT NULL")
    return exclude_ids(docs, identify_languages(spread(docs)).filter("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest ID.

    Empty texts count as duplicates of each other. Duplicate rows are reduced to one.
    """
    return deduplicate_by_id(
        exclude_ids(docs, find_exact_duplicates(docs).filter("NOT kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a five-word shingle similarity of 0.8 and keep the smallest ID in each cluster.

    Texts with no words never match and are kept. Duplicate rows are kept or dropped together.
    """
    return exclude_ids(
        docs, find_near_duplicates(spread(docs), threshold=0.8).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table.

    Items of one or two words are ignored. Texts with no words never match and are kept. Duplicate rows are kept or
    dropped together.
    """
    contamination_df = find_contamination(
        spread(docs), load(spark, sf_dir, "benchmark")
    )
    return exclude_ids(
        docs,
        contamination_df.filter(
            f"exists(matches, item -> item.words >= {MIN_ITEM_WORDS})"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4,096 tokens.

    Empty text yields one chunk containing the EOS token. Duplicate rows are each packed, and ties are broken by ID.
    """
    return build_packing_plan(spread(docs))


PIPELINE_STAGES = [
    ("language_id", drop_rejected_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written to Parquet under the stage name and read back, so losing an executor recomputes at
    most part of one stage. Intermediate tables are deleted after each stage. The packed token IDs are then written to
    the ``sequences`` table. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_space(spark):
            stage_input_df, docs = docs, stored(
                stage(spark, docs, sf_dir), f"{base_dir}/{name}"
            )
    stored(
        build_training_sequences(spread(stage_input_df), docs), f"{base_dir}/sequences"
    )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables, options.output)
