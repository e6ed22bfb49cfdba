"""Queries that run the corpus operators on the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.exact_duplicates import find_exact_duplicates
from scoreloom.llm.html_text import extract_main_text
from scoreloom.llm.kneser_ney import cross_fit_trigram_model
from scoreloom.llm.language import identify_languages
from scoreloom.llm.licenses import scan_licenses
from scoreloom.llm.near_duplicates import find_near_duplicates
from scoreloom.llm.packing import assemble_sequences, pack_pieces
from scoreloom.llm.quality import classify_quality
from scoreloom.llm.selection import filter_by_ids
from scoreloom.llm.storage import new_folder
from scoreloom.llm.token_files import read_documents, write_token_files
from scoreloom.llm.tokens import tokenize_into_chunks
from scoreloom.llm.toxicity import fit_toxicity_model
from scoreloom.runtime import spread
from scoreloom.sources.tables import DataSource, load

SEQUENCE_TOKENS = 4096

# DuckDB SQL equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(body) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY body)
"""


def quality_by_perplexity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Classify each document by its perplexity under a model trained on other documents labelled as high quality."""
    docs = _texts(spark, data, "documents")
    trusted_docs = filter_by_ids(
        docs, load(spark, data, "labels").filter("quality = 1")
    )
    return classify_quality(docs, cross_fit_trigram_model(trusted_docs))


def toxicity_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are ``held_out`` from training for evaluation."""
    docs = _texts(spark, data, "documents")
    held_out = _in_fold(0, of=5)
    scored = fit_toxicity_model(
        docs, load(spark, data, "labels").filter(~held_out)
    ).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_windows"
    )


def token_file_digests(
    spark: SparkSession,
    data: DataSource,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, read them back and return each document's offset, token count and checksum."""
    output_path = output_dir or new_folder(spark, "tokens")
    tokenizer_path = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(
        load(spark, data, "documents"), output_path, tokenizer_path, end_id=2
    )
    return read_documents(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to a fifth of an item's words."""
    return find_contamination(
        _texts(spark, data, "documents"), load(spark, data, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    return find_near_duplicates(_texts(spark, data, "documents"), threshold=0.85)


def license_matches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the common licenses found in each document, with their positions."""
    return scan_licenses(_texts(spark, data, "documents"))


def exact_duplicate_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's exact-duplicate group."""
    return find_exact_duplicates(load(spark, data, "documents"))


def page_main_texts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_texts(spark, data, "pages"))


def language_predictions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = _texts(spark, data, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.withColumn("lang", F.when(~held_out, F.col("lang")))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_sequences(
    spark: SparkSession, data: DataSource, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into as few sequences as possible and return each piece's placement."""
    return build_packing_plan(_texts(spark, data, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's placement in 4,096-token sequences, with a checksum of its token ids."""
    pieces = _tokenize_into_pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the token id sequences for a plan from :func:`build_packing_plan`."""
    return assemble_sequences(plan, _tokenize_into_pieces(docs, tokenizer_dir))


JOBS = (
    quality_by_perplexity,
    toxicity_scores,
    token_file_digests,
    benchmark_contamination,
    near_duplicate_groups,
    license_matches,
    exact_duplicate_groups,
    page_main_texts,
    language_predictions,
    packed_sequences,
)


def _texts(spark: SparkSession, data: DataSource, table: str) -> DataFrame:
    return spread(load(spark, data, table))


def _tokenize_into_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_chunks(
        docs,
        _tokenizer(tokenizer_dir, "word_bpe_49k.json"),
        end_id=1,
        max_tokens=SEQUENCE_TOKENS,
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    """Return a vocabulary file's path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
