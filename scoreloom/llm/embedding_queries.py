"""Jobs that apply the vector operators to the ``embeddings`` table (``vec_id``, ``embedding``, ``label``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.vectors import from_matrix, to_matrix
from scoreloom.llm.hard_negatives import mine_hard_negatives
from scoreloom.llm.neighbours import find_nearest_neighbours
from scoreloom.llm.texts import Batches, map_batches
from scoreloom.llm.whitening import WhiteningModel, fit_whitening
from scoreloom.sources.tables import DataSource, load

# DuckDB SQL equivalent of embedding_neighbours.
EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def embedding_neighbours(
    spark: SparkSession,
    data: DataSource,
    every: int = 20,
    k: int = 20,
    measure: str = "inner_product",
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each row whose id is a multiple of ``every``, excluding self-matches."""
    embeddings = load(spark, data, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings, k, measure
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def whitened_embeddings(
    spark: SparkSession, data: DataSource, components: int | None = None
) -> DataFrame:
    """Whiten embeddings into uncorrelated, unit-variance components, keeping the first ``components`` (default all)."""
    embeddings = load(spark, data, "embeddings")
    return (
        fit_whitening(embeddings, components=components)
        .transform(embeddings)
        .select("vec_id", "whitened")
    )


def hard_negative_triples(
    spark: SparkSession, data: DataSource, every: int = 50
) -> DataFrame:
    """Mine training triples for rows whose id is a multiple of ``every``: five positives with three negatives each."""
    embeddings = load(spark, data, "embeddings")
    return mine_hard_negatives(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings
    )


def whitening_report(df: DataFrame, components: int) -> DataFrame:
    """Whiten integer embeddings and return one row per ``vec_id`` and one-based ``component``, with audit metrics.

    ``n`` is the number of fitted vectors. ``deviation`` is ``n`` squared times the vector's squared distance from the
    mean, as an exact integer, or null on 64-bit overflow. ``explained`` is the component's explained variance ratio,
    and ``identity_error`` measures how far the covariance of the ``whitened`` values is from the identity matrix.
    """
    model = fit_whitening(df, components=components)

    def whiten_batches(batches: Batches) -> Iterator[dict]:
        for valid_batch in filter(
            len, (batch.filter(model.accepts(batch["embedding"])) for batch in batches)
        ):
            vectors = to_matrix(valid_batch["embedding"])
            values = from_matrix(model.whiten(vectors))
            yield {
                "vec_id": valid_batch["vec_id"],
                "deviation": _compute_deviations(model, vectors),
                "whitened": values,
            }

    embeddings = df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    whitened = map_batches(
        embeddings,
        whiten_batches,
        "vec_id bigint, deviation bigint, whitened array<double>",
    )
    return (
        whitened.select("vec_id", "deviation", F.posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.count).cast("bigint").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.lit(model.explained.tolist())
            .cast("array<double>")[F.col("pos")]
            .alias("explained"),
            F.lit(model.identity_error(df)).cast("double").alias("identity_error"),
        )
    )


def _compute_deviations(model: WhiteningModel, vectors: np.ndarray) -> pa.Array:
    """Return each vector's squared distance from the mean times ``model.count ** 2``, or null on int64 overflow.

    Arithmetic modulo 2**64 is exact for results that fit, and a floating-point estimate detects those that overflow.
    """
    sums = np.array([total % 2**64 for total in model.sums], np.uint64)
    wrapped = (
        np.square(vectors.astype(np.uint64) * np.uint64(model.count) - sums)
        .sum(axis=1)
        .view(np.int64)
    )
    estimate = np.square(model.count * model.centre(vectors)).sum(axis=1)
    return pa.array(wrapped, mask=(wrapped < 0) | (estimate > 1.5 * 2**63))


JOBS = (embedding_neighbours, whitened_embeddings, hard_negative_triples)
