"""Salted joins for skewed data, where a few keys may account for a large fraction of the rows.

Rows with a skewed key are spread across several tasks, and the few matching rows on the other side are replicated to
each. This affects only partitioning, never the result, and does not rely on Spark detecting the skew in a plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime import materialize_lookup_table

# A key gets one salt value per this many rows.
ROWS_PER_COPY = 1_000_000
SALT_COLUMN = "_copy"

# Sampling this many rows per salt value estimates a skewed key's row count to within about 10%.
_SAMPLES_PER_SALT = 100


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup``, which has few rows per key. Supports ``inner`` and ``left``.

    ``sizes`` optionally provides the join keys followed by their row counts; low-count keys may be omitted.
    Otherwise, counts are estimated in one pass over the key columns. Falls back to a plain join if no key is skewed.
    """
    if how not in ("inner", "left"):
        raise ValueError("Partners can only be copied in an inner or a left join.")
    skewed_keys = find_skewed_keys(
        _estimate_key_counts(rows, keys) if sizes is None else sizes
    )
    if skewed_keys.isEmpty():
        return rows.join(lookup, list(keys), how)
    salted, replicated = with_salt(rows, lookup, skewed_keys)
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def find_skewed_keys(sizes: DataFrame) -> DataFrame:
    """Given row counts per key, return the keys that need more than one task and the number of salts for each."""
    *keys, size = sizes.columns
    return sizes.filter(F.col(size) > ROWS_PER_COPY).select(
        *keys, F.ceil(F.col(size) / ROWS_PER_COPY).alias("_copies")
    )


def with_salt(
    rows: DataFrame, lookup: DataFrame, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, replicating ``lookup`` rows per salt for keys in :func:`find_skewed_keys`."""
    keys = skewed_keys.columns[:-1]
    skewed_keys = materialize_lookup_table(skewed_keys)
    n_salts = F.coalesce("_copies", F.lit(1))
    salted = rows.join(skewed_keys, keys, "left").withColumn(
        SALT_COLUMN, F.spark_partition_id() % n_salts
    )
    replicated = lookup.join(skewed_keys, keys, "left").withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("_copies"), replicated.drop("_copies")


def _estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_COPY)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
