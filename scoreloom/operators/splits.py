"""Exact-size holdout and k-fold splits that are reproducible across clusters.

Rows are ordered by a seeded hash of their unique key. When a split is a contiguous range of that order, only the
boundary hashes are computed and rows are assigned by comparison, which avoids shuffling them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.randomness import shuffle_hash
from scoreloom.functions.sql import array_literal
from scoreloom.operators.ordering import with_rank
from scoreloom.runtime import collect_at_most, get_shuffle_partitions

DEFAULT_SEED = 42
MAX_CLASSES = 1_000

_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3
_HASH_UPPER_BOUND = "g"


def exact_fraction_of(total: int, share: float) -> Fraction:
    """Return ``share * total`` without floating-point error, so that 30% of 10 rows is exactly 3."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie from 0 to 1, not {share}.")
    return Fraction(share).limit_denominator(1_000_000) * total


def holdout(
    df: DataFrame, key: str, share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: ``valid`` for the first ``ceil(share * n)`` rows in hash order, ``train`` for the rest."""
    return _with_split_name(
        df,
        exact_sample_condition(
            df, key, lambda n: math.ceil(exact_fraction_of(n, share)), seed
        ),
    )


def grouped_holdout(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply a separate :func:`holdout` split within each group. Supports any number of groups."""
    ratio = exact_fraction_of(1, share)
    is_validation = (F.col("rank") - 1) * ratio.denominator < F.col(
        "group_size"
    ) * ratio.numerator
    return _with_split_name(with_shuffled_rank(df, key, seed, by), is_validation).drop(
        "rank", "group_size"
    )


def stratified_holdout(
    df: DataFrame,
    key: str,
    label: str,
    share: float = 0.2,
    seed: int = DEFAULT_SEED,
    classes: Sequence | None = None,
) -> DataFrame:
    """Apply a :func:`holdout` split that preserves class proportions.

    Validation rows are allocated by the largest remainder method, with ties going to the lower class index. Passing
    ``classes`` saves a pass over the table. Rows that match no class are assigned to ``train``.
    """
    classes = class_labels(df, label) if classes is None else list(classes)
    if not classes:
        return _with_split_name(df, F.lit(False))

    def allocate_quotas(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(sizes.values())
        n_validation = math.ceil(exact_fraction_of(total, share))
        base_quotas = {
            stratum: n_validation * size // total for stratum, size in sizes.items()
        }
        by_remainder = sorted(
            sizes,
            key=lambda stratum: (-(n_validation * sizes[stratum] % total), stratum),
        )
        rounded_up = by_remainder[: n_validation - sum(base_quotas.values())]
        return {
            stratum: [base_quotas[stratum] + (stratum in rounded_up)]
            for stratum in sizes
        }

    stratum = class_index(label, classes)
    row_hash = shuffle_hash(key, seed)
    boundaries = find_hash_boundaries(
        df.filter(stratum >= 0), row_hash, stratum, allocate_quotas
    )
    boundary = F.get(
        F.lit([boundaries.get(index, [""])[0] for index in range(len(classes))]),
        stratum,
    )
    return _with_split_name(df, row_hash < boundary)


def kfold(
    df: DataFrame, key: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` from contiguous ranges of the hash order; the first ``n mod folds`` folds get one extra row."""
    return df.withColumn("fold", fold_number(df, key, folds, seed))


def fold_number(
    df: DataFrame,
    key: str,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    stratum: Column | None = None,
) -> Column:
    """Return the :func:`kfold` fold expression. It needs only the key, so it also works on projections of ``df``.

    With a ``stratum`` such as :func:`class_index`, each stratum is split into folds separately.
    """
    _check_folds(folds)

    def get_fold_offsets(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            s: [i * (n // folds) + min(i, n % folds) for i in range(1, folds)]
            for s, n in sizes.items()
        }

    row_hash, stratum = shuffle_hash(key, seed), (
        F.lit(0) if stratum is None else stratum
    )
    boundaries = find_hash_boundaries(df, row_hash, stratum, get_fold_offsets)
    by_stratum = [
        boundaries.get(stratum_id, [""] * (folds - 1))
        for stratum_id in range(max(boundaries, default=0) + 1)
    ]
    return sum(
        (row_hash >= F.expr(array_literal(boundary))[stratum]).cast("int")
        for boundary in zip(*by_stratum)
    )


def stratified_kfold(
    df: DataFrame, key: str, label: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` by assigning each class's rows round-robin in hash order, preserving class proportions."""
    _check_folds(folds)
    ranked_df = with_shuffled_rank(df, key, seed, [label])
    return ranked_df.withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop(
        "rank", "group_size"
    )


def with_shuffled_rank(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``rank`` in hash order within its group, and the ``group_size``."""
    prefix_len = math.ceil(math.log(8 * get_shuffle_partitions(df.sparkSession), 16))
    hashed_df = df.withColumn("_hash", shuffle_hash(key, seed))
    return with_rank(
        hashed_df, ["_hash", key], by, bucket=F.substring("_hash", 1, prefix_len)
    ).drop("_hash")


def exact_sample_condition(
    df: DataFrame,
    key: str,
    get_sample_size: Callable[[int], int],
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate that matches exactly the first ``get_sample_size(n)`` of the ``n`` rows in hash order."""
    row_hash = shuffle_hash(key, seed)
    boundaries = find_hash_boundaries(
        df,
        row_hash,
        F.lit(0),
        lambda sizes: {s: [get_sample_size(n)] for s, n in sizes.items()},
    )
    return row_hash < boundaries.get(0, [""])[0]


def class_labels(df: DataFrame, label: str) -> list:
    """Return the distinct non-null values of the label column in ascending order."""
    labels_df = df.select(label).filter(F.col(label).isNotNull()).distinct()
    return sorted(
        row[0] for row in collect_at_most(labels_df, MAX_CLASSES, f"classes in {label}")
    )


def class_index(label: str, classes: Sequence) -> Column:
    """Return the 0-based index of a row's label in ``classes``, or -1 if it is not found."""
    return F.array_position(F.lit(list(classes)), F.col(label)).cast("int") - 1


def find_hash_boundaries(
    df: DataFrame,
    row_hash: Column,
    stratum: Column,
    get_target_counts: Callable[[Mapping[int, int]], Mapping[int, list[int]]],
) -> dict[int, list[str]]:
    """Find boundary strings with exactly the target number of hashes below them, for a small number of strata.

    ``get_target_counts`` maps stratum sizes to those targets. Each pass extends the hash prefix by three digits and
    counts only under prefixes that contain a boundary, so it returns at most 4,096 rows per boundary.
    """
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("hash"))
    parent_len, prefix_len = 0, _DIGITS_PER_PASS
    counts = _count_by_prefix(hashes_df, parent_len, prefix_len)
    sizes = {
        stratum_id: sum(prefix_counts.values())
        for (stratum_id, _), prefix_counts in counts.items()
    }
    target_counts = get_target_counts(sizes)
    boundaries = {
        stratum_id: [_HASH_UPPER_BOUND] * len(targets)
        for stratum_id, targets in target_counts.items()
    }
    searches = [
        (s, i, "", n)
        for s, targets in target_counts.items()
        for i, n in enumerate(targets)
        if n < sizes[s]
    ]
    while searches:
        next_searches, max_bucket_size = [], 0
        for stratum_id, index, parent, remaining in searches:
            prefixes, bucket_sizes = zip(*sorted(counts[stratum_id, parent].items()))
            bucket_index = int(
                np.searchsorted(np.cumsum(bucket_sizes), remaining, side="right")
            )
            boundaries[stratum_id][index] = prefixes[bucket_index]
            remaining -= sum(bucket_sizes[:bucket_index])
            if remaining and prefix_len < _HASH_DIGITS:
                next_searches.append(
                    (stratum_id, index, prefixes[bucket_index], remaining)
                )
                max_bucket_size = max(max_bucket_size, bucket_sizes[bucket_index])
        searches = next_searches
        if searches:
            parent_len = prefix_len
            prefix_len = (
                _HASH_DIGITS
                if max_bucket_size <= 16**_DIGITS_PER_PASS
                else prefix_len + _DIGITS_PER_PASS
            )
            pending_prefixes = [
                f"{stratum_id}:{prefix}" for stratum_id, _, prefix, _ in searches
            ]
            matches_prefix = F.concat_ws(
                ":", "stratum", F.substring("hash", 1, parent_len)
            ).isin(pending_prefixes)
            counts = _count_by_prefix(
                hashes_df.filter(matches_prefix), parent_len, prefix_len
            )
    return boundaries


def _count_by_prefix(
    hashes_df: DataFrame, parent_len: int, prefix_len: int
) -> dict[tuple[int, str], dict[str, int]]:
    """Count rows by hash prefix of ``prefix_len`` digits, keyed by stratum and the first ``parent_len`` digits."""
    table = (
        hashes_df.groupBy("stratum", F.substring("hash", 1, prefix_len).alias("prefix"))
        .count()
        .toArrow()
    )
    counts = defaultdict(dict)
    for stratum_id, prefix, n_rows in zip(*table.to_pydict().values()):
        counts[stratum_id, prefix[:parent_len]][prefix] = n_rows
    return counts


def _with_split_name(df: DataFrame, is_validation: Column) -> DataFrame:
    return df.withColumn(
        "split_name", F.when(is_validation, "valid").otherwise("train")
    )


def _check_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
