"""Cluster near-duplicates with MinHash LSH, using odd sketches to filter candidates before any text is shuffled.

1. Compute each document's band keys, odd sketch and shingle set digest in a single pass.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Compare the sketches of representatives that share a band. Those that may reach the threshold form candidate
   clusters.
4. Shuffle only the texts in candidate clusters, once, and verify their matches on the full shingle sets.
   An exact bound on the symmetric difference first prunes pairs that are slightly below the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import sketches
from scoreloom.llm.linking import link_within_groups
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import iter_chunks, select_id_and_text, map_texts
from scoreloom.operators.joins import salted_join
from scoreloom.runtime import broadcast_if_small, get_shuffle_partitions

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, n_bytes bigint, digest binary, bands array<bigint>, sketch binary"
_BYTES_PER_WEIGHT = 4096
# A shuffle hash join avoids a sort but cannot spill, so use it only when the bucket count per partition is small.
_MAX_HASHED_BUCKETS = 500_000


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    key: str = "doc_id",
    text: str = "text",
    block_documents: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true for that id.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents match if the Jaccard
    similarity of their sets is at least ``threshold``. The false negative rate exactly at the threshold is about one in
    a million, and there are no false positives. A text without words matches nothing. Duplicate input rows are
    preserved.

    Each task compares about ``block_documents`` documents at a time, or fewer if they are longer than 4 kB. Larger
    buckets and candidate clusters are tiled rather than truncated, so this setting does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_id_and_text(docs, key, text)
    signatures = stored(
        map_texts(
            texts,
            partial(
                _compute_signatures,
                shingle_words,
                *sketches.choose_lsh_bands(threshold),
            ),
            _SIGNATURE_SCHEMA,
        )
    )

    min_doc_id = F.expr("min(doc_id) FILTER (WHERE n_shingles > 0) AS first_copy")
    duplicates = stored(
        signatures.groupBy("digest")
        .agg(min_doc_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    rows = salted_join(
        signatures,
        duplicates.drop("copies"),
        ["digest"],
        "left",
        duplicates.drop("first_copy"),
    )
    rows = rows.withColumn("representative", F.coalesce("first_copy", "doc_id"))
    representatives = rows.filter("doc_id = representative AND n_shingles > 0")

    sketch_test = partial(_make_sketch_predicate, threshold)
    clusters = link_within_groups(
        _find_candidate_buckets(representatives), sketch_test, block_documents
    )
    jaccard_test = partial(_make_jaccard_predicate, threshold, shingle_words)
    components = link_within_groups(
        _join_texts(clusters, signatures, texts), jaccard_test, block_documents
    )

    key_counts = duplicates.selectExpr("first_copy AS representative", "copies")
    labelled = salted_join(
        rows,
        components.toDF("representative", "component"),
        ["representative"],
        "left",
        key_counts,
    )
    result = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, representative) AS component_id"
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _compute_signatures(
    shingle_words: int, bands: int, rows: int, chunk: pa.RecordBatch
) -> dict:
    sets = sketches.shingle_sets(chunk["text"], shingle_words)
    samples = sketches.minhash_samples(sets)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "n_bytes": pc.binary_length(chunk["text"]),
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "bands": list(sketches.band_keys(samples, bands, rows)),
        "sketch": [sketch.tobytes() for sketch in sketches.odd_sketches(samples)],
    }


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that hold more than one document.

    Most buckets are singletons, so sketches are joined only after filtering.
    """
    members = representatives.select("doc_id", F.explode("bands").alias("group"))
    buckets = stored(
        members.groupBy("group").count().filter("count > 1").select("group")
    )
    use_hash_join = buckets.count() <= _MAX_HASHED_BUCKETS * get_shuffle_partitions(
        buckets.sparkSession
    )
    candidates = members.join(
        buckets.hint("shuffle_hash") if use_hash_join else buckets, "group", "left_semi"
    )
    return stored(
        candidates.join(
            representatives.selectExpr("doc_id", "sketch", "1 AS weight"), "doc_id"
        )
    )


def _join_texts(
    clusters: DataFrame, signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    weight = F.ceil(F.col("n_bytes") / _BYTES_PER_WEIGHT).alias("weight")
    members = clusters.toDF("doc_id", "group").join(
        signatures.select("doc_id", "sketch", weight), "doc_id"
    )
    return stored(
        texts.join(
            broadcast_if_small(members.dropDuplicates(["doc_id"]), clusters.count()),
            "doc_id",
        )
    )


def _make_sketch_predicate(
    threshold: float, members: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    bitmaps = np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint64).reshape(
        len(members), -1
    )
    lower_bound = sketches.similarity_lower_bound(threshold)
    return (
        lambda left, right: sketches.estimate_jaccard(bitmaps[left], bitmaps[right])
        >= lower_bound
    )


def _make_jaccard_predicate(
    threshold: float, width: int, members: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    may_be_similar = _make_sketch_predicate(threshold, members)
    cutoff = Fraction(str(threshold))
    sets = [
        s
        for chunk in iter_chunks(members.to_batches())
        for s in sketches.shingle_sets(chunk["text"], width)
    ]
    sizes = np.array(list(map(len, sets)))
    bitmaps = sketches.parity_bitmaps(sets)

    def passes_difference_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1)
        return hamming_distance * (1 + threshold) <= (sizes[left] + sizes[right]) * (
            1 - threshold + 1e-9
        )

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = _intersection_size(left, right)
        return overlap > 0 and cutoff.denominator * overlap >= cutoff.numerator * (
            len(left) + len(right) - overlap
        )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = may_be_similar(left, right)
        mask[mask] = passes_difference_bound(left[mask], right[mask])
        mask[mask] = [
            is_match(sets[a], sets[b])
            for a, b in zip(left[mask].tolist(), right[mask].tolist())
        ]
        return mask

    return are_similar


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(left) and int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )
