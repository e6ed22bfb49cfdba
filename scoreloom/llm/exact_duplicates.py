"""Exact deduplication using an extendible hash index (Fagin et al., 1979) with bucket files on shared storage.

A directory maps the leading bits of a text's hash key to a bucket. Each bucket's key range is owned by one task, which
merges new texts into it. Key collisions are resolved by chaining and comparing the text bytes. An oversized bucket
splits on its next bit, and the directory doubles when a bucket's local depth exceeds the global depth.

Files are immutable. An insert writes new files for the affected buckets and then a new directory, so failed tasks
cannot corrupt the index, and new batches can be deduplicated incrementally without shuffling previously indexed data.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.storage import (
    create_file,
    new_folder,
    open_file,
    qualify_path,
    stored,
    unique_path,
)
from scoreloom.llm.texts import (
    Batches,
    iter_chunks,
    select_id_and_text,
    map_batches,
    map_texts,
)
from scoreloom.operators.joins import salted_join
from scoreloom.runtime import (
    collect_at_most,
    get_shuffle_partitions,
    create_small_dataframe,
)

KEY_BITS = 62
MAX_DEPTH = 22

_MAX_COMBINER_BYTES = 32 * 2**20
_ENTRY_OVERHEAD = 256
_ENTRY_SCHEMA = (
    "key bigint, digest binary, body binary, keep_id bigint, group_size bigint"
)
_BUCKET_SCHEMA = "prefix bigint, depth int, file string"


class IndexEntry(NamedTuple):
    """A distinct text, with the maximum id and row count of its duplicate group."""

    key: int
    digest: bytes
    body: bytes
    keep_id: int
    group_size: int


class Bucket(NamedTuple):
    """A hash bucket for keys whose first ``depth`` bits equal ``prefix``. ``file`` stores its entries, if any."""

    prefix: int = 0
    depth: int = 0
    file: str | None = None

    def span(self, bits: int = KEY_BITS) -> range:
        """Return the range of integers of width ``bits`` that start with this bucket's prefix."""
        return range(
            self.prefix << (bits - self.depth), (self.prefix + 1) << (bits - self.depth)
        )

    def split(self, depth: int) -> list[Bucket]:
        """Return the child buckets at ``depth``, or just this bucket if it is already at least that deep."""
        depth = max(depth, self.depth)
        return [Bucket(prefix, depth, self.file) for prefix in self.span(depth)]


class BucketDirectory:
    """Constant-time key-to-bucket lookup table with ``2 ** depth`` slots. Multiple slots may point to one bucket."""

    def __init__(self, buckets: Iterable[Bucket]):
        self.buckets = sorted(buckets, key=attrgetter("depth", "prefix"))
        self.depth, self._slots = 0, np.zeros(1, np.int32)
        for bucket_idx, bucket in enumerate(self.buckets):
            while self.depth < bucket.depth:
                self.depth, self._slots = self.depth + 1, np.repeat(self._slots, 2)
            self._slots[bucket.span(self.depth)] = bucket_idx

    def number_of(self, key: int) -> int:
        """Return the index in ``buckets`` of the bucket that covers ``key``."""
        return int(self._slots[key >> (KEY_BITS - self.depth)])


@dataclass(frozen=True)
class HashIndex:
    """A snapshot of the index stored in ``folder``. Version 0 is empty, and each :meth:`insert` creates a new version.

    Buckets split when their text exceeds ``bucket_bytes``, which bounds task memory. A key is the first ``hash_bits``
    bits of the text's SHA-256; fewer bits give longer collision chains but the same results. All versions must use the
    same ``hash_bits``.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    bucket_bytes: int = 32 * 2**20
    hash_bits: int = KEY_BITS

    def buckets(self) -> list[Bucket]:
        """Return this version's buckets, which together cover the entire key space."""
        if not self.version:
            return [Bucket()]
        return _collect_buckets(
            self.spark.read.schema(_BUCKET_SCHEMA).parquet(
                f"{self.folder}/directory-{self.version}"
            )
        )

    def insert(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> HashIndex:
        """Insert all rows and return the new version. Duplicates are combined map-side before the shuffle."""
        spark = self.spark
        n_partitions = get_shuffle_partitions(self.spark)
        existing_buckets = set(self.buckets())
        # Pre-split the buckets so that every task owns a key range.
        depth = min(math.ceil(math.log2(n_partitions)), MAX_DEPTH)
        directory = BucketDirectory(
            child for bucket in existing_buckets for child in bucket.split(depth)
        )
        broadcast_directory = spark.sparkContext.broadcast(directory)

        route = partial(_route_entries, broadcast_directory, self.hash_bits)
        new_entries = map_batches(
            select_id_and_text(docs, key, text), route, f"owner int, {_ENTRY_SCHEMA}"
        )
        split_markers = [
            (i,)
            for i, bucket in enumerate(directory.buckets)
            if bucket.file and bucket not in existing_buckets
        ]
        merge_input = new_entries.unionByName(
            create_small_dataframe(spark, split_markers, "owner int"),
            allowMissingColumns=True,
        )
        partitioned = merge_input.repartitionById(
            2**depth, "owner"
        ).sortWithinPartitions("owner", "key")
        merge = partial(
            _merge_ranges,
            broadcast_directory,
            qualify_path(self.spark, self.folder),
            self.bucket_bytes,
        )
        written_buckets = _collect_buckets(
            stored(map_batches(partitioned, merge, _BUCKET_SCHEMA))
        )

        replaced_indices = {
            directory.number_of(bucket.span().start) for bucket in written_buckets
        }
        unchanged_buckets = [
            bucket
            for i, bucket in enumerate(directory.buckets)
            if i not in replaced_indices
        ]
        directory_df = create_small_dataframe(
            spark, unchanged_buckets + written_buckets, _BUCKET_SCHEMA
        )
        directory_df.write.parquet(f"{self.folder}/directory-{self.version + 1}")
        return replace(self, version=self.version + 1)

    def entries(self) -> DataFrame:
        """Return a DataFrame with one row per :class:`IndexEntry`."""
        paths = [
            f"{self.folder}/{bucket.file}" for bucket in self.buckets() if bucket.file
        ]
        return (
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], _ENTRY_SCHEMA)
        )

    def look_up(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

        ``keep_id``, ``group_size`` and ``kept`` are null for texts not in the index. The join key is the digest, so no
        text is shuffled. Very large duplicate groups are salted across tasks to avoid skew.
        """

        def compute_digests(chunk: pa.RecordBatch) -> dict:
            return {
                "doc_id": chunk["doc_id"],
                "digest": [
                    hashlib.sha256(body).digest() for body in _normalise_texts(chunk)
                ],
            }

        doc_digests = map_texts(
            select_id_and_text(docs, key, text),
            compute_digests,
            "doc_id bigint, digest binary",
        )
        entries = self.entries().select("digest", "keep_id", "group_size")
        joined = salted_join(
            doc_digests, entries, ["digest"], "left", entries.drop("keep_id")
        )
        joined = joined.withColumn("text_sha256", F.lower(F.hex("digest")))
        return joined.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )


def find_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the largest id in each group as kept.

    Builds a :class:`HashIndex` in ``folder`` (by default a new folder on shared storage) and returns the result of
    :meth:`~HashIndex.look_up` for every row. Null and empty texts form one group. Duplicate rows count towards
    ``group_size`` and are preserved in the output.
    """
    index = HashIndex(
        docs.sparkSession, folder or new_folder(docs.sparkSession, "hash-index")
    )
    return index.insert(docs, key, text).look_up(docs, key, text)


def _collect_buckets(df: DataFrame) -> list[Bucket]:
    return [Bucket(*row) for row in collect_at_most(df, 2**MAX_DEPTH, "buckets")]


def _normalise_texts(chunk: pa.RecordBatch) -> list[bytes]:
    """Return each text as lowercased bytes. Only ASCII A to Z are affected."""
    return [body.lower() for body in chunk["text"].cast(pa.binary()).to_pylist()]


def _records_to_columns(records: list[NamedTuple]) -> dict:
    return dict(zip(records[0]._fields, zip(*records)))


def _route_entries(
    directory: Broadcast, hash_bits: int, batches: Batches
) -> Iterator[dict]:
    for groups in _pre_aggregate(batches):
        entries = []
        for body, (keep_id, group_size) in groups.items():
            digest = hashlib.sha256(body).digest()
            key = int.from_bytes(digest) >> (256 - hash_bits) << (KEY_BITS - hash_bits)
            entries.append(IndexEntry(key, digest, body, keep_id, group_size))
        for start in range(0, len(entries), 1024):
            batch = entries[start : start + 1024]
            yield {
                "owner": [directory.value.number_of(entry.key) for entry in batch]
            } | _records_to_columns(batch)


def _pre_aggregate(batches: Batches) -> Iterator[dict[bytes, tuple[int, int]]]:
    """Aggregate the maximum id and row count per text within a task, flushing when the buffer exceeds its limit."""
    groups, buffered_bytes = {}, 0
    for chunk in iter_chunks(batches):
        for doc_id, body in zip(chunk["doc_id"].to_pylist(), _normalise_texts(chunk)):
            keep_id, group_size = groups.get(body, (doc_id, 0))
            groups[body] = max(keep_id, doc_id), group_size + 1
            buffered_bytes += 0 if group_size else len(body) + _ENTRY_OVERHEAD
        if buffered_bytes > _MAX_COMBINER_BYTES:
            yield groups
            groups, buffered_bytes = {}, 0
    yield groups


def _merge_ranges(
    directory: Broadcast, folder: str, bucket_bytes: int, batches: Batches
) -> Iterator[dict]:
    """For each key range owned by this task, stream a sorted merge of existing and new entries into new buckets."""
    for bucket_idx, rows in itertools.groupby(_rows(batches), itemgetter(0)):
        bucket = directory.value.buckets[bucket_idx]
        new_entries = (IndexEntry(*row[1:]) for row in rows if row[1] is not None)
        entries = heapq.merge(
            _read_bucket(folder, bucket), new_entries, key=attrgetter("key")
        )
        chains = (
            _merge_duplicate_entries(key_group)
            for _, key_group in itertools.groupby(entries, attrgetter("key"))
        )
        yield _records_to_columns(
            [
                _write_bucket(folder, *part)
                for part in _split_oversized_bucket(bucket, chains, bucket_bytes)
            ]
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _merge_duplicate_entries(entries: Iterable[IndexEntry]) -> list[IndexEntry]:
    """Merge entries with the same key into a collision chain with one entry per distinct text."""
    chain: list[IndexEntry] = []
    for entry in entries:
        for i, existing in enumerate(chain):
            if existing.body == entry.body:
                keep_id = max(existing.keep_id, entry.keep_id)
                group_size = existing.group_size + entry.group_size
                chain[i] = existing._replace(keep_id=keep_id, group_size=group_size)
                break
            if existing.digest == entry.digest:
                raise ValueError(
                    f"Documents {existing.keep_id} and {entry.keep_id} differ but have the same SHA-256."
                )
        else:
            chain.append(entry)
    return chain


def _split_oversized_bucket(
    parent: Bucket, chains: Iterator[list[IndexEntry]], capacity: int
) -> Iterator[tuple[Bucket, list]]:
    """Split a bucket until each child fits ``capacity`` or holds one chain, buffering only one bucket's worth."""

    def estimate_bytes(entries: list[IndexEntry]) -> int:
        return sum(len(entry.body) + _ENTRY_OVERHEAD for entry in entries)

    def should_split() -> bool:
        return (
            buffered_bytes > capacity and len(buffer) > 1 and bucket.depth < MAX_DEPTH
        )

    pending, buffer, buffered_bytes = [parent], [], 0
    while pending:
        bucket = pending.pop()
        end_key = bucket.span().stop
        while (
            not should_split()
            and (not buffer or buffer[-1][0].key < end_key)
            and (chain := next(chains, None))
        ):
            buffer.append(chain)
            buffered_bytes += estimate_bytes(chain)
        n_in_range = bisect_left(
            buffer, end_key, key=lambda buffered_chain: buffered_chain[0].key
        )
        if n_in_range == len(buffer) and should_split():
            pending.extend(reversed(bucket.split(bucket.depth + 1)))
        else:
            entries = list(itertools.chain.from_iterable(buffer[:n_in_range]))
            buffer, buffered_bytes = buffer[
                n_in_range:
            ], buffered_bytes - estimate_bytes(entries)
            yield bucket, entries


def _read_bucket(folder: str, bucket: Bucket) -> Iterator[IndexEntry]:
    """Yield a bucket's entries, filtered by key range because a newly split bucket still shares its parent's file."""
    if bucket.file:
        key_range = bucket.span()
        with open_file(f"{folder}/{bucket.file}") as file:
            yield from (
                IndexEntry(*row)
                for row in _rows(pq.ParquetFile(file).iter_batches(1024))
                if row[0] in key_range
            )


def _write_bucket(folder: str, bucket: Bucket, entries: list[IndexEntry]) -> Bucket:
    if not entries:
        return bucket._replace(file=None)
    relative_path = unique_path(
        "buckets", f"{bucket.depth}-{bucket.prefix}", ".parquet"
    )
    with create_file(f"{folder}/{relative_path}") as file:
        pq.write_table(
            pa.table(_records_to_columns(entries)),
            file,
            compression="zstd",
            use_dictionary=False,
        )
    return bucket._replace(file=relative_path)
