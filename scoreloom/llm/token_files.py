"""Store token ids in Arrow stream files as fixed-length sequences, for zero-copy random access during training.

Each file holds one range of document ids. Its documents are concatenated and split into sequences, the last of which
is padded. Each row of a record batch is one sequence:

``input_ids``       fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary
``attention_mask``  fixed-size list of booleans, false for padding
``doc_ids``         ids of the documents that end in this sequence
``doc_ends``        exclusive end offset of each of those documents within the sequence

End offsets are stored because the end id may also occur as an ordinary token. Stream files have no footer, so a
``manifest`` table next to the files records the byte offset of every batch. The manifest is written last and lists only
files from task attempts that Spark accepted, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.llm.arrays import to_binary_array
from scoreloom.llm.storage import (
    create_file,
    open_file,
    qualify_path,
    stored,
    unique_path,
)
from scoreloom.llm.texts import Batches, select_id_and_text, map_batches
from scoreloom.llm.tokens import encode_documents, encoder_of, broadcast_tokenizer

_MANIFEST_SCHEMA = "first_doc_id bigint, file string, n_tokens bigint, n_sequences bigint, batch_offsets array<bigint>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and write them to a new ``folder``, sorted by ``id_col``.

    Returns the manifest, one row per file: ``first_doc_id, file, n_tokens, n_sequences, batch_offsets``, plus the
    file's corpus-wide offsets ``first_token`` and ``first_sequence``. An empty or null text produces only the end id,
    duplicate rows are preserved, and an empty table produces no token files. The texts are range-partitioned in a
    single shuffle, with one file per non-empty partition.
    """
    definition, folder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path
    ), qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[dict]:
        first_batch = next(batches, None)
        if first_batch is not None:
            encoder = encoder_of(definition.value)
            first_doc_id = first_batch["doc_id"][0].as_py()
            id_dtype = (
                np.uint16
                if max(encoder.vocabulary_size - 1, end_id) < 2**16
                else np.uint32
            )
            documents = encode_documents(
                itertools.chain([first_batch], batches), encoder, end_id
            )
            blocks = _iter_fixed_size_blocks(
                documents, sequence_length * batch_sequences
            )
            sequences = (
                _build_sequence_batch(ids.astype(id_dtype), *ends, sequence_length)
                for ids, *ends in blocks
            )
            path = unique_path(folder, f"tokens-{first_doc_id}", ".arrows")
            yield {
                "first_doc_id": [first_doc_id],
                "file": [path.rpartition("/")[2]],
            } | _write_file(path, sequences)

    sorted_df = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    window = Window.orderBy("first_doc_id")
    starts = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - F.col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    return stored(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).withColumns(starts),
        f"{folder}/manifest",
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the end id. Each file is streamed by its own task.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[dict]:
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_file(f"{folder}/{row['file']}") as file:
                yield from _iter_documents(pa.ipc.open_stream(file), row["first_token"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    numbered = manifest.select(
        "file",
        "first_token",
        F.row_number().over(Window.orderBy("first_token")).alias("task"),
    )
    files = numbered.repartitionById(max(manifest.count(), 1), "task")
    return map_batches(
        files,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class SequenceFile:
    """Random access to the sequences of one file, given its ``batch_offsets`` from the manifest.

    ``file[i]`` returns the token ids and attention mask of sequence ``i``. On a mounted file system, both are zero-copy
    views of the memory-mapped file.
    """

    def __init__(self, path: str, batch_offsets: Sequence[int]):
        self._file = open_file(path)
        self._offsets = batch_offsets
        self._schema = pa.ipc.open_stream(self._file).schema
        self._per_batch = self._batch(0).num_rows
        self._length = (
            self._per_batch * (len(batch_offsets) - 1) + self._batch(-1).num_rows
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        batch_idx, row = divmod(range(self._length)[index], self._per_batch)
        batch = self._batch(batch_idx)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def close(self) -> None:
        """Close the file. Previously returned sequences remain valid."""
        self._file.close()

    def _batch(self, batch_idx: int) -> pa.RecordBatch:
        self._file.seek(self._offsets[batch_idx])
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


def _iter_fixed_size_blocks(
    documents: Iterable[tuple[np.ndarray, ...]], size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of up to ``size`` tokens, with the ids and end offsets of the documents that end in each block."""
    ids = np.empty(0, np.uint32)
    doc_ids = np.empty(0, np.int64)
    ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids, offsets in documents:
        doc_ids = np.append(doc_ids, new_doc_ids)
        ends = np.append(ends, len(ids) + offsets[1:])
        ids = np.append(ids, new_ids)
        while len(ids) >= size:
            n_complete = np.searchsorted(ends, size, side="right")
            yield ids[:size], doc_ids[:n_complete], ends[:n_complete]
            ids = ids[size:]
            doc_ids = doc_ids[n_complete:]
            ends = ends[n_complete:] - size
    if len(ids):
        yield ids, doc_ids, ends


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    list_offsets = pa.array(
        np.searchsorted(ends, np.arange(0, len(padded) + 1, length), side="right"),
        pa.int32(),
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(ids), length
        ),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            list_offsets, pa.array((ends - 1) % length + 1, pa.int32())
        ),
    }
    return pa.record_batch(columns)


def _write_file(path: str, batches: Batches) -> dict:
    """Write an Arrow stream one message at a time to record the byte offset of each batch."""
    offsets, n_tokens, n_sequences = [], 0, 0
    with create_file(path) as file:
        for batch in batches:
            if not offsets:
                file.write(batch.schema.serialize())
            offsets.append(file.tell())
            file.write(batch.serialize())
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
        # Arrow's end-of-stream marker: a continuation indicator followed by a zero length.
        file.write(b"\xff\xff\xff\xff\x00\x00\x00\x00")
    return {
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
        "batch_offsets": [offsets],
    }


def _iter_documents(batches: Iterable[pa.RecordBatch], start: int) -> Iterator[dict]:
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        ends = (
            doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
            + doc_ends.flatten().to_numpy()
        )
        offsets = np.append(0, len(pending_ids) + ends)
        ids = np.concatenate([pending_ids, sequences.flatten().to_numpy()], dtype="<u4")
        spans = {"start": start + offsets[:-1], "n_tokens": np.diff(offsets)}
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            **spans,
            "ids": to_binary_array(ids, offsets),
        }
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
