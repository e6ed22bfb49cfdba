"""Searching all rows of a table of vectors for a set of queries, tile by tile.

The queries are dealt into groups of bounded size and the rows into shares, both by a hash of their id, so no label and
no group of copies can make a tile heavy. A task holds one group while one share streams past it in blocks, and gives
each query's best few. Those short lists are then merged. Groups take turns in waves, so the shuffle never holds more
than two copies of the rows, and no vector passes through the driver.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from scoreloom.llm.storage import new_folder, stored
from scoreloom.runtime import settle_worker, ship_package, get_shuffle_partitions

GROUP_BYTES = 64 * 2**20
BLOCK_ROWS = 2048
# A strip of this many queries times a block is what is held as a dense matrix of scores.
QUERIES_PER_STRIP = 128
_GROUPS_PER_WAVE = 2
_CELLS_PER_CHUNK = 2**17


def has_finite_entries(vector: str) -> Column:
    """Whether a vector is present and holds no null, NaN or infinity. An empty one does."""
    # Looking for an absent value gives null when the array holds a null, and NaN sorts above infinity.
    is_finite = ~F.array_contains(vector, -math.inf) & (
        F.coalesce(F.array_max(vector), F.lit(0)) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def to_padded_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    """A column of vectors as the rows of a matrix. Shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def limit_duplicate_rows(matrix: np.ndarray, count: int) -> np.ndarray:
    """The rows of a matrix that have fewer than ``count`` equal rows before them."""
    rows = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    order = np.argsort(rows, kind="stable")
    return np.sort(
        order[concat_ranges(0, np.diff(find_run_offsets(rows[order]))) < count]
    )


def pair_sums(
    term: Callable,
    left: np.ndarray,
    right: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """For pairs of rows, the sum of ``term`` over their dimensions. Equal rows give equal sums wherever they lie."""
    sums = np.empty(len(pairs[0]), left.dtype)
    step = 1 + _CELLS_PER_CHUNK // (1 + left.shape[1])
    for start in range(0, len(sums), step):
        chunk = slice(start, start + step)
        sums[chunk] = term(
            left.take(pairs[0][chunk], axis=0), right.take(pairs[1][chunk], axis=0)
        ).sum(axis=1)
    return sums


class TopKLists:
    """For each of some lists, the ``length`` highest scores so far with their ids; smaller ids win ties."""

    def __init__(self, lists: int, length: int, lowest: np.generic):
        self.scores = np.full((lists, length), lowest)
        self.ids = np.zeros((lists, length), np.int64)
        self.sizes = np.zeros(lists, np.intp)
        self.length = length

    @property
    def floors(self) -> np.ndarray:
        """The least score that can still enter each list."""
        return self.scores[:, -1]

    def offer(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Enter candidates, none of which was offered to its list before."""
        floors = self.floors[lists]
        has_room = self.sizes[lists] < self.length
        enters = (
            has_room
            | (scores > floors)
            | ((scores == floors) & (ids < self.ids[lists, -1]))
        )
        touched = np.unique(lists[enters])
        held = touched.repeat(self.sizes[touched]), concat_ranges(
            0, self.sizes[touched]
        )
        lists = np.append(held[0], lists[enters])
        ids = np.append(self.ids[held], ids[enters])
        scores = np.append(self.scores[held], scores[enters])
        order = np.lexsort((ids, -scores, lists))
        counts = np.diff(find_run_offsets(lists[order]))
        places = concat_ranges(0, counts)
        kept = order[places < self.length]
        places = places[places < self.length]
        self.ids[lists[kept], places], self.scores[lists[kept], places] = (
            ids[kept],
            scores[kept],
        )
        self.sizes[touched] = np.minimum(counts, self.length)


# Takes a tile's queries and its blocks of rows, and gives the same number of consecutive lists for each query.
TileSearch = Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], TopKLists]


class Tiling(NamedTuple):
    """How many ``groups`` of queries and ``shares`` of rows there are, and the ``width`` of the longest vector."""

    groups: int
    shares: int
    width: int

    @classmethod
    def of(cls, queries: DataFrame, rows: DataFrame, hits_per_query: int) -> Tiling:
        """Measure both tables in one pass."""
        n_queries, n_rows, width = (
            _union_queries_and_rows(queries, rows)
            .agg(
                F.count_if("is_query"),
                F.count_if(~F.col("is_query")),
                F.greatest(F.max(F.size("vector")), F.lit(1)),
            )
            .first()
        )
        groups = max(
            1, math.ceil(n_queries * 16 * (width + hits_per_query) / GROUP_BYTES)
        )
        tasks = max(
            get_shuffle_partitions(rows.sparkSession),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        # A share that is smaller than a group would spend more on receiving its queries than on its own rows.
        shares = min(tasks, math.ceil(n_rows / max(BLOCK_ROWS, 2 * n_queries / groups)))
        return cls(groups, max(1, shares), width)

    def search(
        self,
        queries: DataFrame,
        rows: DataFrame,
        in_tile: TileSearch,
        length: int,
        score: str,
    ) -> DataFrame:
        """``(id, list_no, ids, scores)``: each query's lists that are not empty, best first, with scores of a type.

        Both tables have an ``id`` and a ``vector``. Rows that have a ``label`` reach a tile in the order of that.
        """
        ship_package(rows.sparkSession)
        folder = new_folder(rows.sparkSession, "search")
        schema = f"id bigint, list_no bigint, ids array<bigint>, scores array<{score}>"
        order = [
            F.desc("is_query"),
            *(["label"] if "label" in rows.columns else []),
            "id",
        ]
        for first in range(0, self.groups, _GROUPS_PER_WAVE):
            groups = min(_GROUPS_PER_WAVE, self.groups - first)
            group = f"(pmod(xxhash64(id), {self.groups}) - {first})"
            share = f"pmod(hash(id), {self.shares})"
            of_query = (
                f"sequence({group} * {self.shares}, ({group} + 1) * {self.shares} - 1)"
            )
            of_row = f"sequence({share}, {groups * self.shares - 1}, {self.shares})"
            both = _union_queries_and_rows(
                queries.filter(f"{group} BETWEEN 0 AND {groups - 1}"), rows
            )
            copies = both.withColumn(
                "tile", F.expr(f"explode(if(is_query, {of_query}, {of_row}))")
            )
            tiles = copies.repartitionById(
                groups * self.shares, F.col("tile").cast("int")
            ).sortWithinPartitions(order)
            lists = tiles.mapInArrow(partial(_search_tile, in_tile), schema)
            by_query = lists.repartition("id").sortWithinPartitions("id", "list_no")
            stored(
                by_query.mapInArrow(partial(_merge_top_k, length), schema),
                f"{folder}/wave-{first}",
            )
        return rows.sparkSession.read.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )


def _union_queries_and_rows(queries: DataFrame, rows: DataFrame) -> DataFrame:
    marked = queries.withColumn("is_query", F.lit(True))
    return marked.unionByName(
        rows.withColumn("is_query", F.lit(False)), allowMissingColumns=True
    )


def _search_tile(
    in_tile: TileSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    queries = None
    for is_query, blocks in groupby(
        _iter_distinct_blocks(batches), lambda block: block["is_query"][0].as_py()
    ):
        if is_query:
            queries = pa.concat_batches(list(blocks))
        elif queries is not None:
            best = in_tile(queries, blocks)
            filled = np.flatnonzero(best.sizes)
            held = (segment_ids(best.sizes), concat_ranges(0, best.sizes))
            query, list_no = np.divmod(filled, len(best.sizes) // len(queries))
            as_lists = partial(
                pa.ListArray.from_arrays, lengths_to_offsets(best.sizes[filled])
            )
            ids = as_lists(best.ids[held])
            scores = as_lists(best.scores[held])
            yield pa.record_batch(
                {
                    "id": queries["id"].take(query),
                    "list_no": list_no,
                    "ids": ids,
                    "scores": scores,
                }
            )


def _iter_distinct_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Blocks of queries and then blocks of rows, without the repeats of a row, which follow it directly."""
    last = None
    for batch in filter(len, batches):
        sides = batch["is_query"].to_numpy(zero_copy_only=False)
        ids = batch["id"].to_numpy()
        firsts = find_run_offsets(sides, ids)[int(last == (sides[0], ids[0])) : -1]
        last = sides[-1], ids[-1]
        for of_side in (firsts[sides[firsts]], firsts[~sides[firsts]]):
            yield from (
                batch.take(of_side[start : start + BLOCK_ROWS])
                for start in range(0, len(of_side), BLOCK_ROWS)
            )


def _merge_top_k(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted lists that the tiles have for a query. A heap holds their heads, so only the best are read."""

    def merged(parts: list[dict]) -> dict:
        ranked = (
            zip((-score for score in part["scores"]), part["ids"]) for part in parts
        )
        best = list(islice(heapq.merge(*ranked), length))
        return parts[0] | {
            "ids": [own_id for _, own_id in best],
            "scores": [-negated for negated, _ in best],
        }

    settle_worker()
    unfinished = []
    for batch in filter(len, batches):
        parts = groupby(unfinished + batch.to_pylist(), itemgetter("id", "list_no"))
        lists = [merged(list(same_list)) for _, same_list in parts]
        unfinished = [lists.pop()]
        yield pa.RecordBatch.from_pylist(lists, batch.schema)
    if unfinished:
        yield pa.RecordBatch.from_pylist(unfinished, batch.schema)
