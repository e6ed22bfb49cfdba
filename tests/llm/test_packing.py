import itertools

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoreloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    compute_optimality_gaps,
    lower_bound,
    pack_pieces,
)
from scoreloom.llm.tokens import tokenize_into_chunks
from tests.llm.corpus import generate_text, table, with_edge_case_rows


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    options = [
        (*loads[:n], load + lengths[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(lengths[1:], capacity, option)
        for option in options
        if max(option) <= capacity
    )


def create_pieces_df(spark, lengths: list):
    columns = {
        "doc_id": pa.array(range(len(lengths)), pa.int64()),
        "length": pa.array(lengths, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "0 AS piece", "'x' AS offset", "'y' AS pair"
    )


def assert_valid_packing(placements, capacity: int) -> None:
    for _, group in (
        placements.fillna(0).sort_values(["offset", "length"]).groupby("sequence_id")
    ):
        assert (
            group.offset.tolist() == [0, *itertools.accumulate(group.length)][:-1]
            and group.length.sum() <= capacity
        )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 4, 7, 4]), 10).tolist() == [1, 1, 0, 1]


def test_lower_bound_never_exceeds_optimum_and_is_tighter_than_total_length_bound():
    rng = np.random.default_rng(0)
    for capacity in rng.integers(5, 30, 150).tolist():
        lengths = rng.integers(1, capacity + 1, 7)
        optimum = optimal_bin_count(lengths.tolist(), capacity)
        bins_used = best_fit_decreasing(lengths, capacity).max() + 1
        assert (
            -(-lengths.sum() // capacity)
            <= lower_bound(lengths, capacity)
            <= optimum
            <= bins_used
        )
    assert [lower_bound(np.full(30, length), 100) for length in (51, 34, 26)] == [
        30,
        15,
        10,
    ]


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    pieces_df = create_pieces_df(
        spark, np.random.default_rng(1).integers(15, 60, 1200).tolist()
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, partition_pieces=60, exchanges=count)
        for count in (0, 2)
    )
    placements = exchanged_df.toPandas()
    gaps = compute_optimality_gaps(exchanged_df).toPandas()
    assert_valid_packing(placements, 100)
    assert (
        sorted(placements.doc_id) == list(range(1200)) and placements.pair.eq("y").all()
    )
    assert (
        gaps.n_sequences.sum()
        == placements.sequence_id.nunique()
        < baseline_df.toPandas().sequence_id.nunique()
    )
    bounds = {
        partition_id: lower_bound(group.length.to_numpy(), 100)
        for partition_id, group in placements.groupby("partition")
    }
    assert dict(zip(gaps.partition, gaps.lower_bound)) == bounds and gaps.gap.min() == 0


def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = with_edge_case_rows([generate_text(n, 3 * n) for n in range(1, 40)])
    pieces_df = tokenize_into_chunks(table(spark, rows), path, end_id=1, max_tokens=64)
    packed_df = pack_pieces(pieces_df.drop("ids"), 64, partition_pieces=200)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, pieces_df).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = []
    placements = packed_df.toPandas()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (*row[1:4], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in placements.itertuples()
    ]
    assert sorted(actual) == sorted(expected)
    assert_valid_packing(placements, 64)


def test_handles_empty_input_and_null_lengths_and_rejects_oversized_pieces(spark):
    assert pack_pieces(create_pieces_df(spark, []), 10).isEmpty()
    assert pack_pieces(
        create_pieces_df(spark, [10, None, 0]), 10
    ).toPandas().sequence_id.tolist() == [0, 0, 0]
    with pytest.raises(ValueError, match="outside 0 to 10"):
        pack_pieces(create_pieces_df(spark, [11]), 10)
