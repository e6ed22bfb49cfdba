from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import decontamination
from scoreloom.llm.decontamination import (
    ItemMatcher,
    choose_segments,
    closest_ending,
    find_contamination,
)
from scoreloom.llm.words import Words
from tests.llm.corpus import (
    replace_words,
    with_ids,
    generate_text,
    table,
    with_edge_case_rows,
)


def edit_distances_by_end(
    pattern: list, sequence: list, start_anywhere: bool = True
) -> list[int]:
    row = [0 if start_anywhere else end for end in range(len(sequence) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, token in enumerate(sequence):
            row.append(
                min(
                    prev_row[end] + (pattern_token != token),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return row


def benchmark(spark, rows):
    return table(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 90, 60):
        pattern = rng.integers(3, size=size).tolist()
        sequence = rng.integers(3, size=100).tolist()
        distances = edit_distances_by_end(pattern, sequence)
        assert closest_ending(pattern, sequence) == (
            min(distances),
            np.argmin(distances),
        )


def test_segment_filter_finds_all_matches_within_edit_budget():
    rng = np.random.default_rng(1)
    items, texts = (
        [list(rng.choice([*"abc"], n)) for n in rng.integers(1, limit, 30)]
        for limit in (16, 50)
    )
    matcher = ItemMatcher(range(30), pa.array(map(" ".join, items)), error_rate=0.25)
    for text, matches in zip(texts, matcher.match(pa.array(map(" ".join, texts)))):
        min_edits = {
            item_id: min(edit_distances_by_end(item, text))
            for item_id, item in enumerate(items)
        }
        within_budget = {
            item_id: edits
            for item_id, edits in min_edits.items()
            if edits <= len(items[item_id]) // 4
        }
        assert {match["item_id"]: match["edits"] for match in matches} == within_budget
        for match in matches:
            passage = " ".join(text)[match["start"] : match["end"]].split()
            assert (
                edit_distances_by_end(
                    items[match["item_id"]], passage, start_anywhere=False
                )[-1]
                == match["edits"]
            )


def test_choose_segments_returns_requested_number_of_disjoint_segments():
    rng = np.random.default_rng(2)
    for length in [*range(1, 30), 3000]:
        count = int(rng.integers(1, length + 1))
        bounds = np.array(
            choose_segments(5, length, count, lambda _: rng.integers(1, 50, 3005))
        )
        assert (
            len(bounds) == count
            and (np.diff(bounds) > 0).all()
            and (np.diff([0, *bounds.ravel(), length]) >= 0).all()
        )


def test_shared_item_prefix_does_not_trigger_verification(monkeypatch):
    items = [f"Which of the following is {generate_text(n, 15)}?" for n in range(2000)]
    matcher = ItemMatcher(range(2000), pa.array(items), error_rate=0.2)
    verify_spy = Mock(wraps=closest_ending)
    monkeypatch.setattr(decontamination, "closest_ending", verify_spy)
    prefix_only = f"which of the following is {generate_text(1, 400, 'bb')}"
    partial_item = " ".join(items[3].split()[:12])
    assert not len(
        matcher._index.find(Words.without_punctuation(pa.array([prefix_only])))[0]
    )
    assert (
        matcher.match(pa.array([prefix_only, partial_item])) == [[], []]
        and not verify_spy.called
    )
    (matches,) = matcher.match(pa.array([replace_words(items[7], [6, 10, 14, 18])]))
    assert [(match["item_id"], match["edits"]) for match in matches] == [(7, 4)]


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_matches_items_within_edit_budget_ignoring_case_and_punctuation(
    spark, block_bytes
):
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 30, "bb")
    long_text = generate_text(3, 200_000)
    texts = [
        f"«{first_item.upper().replace(' ', ', ')}»",
        f"été {replace_words(first_item, [1, 6, 11, 16])}",
        replace_words(first_item, [1, 5, 9, 13, 17]),
        f"{long_text} {second_item} {first_item}",
        " ".join(first_item.split()[:10]),
        " ".join(first_item.split()[10:]),
    ]
    rows = with_edge_case_rows(texts)
    items_df = benchmark(
        spark,
        [(1, first_item), (1, first_item), (2, second_item), (3, None), (4, "...")],
    )
    actual = find_contamination(
        table(spark, rows), items_df, block_bytes=block_bytes
    ).collect()
    assert len(actual) == len(rows) and all(
        row.contaminated == (row.n_items > 0) == bool(row.matches) for row in actual
    )
    first_item_start = len(texts[3]) - len(first_item)
    assert {row.doc_id: row.matches for row in actual if row.contaminated} == {
        0: [(1, 0, 1, len(texts[0]) - 1, 20)],
        1: [(1, 4, 4, len(texts[1]), 20)],
        3: [
            (1, 0, first_item_start, len(texts[3]), 20),
            (2, 0, len(long_text) + 1, first_item_start - 1, 30),
        ],
    }


def test_large_benchmark_keeps_only_one_broadcast_block_on_executors(
    spark, monkeypatch
):
    def record_broadcast(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    items = with_ids([generate_text(n, 20) for n in range(6)])
    result_df = find_contamination(
        table(spark, items), benchmark(spark, items), block_bytes=300
    )
    assert (
        len(broadcasts) > 1
        and sum(block._jbroadcast.isValid() for block in broadcasts) == 1
    )
    assert all(
        [match.item_id for match in row.matches] == [row.doc_id]
        for row in result_df.collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = with_ids(["a b c"])
    assert find_contamination(table(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_contamination(table(spark, rows), benchmark(spark, [])).collect() == [
        (0, False, 0, [])
    ]
