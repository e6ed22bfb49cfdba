import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from scoreloom.llm import embedding_queries, neighbours
from scoreloom.llm.neighbours import (
    MEASURES,
    QuantisedVectors,
    estimate_scores,
    find_nearest_neighbours,
)
from scoreloom.llm.tiles import Tiling
from tests.llm.vectors import INVALID_ROWS, labelled, small_tiles, create_vector_df
from tests.tables import assert_frames_equivalent


def brute_force_neighbours(x: np.ndarray, k: int, measure: str) -> list[tuple]:
    x = x / np.linalg.norm(x, axis=1, keepdims=True) if measure == "cosine" else x
    results = []
    for query in range(0, len(x), 5):
        scores = (
            np.linalg.norm(x - x[query], axis=1)
            if measure == "euclidean"
            else (x * x[query]).sum(axis=1)
        )
        order = np.argsort(scores if measure == "euclidean" else -scores, kind="stable")
        results += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(order[order != query][:k], 1)
        ]
    return results


def search(df, *args) -> list[tuple]:
    return sorted(
        map(
            tuple,
            find_nearest_neighbours(df.filter("vec_id % 5 = 0"), df, *args).collect(),
        )
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("measure", MEASURES)
def test_full_recall_with_duplicates_near_duplicates_and_repeated_rows(spark, measure):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 12)) * rng.lognormal(size=(600, 1))
    x[::3], x[1::9] = x[0], x[1] + rng.normal(size=(67, 12)) * 1e-4
    df = create_vector_df(spark, labelled(x) + labelled(x)[:150] + INVALID_ROWS)
    expected = brute_force_neighbours(x, 7, measure)
    with small_tiles(group_bytes=20_000):
        actual = search(df, 7, measure)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_group_count_scales_with_query_count(spark):
    df = spark.range(3000).selectExpr("id", "array_repeat(1D, 10) AS vector")
    with small_tiles(group_bytes=32_000):
        assert [
            Tiling.of(df.filter(f"id < {count}"), df, 10).groups
            for count in (100, 1000)
        ] == [1, 10]


def test_handles_small_input_with_short_and_zero_vectors(spark):
    rows = [
        (0, [1.0, 2.0], None),
        (1, [-3.0], 0),
        (2, [0.0, 0.5, 9.0], 0),
        (5, [0.0, -0.0], 0),
        (10, [], 0),
    ]
    assert search(create_vector_df(spark, rows + INVALID_ROWS)) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, -3.0),
    ]
    assert search(create_vector_df(spark, rows), 1, "euclidean") == [
        (0, 1, 5, 5**0.5),
        (5, 1, 10, 0.0),
        (10, 1, 5, 0.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 0), *INVALID_ROWS], [(1, [1.0], 0), (2, [1.0], 0)]]
)
def test_returns_no_neighbours_without_queries_or_candidates(spark, rows):
    assert search(create_vector_df(spark, rows)) == []


@settings(deadline=None)
@given(
    arrays(np.float32, (6, 5), elements=st.floats(-(2.0**60), 2.0**60, width=32)),
    st.booleans(),
)
def test_quantisation_error_is_within_bounds(vectors, is_distance):
    x = vectors.astype(float)
    estimates, error_bounds = estimate_scores(
        QuantisedVectors.of(x), QuantisedVectors.of(x), is_distance
    )
    exact_scores = -np.square(x[:, None] - x).sum(axis=2) if is_distance else x @ x.T
    assert (np.abs(estimates - exact_scores) <= error_bounds).all()


def test_pruning_leaves_few_candidates_to_rescore():
    x = np.random.default_rng(1).normal(size=(2000, 64))
    quantised = QuantisedVectors.of(x)
    query_indices, _ = neighbours._prune_candidates(
        *estimate_scores(QuantisedVectors.of(x[:50]), quantised),
        np.full(50, -np.inf),
        20,
    )
    assert quantised.codes.dtype == np.int8 and 50 * 20 < len(query_indices) < 50 * 50


def test_job_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    data_dir = str(data_root / "sf0.1")
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{data_dir}/embeddings.parquet'"
    )
    expected = connection.sql(embedding_queries.EMBEDDING_NEIGHBOURS_SQL).df()
    assert_frames_equivalent(
        embedding_queries.embedding_neighbours(spark, data_dir),
        expected,
        ["query_id", "rank"],
        1e-12,
        0,
    )
