import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from scoreloom.llm import embedding_queries
from scoreloom.llm import threshold_join as joins
from scoreloom.llm.hard_negatives import mine_hard_negatives
from scoreloom.llm.threshold_join import SuffixNormVectors, PrefixIndex, threshold_join
from scoreloom.llm.tiles import pair_sums
from tests.llm.vectors import INVALID_ROWS, labelled, small_tiles, create_vector_df
from tests.tables import read


def brute_force_hard_negatives(rows: list[tuple], every: int = 5) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    quantised = np.floor(256 * vectors.astype(float)).astype(np.int64)
    triples = []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = (quantised @ quantised[anchor]).tolist()
        order = sorted(
            set(range(len(quantised))) - {anchor},
            key=lambda row: (-scores[row], ids[row]),
        )
        negatives = [row for row in order if labels[row] != labels[anchor]]
        for positive in [row for row in order if labels[row] == labels[anchor]][:5]:
            hard_negatives = [
                row
                for row in negatives
                if 50 * scores[positive] <= 100 * scores[row] <= 95 * scores[positive]
            ]
            for rank, row in enumerate(hard_negatives[:3], 1):
                triples.append(
                    (
                        ids[anchor],
                        ids[positive],
                        rank,
                        ids[row],
                        scores[positive],
                        scores[row],
                    )
                )
    return sorted(triples)


def collect_hard_negatives(df) -> list[tuple]:
    return sorted(
        map(tuple, mine_hard_negatives(df.filter("vec_id % 5 = 0"), df).collect())
    )


@pytest.mark.usefixtures("many_tasks")
def test_triples_match_brute_force_with_duplicates_and_rare_labels(spark):
    rng = np.random.default_rng(0)
    x = (
        rng.normal(size=(600, 40))
        * (rng.random((600, 40)) < 0.3)
        * rng.lognormal(size=(600, 1))
    )
    x[200:400], x[5:12] = x[0], 0
    rows = [
        (vec_id, vector, vec_id // 3 if vec_id > 540 else label)
        for vec_id, vector, label in labelled(x)
    ]
    with small_tiles(group_bytes=60_000):
        actual = collect_hard_negatives(
            create_vector_df(
                spark, rows + rows[:150] + INVALID_ROWS + [(-30, rows[0][1], None)]
            )
        )
    assert actual == brute_force_hard_negatives(rows) and any(
        triple[4] == 0 for triple in actual
    )


def test_score_bounds_are_inclusive_and_string_labels_are_supported(spark):
    scores = {1: 100, 2: -4, 3: 96, 4: 95, 6: 50, 7: 49, 8: -3}
    rows = [
        (0, [1 / 256, 0.0], 0),
        *((vec_id, [score / 256], int(vec_id > 2)) for vec_id, score in scores.items()),
        (9, [], 1),
    ]
    df = create_vector_df(spark, rows).selectExpr(
        "vec_id", "embedding", "'topic ' || label AS label"
    )
    assert collect_hard_negatives(df) == [(0, 1, 1, 4, 100, 95), (0, 1, 2, 6, 100, 50)]


@pytest.mark.parametrize(
    "rows", [[], labelled(np.ones((6, 2)), labels=1) + INVALID_ROWS]
)
def test_returns_no_triples_with_fewer_than_two_labels(spark, rows):
    assert collect_hard_negatives(create_vector_df(spark, rows)) == []


@settings(deadline=None)
@given(
    arrays(np.int64, (8, 70), elements=st.integers(-3, 3)),
    st.sampled_from([1, 999, 10**8 + 1]),
    st.integers(0, 7),
)
def test_threshold_join_finds_all_pairs_including_boundary_scores(
    base_vectors, scale, threshold_rank
):
    x = base_vectors * scale
    scores = x @ x.T
    low, high = np.sort(scores, axis=1)[
        :, [threshold_rank, min(threshold_rank + 2, 7)]
    ].T
    anchor_indices, row_indices, actual_scores = threshold_join(
        SuffixNormVectors.of(x), SuffixNormVectors.of(x), low, high
    )
    expected = np.nonzero((low[:, None] <= scores) & (scores <= high[:, None]))
    np.testing.assert_array_equal(
        [anchor_indices, row_indices, actual_scores], [*expected, scores[expected]]
    )


def test_higher_thresholds_index_fewer_dimensions_and_most_pairs_are_pruned(
    monkeypatch,
):
    x = np.random.default_rng(1).normal(size=(2000, 64))
    vectors = SuffixNormVectors.of(
        np.floor(256 * x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.int64)
    )
    anchors = vectors.take(np.arange(50))
    max_scores = np.full(50, 256**2)
    scored_pair_counts = []
    prefix_lengths = [
        PrefixIndex.of(
            anchors, ratio * max_scores, vectors.suffix_norms.max()
        ).cuts.mean()
        for ratio in (0, 0.4, 0.8)
    ]
    assert prefix_lengths[0] == 64 and prefix_lengths[1] < 58 and prefix_lengths[2] < 28

    monkeypatch.setattr(
        joins,
        "pair_sums",
        lambda *args: scored_pair_counts.append(len(args[-1][0])) or pair_sums(*args),
    )
    threshold_join(anchors, vectors, max_scores * 4 // 10, max_scores)
    assert 0 < sum(scored_pair_counts) < 0.05 * 50 * 2000


def test_rejects_vectors_whose_scores_overflow_int64():
    with pytest.raises(ValueError, match="too long"):
        SuffixNormVectors.of(np.array([[2**32]]))


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = list(
        read(data_dir, "embeddings")[["vec_id", "embedding", "label"]].itertuples(
            index=False
        )
    )
    actual = embedding_queries.hard_negative_triples(spark, data_dir).collect()
    assert (
        sorted(map(tuple, actual)) == brute_force_hard_negatives(rows, every=50) != []
    )
