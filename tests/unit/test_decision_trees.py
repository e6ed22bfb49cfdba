from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from scoreloom.models.trees import level
from scoreloom.models.trees.splits import gini_curves
from scoreloom.models.trees.tree import CATEGORICAL, REAL, DecisionTree
from tests import brute
from tests.tables import assert_frames_equivalent

FEATURES = {"a": REAL, "twin": REAL, "coarse": REAL, "kind": CATEGORICAL}


def line(spark, x, y):
    return spark.createDataFrame(list(zip(x, y)), "x int, y int")


@pytest.fixture(scope="module")
def mixed():
    rng = np.random.default_rng(0)
    a = np.where(rng.random(300) < 1 / 3, 0.5, rng.normal(size=300))
    pdf = pd.DataFrame(
        {"a": a, "twin": -a, "coarse": rng.integers(0, 4, 300).astype(float)}
    )
    pdf["kind"] = rng.choice(list("pqrst"), 300).astype(object)
    pdf["amount"] = (
        1e6
        + pdf.a
        + pdf.coarse / 2
        + 2 * pdf.kind.isin(["q", "s"])
        + rng.normal(size=300)
    )
    return pdf.assign(label=(pdf.amount > pdf.amount.median()).astype(int)).reset_index(
        names="id"
    )


def test_gini_curves_match_hand_computed_values(spark):
    def compute_curve(x, y):
        rows = gini_curves(line(spark, x, y), ["x"], "y").orderBy("n_left").collect()
        return [(row.threshold, round(row.gini, 4), row.is_best) for row in rows]

    assert compute_curve([1, 2, 3, 4], [0, 0, 1, 1]) == [
        (1.5, -0.3333, False),
        (2.5, 0, True),
        (3.5, -0.3333, False),
    ]
    assert compute_curve([1, 2, 3], [0, 1, 0]) == [
        (1.5, -0.3333, True),
        (2.5, -0.3333, False),
    ]
    assert compute_curve([5, 5, 5], [0, 1, 0]) == []


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("label", "veto"), [("label", False), ("label", True), ("amount", False)]
)
def test_distributed_levels_and_task_local_branches_match_reference_tree(
    spark, mixed, label, veto
):
    regression = label == "amount"
    params = {"min_split": 12, "min_leaf": 4, "regression": regression}
    nodes = brute.tree(
        mixed[list(FEATURES)], mixed[label].to_numpy(), depth=4, veto=veto, **params
    )
    expected = pd.DataFrame(nodes.values()).assign(node_id=list(nodes))
    learner = DecisionTree(
        FEATURES,
        label,
        max_depth=4,
        veto_small_leaves=veto,
        task_cells=4 * 50,
        **params,
    )
    columns = ["node_id", "n_rows", "feature", "threshold", "left_levels"]
    assert_frames_equivalent(
        learner.fit(spark.createDataFrame(mixed)).describe().select(columns),
        expected[columns],
    )


@pytest.mark.parametrize("regression", [False, True])
def test_coarse_bucket_pruning_preserves_best_split(spark, monkeypatch, regression):
    monkeypatch.setattr(level, "BUCKETS_PER_FEATURE", 12)
    rng, n_rows = np.random.default_rng(1), 6000
    pdf = pd.DataFrame(
        {
            "g": np.arange(n_rows) % 30,
            "a": rng.normal(size=n_rows),
            "b": rng.random(n_rows).round(2),
        }
    )
    pdf["y"] = (
        (pdf.g / 10 * np.sin(pdf.g * pdf.a / 8) + rng.normal(size=n_rows))
        .round()
        .clip(-1, 1)
    )
    learner = DecisionTree(
        {"a": REAL, "b": REAL},
        "y",
        regression=regression,
        max_depth=1,
        min_leaf=3,
        by=["g"],
    )
    roots_df = (
        learner.fit(spark.createDataFrame(pdf))
        .describe()
        .where("node_id = 1")
        .select("g", "feature", "threshold")
    )
    expected = [
        {
            "g": g,
            **brute.tree(
                group[["a", "b"]],
                group.y.to_numpy(),
                depth=1,
                min_leaf=3,
                regression=regression,
            )[1],
        }
        for g, group in pdf.groupby("g")
    ]
    assert_frames_equivalent(roots_df, pd.DataFrame(expected)[roots_df.columns])


@pytest.mark.parametrize("task_cells", [200, 10_000])
def test_single_category_splits_match_tree_on_one_hot_features(
    spark, mixed, task_cells
):
    train_pdf = mixed.assign(
        grade=mixed.coarse.astype(str), y=mixed.label + (mixed.id % 5 == 0)
    )
    test_pdf = train_pdf.assign(
        kind=train_pdf.kind.where(train_pdf.id % 3 > 0, "unseen")
    )
    x_train, x_test = (
        pdf[["a"]].join(brute.one_hot_encode(pdf[["kind", "grade"]], ..., 0))
        for pdf in (train_pdf, test_pdf)
    )
    nodes = brute.tree(x_train, train_pdf.y.to_numpy(), depth=4)
    features = {"a": REAL, "kind": CATEGORICAL, "grade": CATEGORICAL}
    learner = DecisionTree(
        features, "y", max_depth=4, one_hot=True, task_cells=task_cells
    )
    scored_df = learner.fit(spark.createDataFrame(train_pdf)).transform(
        spark.createDataFrame(test_pdf)
    )
    expected = test_pdf[["id"]].assign(prediction=brute.tree_predictions(nodes, x_test))
    assert_frames_equivalent(scored_df.select("id", "prediction"), expected)


def test_both_prediction_paths_route_unseen_and_missing_values_to_right_child(
    spark, mixed
):
    model = DecisionTree(FEATURES, "label", max_depth=3).fit(
        spark.createDataFrame(mixed)
    )
    test_pdf = mixed.assign(
        kind=mixed.kind.where(mixed.id % 3 > 0, "unseen"),
        a=mixed.a.where(mixed.id % 4 > 0),
    )
    nodes = brute.tree(mixed[list(FEATURES)], mixed.label.to_numpy(), depth=3)
    leaf_ids = brute.find_leaf_ids(nodes, test_pdf)
    expected = test_pdf[["id"]].assign(
        leaf_depth=[leaf_id.bit_length() - 1 for leaf_id in leaf_ids],
        probability=[
            np.array([1 - nodes[leaf_id]["mean"], nodes[leaf_id]["mean"]])
            for leaf_id in leaf_ids
        ],
    )
    for variant in (model, replace(model, max_shipped_nodes=0)):
        assert_frames_equivalent(
            variant.transform(spark.createDataFrame(test_pdf)).select(
                *expected.columns
            ),
            expected,
        )


def test_learns_xor_through_zero_gain_split(spark):
    df = spark.createDataFrame(
        [(a, b, a ^ b) for a in (0, 1) for b in (0, 1)], ["a", "b", "y"]
    )
    model = DecisionTree({"a": REAL, "b": REAL}, "y").fit(df)
    assert model.describe().where("node_id = 1").first().feature == "a"
    assert model.transform(df).where("prediction = y AND leaf_depth = 2").count() == 4


def test_min_leaf_selects_another_split_or_stops_splitting(spark):
    df = line(spark, [1, 2, 3, 4], [1, 0, 0, 0])
    learner = DecisionTree({"x": REAL}, "y", min_leaf=2)
    assert learner.fit(df).describe().where("node_id = 1").first().threshold == 2.5
    assert replace(learner, veto_small_leaves=True).fit(df).describe().select(
        "prediction"
    ).collect() == [(0,)]


def test_rejects_invalid_feature_types_and_classes(spark):
    df = line(spark, [1, 2, 3], [0, 1, 2])
    with pytest.raises(ValueError, match="ordinal"):
        DecisionTree({"x": "ordinal"}, "y").fit(df)
    with pytest.raises(ValueError, match=r"must hold the classes \[0, 1\]"):
        DecisionTree({"x": REAL}, "y", classes=[0, 1]).fit(df)
    with pytest.raises(ValueError, match="need two classes"):
        DecisionTree({"x": CATEGORICAL}, "y").fit(df)
