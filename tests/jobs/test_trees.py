from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from scoreloom.models.trees import descent, growth, tree
from scoreloom.plans.trees import categorical, loans, shapes
from scoreloom.plans.trees.splits import approx_best_splits
from scoreloom.sources.saved_models import load_model
from tests import brute
from tests.brute import NUMBERS, TEXTS
from tests.tables import assert_frames_equivalent, read, summary, to_pandas


@pytest.fixture
def levels_on_the_cluster(monkeypatch):
    """Lower TASK_CELLS to force distributed splits; otherwise test tables are so small that only the root needs one."""
    split_level_spy = Mock(wraps=growth.split_level)
    monkeypatch.setattr(growth, "split_level", split_level_spy)
    monkeypatch.setattr(tree, "TASK_CELLS", 5_000)
    yield
    assert split_level_spy.call_count >= 3


@pytest.fixture(params=["as_sized", "as_if_large"])
def either_size(request, monkeypatch):
    """Run with defaults, then force the large-tree paths: stored node assignments at deep levels and subtree partitioning."""
    store_spy = Mock(wraps=growth.stored_apart)
    apply_spy = Mock(wraps=descent.apply_by_piece)
    monkeypatch.setattr(growth, "stored_apart", store_spy)
    monkeypatch.setattr(descent, "apply_by_piece", apply_spy)
    if request.param == "as_if_large":
        monkeypatch.setattr(tree, "TASK_CELLS", 300)
        monkeypatch.setattr(descent, "SHIPPED_NODES", 40)
        monkeypatch.setattr(descent, "BRANCH_ROWS", 50)
    yield
    assert store_spy.called == apply_spy.called == (request.param == "as_if_large")


def labelled(data, table):
    rows = read(data, table.name)
    rows = rows[rows[table.label].isin(table.classes)].reset_index(drop=True)
    return (
        rows,
        rows[list(table.features)].fillna("?"),
        (rows[table.label] == table.classes[1]).to_numpy(int),
    )


def iter_shape_splits(data):
    for shape, points in read(data, "shape_points").dropna().groupby("shape"):
        held_out = brute.is_held_out(points.point_id, Fraction(3, 10))
        x = points[["x1", "x2"]]
        y = points.class_label.to_numpy()
        yield shape, (x[~held_out], y[~held_out]), (x[held_out], y[held_out])


def nodes_to_dataframe(nodes: dict) -> pd.DataFrame:
    columns = ["n_rows", "mean", "majority", "feature", "threshold", "left_levels"]
    return pd.DataFrame(nodes.values(), columns=columns).assign(node_id=list(nodes))


@pytest.mark.usefixtures("levels_on_the_cluster")
def test_mixed_feature_tree(spark, data):
    rows = brute.load_labelled_loans(data)
    x = brute.impute_median(rows[NUMBERS]).join(rows[TEXTS].fillna("missing"))
    nodes = nodes_to_dataframe(
        brute.tree(
            x,
            rows.loan_approved.to_numpy(),
            depth=5,
            min_split=50,
            min_leaf=10,
            veto=True,
        )
    )
    nodes["n_approved"] = (nodes["mean"] * nodes.n_rows).round()
    nodes["prediction"] = nodes.majority.where(nodes.feature.isna())
    result = loans.mixed_feature_tree(spark, data)
    assert_frames_equivalent(result, nodes[result.columns])


@pytest.mark.usefixtures("levels_on_the_cluster")
def test_regression_tree(spark, data):
    rows = brute.load_valid_risk_loans(data)
    nodes = nodes_to_dataframe(
        brute.tree(
            brute.impute_median(rows[NUMBERS]),
            rows.risk_score.to_numpy(),
            depth=3,
            regression=True,
        )
    )
    result = loans.risk_regression_tree(spark, data)
    assert_frames_equivalent(
        result, nodes.rename(columns={"mean": "mean_risk"})[result.columns]
    )


@pytest.mark.usefixtures("levels_on_the_cluster")
def test_mushroom_holdout(spark, data, tmp_path):
    rows, x, y = labelled(data, categorical.MUSHROOMS)
    held_out = brute.is_held_out(rows.specimen_id, Fraction(1, 2))
    nodes = brute.tree(x[~held_out], y[~held_out])
    leaf_ids = brute.find_leaf_ids(nodes, x[held_out])
    expected = rows[held_out][["specimen_id", "edibility"]].assign(
        predicted=["ep"[nodes[leaf_id]["majority"]] for leaf_id in leaf_ids],
        leaf_depth=[leaf_id.bit_length() - 1 for leaf_id in leaf_ids],
    )
    assert_frames_equivalent(
        categorical.mushroom_tree_holdout(spark, data, tmp_path), expected
    )
    assert (
        summary(tmp_path)["right"] == (expected.predicted == expected.edibility).sum()
    )

    reloaded_preds = load_model(spark, f"{tmp_path}/tree").transform(
        spark.createDataFrame(x[held_out].join(rows.specimen_id))
    )
    assert_frames_equivalent(
        reloaded_preds.selectExpr("specimen_id", "prediction AS predicted"),
        expected[["specimen_id", "predicted"]],
    )


@pytest.mark.usefixtures("either_size")
def test_encoding_comparison(spark, small_data):
    result = to_pandas(
        categorical.tree_encoding_comparison(spark, small_data)
    ).set_index("dataset")
    for table in (categorical.MUSHROOMS, categorical.BOARD_GAMES):
        rows, x, y = labelled(small_data, table)
        fold = (
            rows.groupby(table.label)[table.key]
            .transform(brute.shuffled_rank)
            .to_numpy()
            % 5
        )
        ordinal = x.apply(lambda column: pd.Categorical(column).codes.astype(float))
        for name, encoded in (
            ("categorical", x),
            ("ordinal", ordinal),
            ("one_hot", brute.one_hot_encode(x, slice(None), 0)),
        ):
            trees = [brute.tree(encoded[fold != i], y[fold != i]) for i in range(5)]
            correct_masks = [
                brute.tree_predictions(t, encoded[fold == i], False) == y[fold == i]
                for i, t in enumerate(trees)
            ]
            assert result[f"{name}_accuracy"][table.name] == pytest.approx(
                np.mean([mask.mean() for mask in correct_masks])
            )
    assert result.stock_accuracy.between(0.5, 1).all()


@pytest.mark.usefixtures("either_size")
def test_regularization_sweep(spark, data):
    params_by_setting = {
        "unlimited": {},
        "depth_2": {"depth": 2},
        "depth_5": {"depth": 5},
        "leaf_10": {"min_leaf": 10},
        "leaf_20": {"min_leaf": 20},
    }
    expected = []
    for shape, train, test in iter_shape_splits(data):
        for setting, params in params_by_setting.items():
            nodes = brute.tree(*train, **params)
            train_acc, test_acc = (
                np.mean(brute.tree_predictions(nodes, x) == y) for x, y in (train, test)
            )
            expected.append(
                (
                    shape,
                    setting,
                    (len(nodes) + 1) // 2,
                    train_acc,
                    test_acc,
                    train_acc - test_acc,
                )
            )
    result = shapes.tree_regularization_sweep(spark, data)
    assert_frames_equivalent(
        result, pd.DataFrame(expected, columns=result.columns), ["shape", "setting"]
    )


def test_decision_surface(spark, data):
    expected = []
    for shape, train, (test, _) in iter_shape_splits(data):
        axes = [values.min() - 1 + 0.01 * np.arange(2000) for _, values in test.items()]
        i, j = np.indices(
            [(axis < limit + 1).sum() for axis, limit in zip(axes, test.max())]
        ).reshape(2, -1)
        grid = pd.DataFrame({"x1": axes[0][i], "x2": axes[1][j]})
        predicted = brute.tree_predictions(brute.tree(*train, depth=5), grid)
        expected.append(
            pd.DataFrame({"shape": shape, "i": i, "j": j, "predicted": predicted})
        )
    assert_frames_equivalent(
        shapes.tree_decision_surface(spark, data),
        pd.concat(expected),
        ["shape", "i", "j"],
    )


def test_approximate_splits_are_near_optimal(spark, data):
    rows = brute.load_labelled_loans(data)
    splits = to_pandas(approx_best_splits(spark, data)).set_index("feature")
    assert set(splits.index) == {name for name in NUMBERS if rows[name].nunique() > 1}

    def gini_impurity(y, left_mask):
        return sum(
            2 * child.sum() * (1 - child.mean())
            for child in (y[left_mask], y[~left_mask])
        ) / len(y)

    for name, split in splits.iterrows():
        non_null = rows.dropna(subset=name)
        y, left_mask = (
            non_null.loan_approved.to_numpy(),
            non_null[name] < split.threshold,
        )
        best_threshold = brute.tree(non_null[[name]], y, depth=1)[1]["threshold"]
        assert (split.n_rows, split.n_left) == (len(y), left_mask.sum())
        assert split.impurity == pytest.approx(gini_impurity(y, left_mask))
        assert (
            split.impurity <= gini_impurity(y, non_null[name] < best_threshold) + 0.001
        )


def test_ordinal_codes(spark, data, tmp_path):
    specimens = read(data, "mushrooms")
    codes = (
        specimens.iloc[:, 1:]
        .apply(lambda column: pd.Categorical(column).codes)
        .to_numpy()
    )
    expected = specimens[["specimen_id"]].assign(
        label_code=codes[:, 0], codes=list(codes[:, 1:])
    )
    assert_frames_equivalent(
        categorical.mushroom_ordinal_codes(spark, data, tmp_path), expected
    )
    odors = (
        pd.read_parquet(tmp_path / "vocabulary")
        .query("column == 'odor'")
        .sort_values("code")
    )
    assert odors.level.tolist() == sorted(specimens.odor.dropna().unique())
