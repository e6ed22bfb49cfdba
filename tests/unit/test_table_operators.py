import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreloom.operators import columns, filters, profile, validation
from scoreloom.operators.components import connected_components
from scoreloom.operators.matrix import multiply
from scoreloom.operators.moments import grouped_moments, moments


def test_columns_are_selected_by_type_and_aligned(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], ["whole", "text", "a.b (c/d)"])
    assert (columns.numeric_columns(df), columns.text_columns(df)) == (
        ["whole", "a.b (c/d)"],
        ["text"],
    )
    assert columns.align_columns(df, ["a.b (c/d)", "absent"]).first().asDict() == {
        "a.b (c/d)": 2,
        "absent": 0,
    }


def test_iqr_filter_drops_only_outliers(spark):
    df = spark.createDataFrame(
        [(x,) for x in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "x double"
    )
    assert [row.x for row in df.where(filters.in_fences(df, "x")).collect()] == [
        1,
        2,
        3,
        4,
        None,
    ]


def test_binning_assigns_max_to_last_bin_and_constant_to_first_bin(spark):
    df = spark.createDataFrame([(0.0, 5), (1.0, 5), (4.0, 5)], ["x", "y"])
    assert sorted(profile.histogram(df, "x", 2).collect()) == [
        (0, 0, 2, 2),
        (1, 2, 4, 1),
    ]
    assert sorted(profile.scatter_density(df, "x", "y", bins=2).collect()) == [
        (0, 0, 2),
        (1, 0, 1),
    ]


def test_raise_on_failure_reports_failed_checks(spark):
    checks = {
        "small": validation.expect_all_rows(F.col("id") < 3),
        "has_one": validation.expect_all_classes_present("id", [1]),
    }
    with pytest.raises(ValueError, match=r"small \(2 of 5\)\.$"):
        validation.raise_on_failure(validation.run_checks(spark.range(5), checks))


@pytest.mark.usefixtures("many_tasks")
def test_moments_merge_is_numerically_stable_for_large_means(spark):
    x = np.random.default_rng(0).normal([1e9, 0, 0.1], [1, 1e-3, 0], (1000, 3))
    df = spark.createDataFrame(
        pa.table({"x": list(x), "g": np.arange(1000) % 3})
    ).repartition(40)
    stats = moments(df, "x")
    assert stats.scatter[:2, :2] == pytest.approx(np.cov(x[:, :2].T) * 999, rel=1e-5)
    assert (stats.mean[2], stats.std[2]) == (0.1, 0)
    assert grouped_moments(df.coalesce(3), "x", "g")[1].mean == pytest.approx(
        x[1::3].mean(axis=0)
    )
    assert moments(df.where("g < 0"), "x") is None


@pytest.mark.parametrize("tile_side", [3, 1000])
def test_sparse_multiply_handles_skewed_inner_index(spark, tile_side):
    rng = np.random.default_rng(0)
    a, b = (rng.integers(1, 9, (20, 20)) * (rng.random((20, 20)) < 0.1) for _ in "ab")
    a[:, 0] = b[0, :] = 2

    def to_coo_df(dense):
        entries = [
            (int(i), int(j), float(dense[i, j])) for i, j in zip(*dense.nonzero())
        ]
        return spark.createDataFrame(entries, ["row_id", "column_id", "value"])

    assert (
        sorted(multiply(to_coo_df(a), to_coo_df(b), tile_side).collect())
        == to_coo_df(a @ b).collect()
    )


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_long_chains_and_star_graph(spark, edges_per_task):
    *chains, star = np.split(np.random.default_rng(0).permutation(700), [2, 5, 500])
    edges = [(int(a), int(b)) for chain in chains for a, b in zip(chain, chain[1:])]
    edges += [(int(star[0]), int(vertex)) for vertex in star]
    actual = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_task
    ).collect()
    assert sorted(actual) == sorted(
        (vertex, component.min())
        for component in (*chains, star)
        for vertex in component
    )
