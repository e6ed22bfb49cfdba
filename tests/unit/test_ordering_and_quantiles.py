import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreloom import runtime
from scoreloom.operators import quantiles as quantiles_module
from scoreloom.operators.ordering import (
    select_best_per_group,
    with_rank,
    running_sums,
    sort_positions,
)
from scoreloom.operators.quantiles import (
    equal_depth_histograms,
    grouped_quantiles,
    quantiles,
)
from scoreloom.operators.splits import with_shuffled_rank
from tests.tables import assert_frames_equivalent

pytestmark = pytest.mark.usefixtures("many_tasks")
PROBABILITIES = [0, 0.005, 0.3, 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def hard_columns():
    rng, n = np.random.default_rng(0), 150_000
    return {
        "narrow": 1e6 + rng.random(n) * 1e-3,
        "tiny": rng.normal(size=n) * 1e-200,
        "wild": rng.standard_cauchy(n) ** 9,
        "hot": np.where(rng.random(n) < 0.4, 3.0, rng.normal(3, 1e-6, n)),
        "gappy": rng.choice([np.nan, np.inf, -np.inf, -0.0, 0.0, 1.0], n),
    }


def test_running_sums_span_buckets_for_skewed_and_null_groups(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(np.array(["hot", "cold", None]), 900, p=[0.8, 0.1, 0.1])
    pdf = pd.DataFrame({"x": np.arange(900), "g": groups, "w": rng.integers(0, 9, 900)})
    grouped = pdf.groupby("g", dropna=False)
    expected = pdf.assign(
        w_so_far=grouped.w.cumsum(),
        w_total=grouped.w.transform("sum"),
        next_x=grouped.x.shift(-1),
    )
    shuffled_df = spark.createDataFrame(pdf.sample(frac=1, random_state=0))
    assert_frames_equivalent(
        running_sums(shuffled_df, ["x"], {"w": F.col("w")}, ["g"], following="x"),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_ranks_span_partitions_for_skewed_and_null_groups(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = np.random.default_rng(0)
    groups = rng.choice(np.array(["hot", "cold", None]), 900, p=[0.8, 0.1, 0.1])
    pdf = pd.DataFrame({"x": rng.permutation(900), "g": groups})
    grouped = pdf.groupby("g", dropna=False).x
    expected = pdf.assign(
        rank=grouped.rank(ascending=False), group_size=grouped.transform("size")
    )
    assert_frames_equivalent(
        with_rank(spark.createDataFrame(pdf), [F.desc("x")], ["g"]), expected
    )


@pytest.mark.parametrize(
    "in_order",
    [
        lambda df: sort_positions(df, "x", "id"),
        lambda df: running_sums(df, ["x", "id"], {"n": F.lit(1)}, ["g"]),
        lambda df: with_shuffled_rank(df, "id", by=["g"]),
    ],
    ids=["sorted", "summed", "shuffled"],
)
def test_hot_value_in_skewed_group_is_distributed_across_partitions(spark, in_order):
    df = spark.range(8000).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS x", "id % 50 > 0 AS g"
    )
    partition_ids = (
        in_order(df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_sort_by_column_index_puts_nulls_last_and_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [(4, None), (3, 2.0), (1, None), (2, 2.0), (5, -1.0)], "id int, x double"
    )
    assert [
        row.id for row in sort_positions(df, 1, "id").orderBy("sort_position").collect()
    ] == [5, 2, 3, 1, 4]


def test_select_best_per_group_picks_first_row_among_near_ties(spark):
    costs = [
        ("a", 1, 12.0),
        ("a", 2, 10.6),
        ("a", 3, 10.4),
        ("a", 4, 9.9),
        ("b", 1, 5.0),
        ("b", 2, 3.0),
    ]
    best_df = select_best_per_group(
        spark.createDataFrame(costs, ["g", "place", "cost"]),
        ["g"],
        F.col("cost"),
        ["place"],
    )
    assert sorted(best_df.select("g", "place").collect()) == [("a", 2), ("b", 2)]


@pytest.mark.parametrize("listed_per_pass", [0, 2_000_000])
def test_quantiles_are_exact_on_pathological_distributions(
    spark, monkeypatch, hard_columns, listed_per_pass
):
    monkeypatch.setattr(quantiles_module, "_VALUES_LISTED_PER_PASS", listed_per_pass)
    actual = quantiles(
        spark.createDataFrame(pa.table(hard_columns)).repartition(5),
        list(hard_columns),
        PROBABILITIES,
    )
    for name, values in hard_columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values[np.isfinite(values)], PROBABILITIES), rel=1e-12, abs=0
        )


def test_quantiles_with_median_imputation(spark):
    values = np.random.default_rng(0).normal(size=101)
    pdf = pd.DataFrame(
        {
            f"has_{n}": np.where(np.arange(101) < n, values, np.nan)
            for n in (1, 2, 40, 99)
        }
    )
    probabilities = [step / 40 for step in range(41)]
    actual = quantiles(
        spark.createDataFrame(pdf), list(pdf), probabilities, missing_as_median=True
    )
    np.testing.assert_allclose(
        pd.DataFrame(actual), pdf.fillna(pdf.median()).quantile(probabilities)
    )


def test_quantiles_of_small_and_empty_inputs(spark):
    values = [(1, 7, None), (2, None, None), (4, None, None), (10, None, None)]
    df = spark.createDataFrame(values, "a int, b int, c int")
    assert quantiles(df, ["a", "b", "c"], [0.5]) == {"a": [3], "b": [7], "c": [None]}
    assert quantiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}


def test_equal_depth_buckets_are_within_size_limit_or_single_valued(
    spark, hard_columns
):
    columns = {name: values[:20_000] for name, values in hard_columns.items()}
    histograms = equal_depth_histograms(
        spark.createDataFrame(pa.table(columns)), list(columns), 0.01
    )
    for index, values in enumerate(columns.values()):
        buckets = histograms[index]
        finite_count = np.isfinite(values).sum()
        assert (
            buckets.n.sum() == finite_count
            and (buckets.low[1:] > buckets.high[:-1]).all()
        )
        assert (
            (buckets.n <= 0.01 * finite_count) | (buckets.low == buckets.high)
        ).all()


def test_grouped_quantiles_weight_values_by_count(spark):
    counts_df = spark.createDataFrame(
        [("a", 1.0, 3), ("a", 5.0, 1), ("b", 2.0, 1)], ["g", "value", "n"]
    )
    actual = grouped_quantiles(counts_df, ["g"], {"median": 0.5, "q3": 0.75})
    assert sorted(actual.collect()) == [("a", 4, 1, 2), ("b", 1, 2, 2)]
