"""Tests for trees that are too deep for a query plan that grows per level, or too large to broadcast."""

import re
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from scoreloom import runtime
from scoreloom.models.trees import descent, growth
from scoreloom.models.trees.tree import CATEGORICAL, REAL, DecisionTree
from scoreloom.operators import joins, pieces
from tests import brute
from tests.tables import assert_frames_equivalent


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("classes", "levels"), [(2, 3), (3, 20)])
def test_query_plan_does_not_grow_with_tree_depth(spark, monkeypatch, classes, levels):
    def record_plan_and_split(rows, *args):
        plans.append(get_executed_plan(rows.whole()))
        return split_level(rows, *args)

    split_level, plans = growth.split_level, []
    monkeypatch.setattr(growth, "split_level", record_plan_and_split)
    # Classes alternate along x, so each level splits off a single value. Every row occurs twice.
    pdf = pd.DataFrame({"x": np.arange(60) % 30 + 0.0, "y": np.arange(60) % classes})
    model = DecisionTree({"x": REAL}, "y", max_depth=levels, task_cells=1).fit(
        spark.createDataFrame(pdf).coalesce(1)
    )

    nodes = brute.tree(pdf[["x"]], pdf.y.to_numpy(), depth=levels)
    expected = pd.DataFrame(nodes.values()).assign(node_id=list(nodes))[
        ["node_id", "n_rows", "threshold"]
    ]
    assert_frames_equivalent(model.describe().select(*expected.columns), expected)
    assert [plan.count("Join") for plan in plans] == [0] + [1] * (levels - 1)
    plan_above_cache_scan = plans[-1].partition("InMemoryTableScan")[0]
    assert (
        "SortMergeJoin" in plan_above_cache_scan
        and "Exchange" not in plan_above_cache_scan
    )


@pytest.mark.parametrize(
    ("shipped", "branch_rows", "shuffles"), [(100, 40, 1), (0, 1000, 1), (0, 20, 2)]
)
def test_partitioned_tree_preserves_predictions_with_one_shuffle_per_tier(
    spark, monkeypatch, shipped, branch_rows, shuffles
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(500),
            "a": rng.normal(size=500),
            "kind": rng.choice(list("pqrs"), 500),
        }
    )
    pdf = pdf.assign(
        y=rng.integers(0, 2, 500),
        g=["big"] * 300 + [None] * 180 + ["small"] * 15 + ["unseen"] * 5,
    )
    df = spark.createDataFrame(pdf).coalesce(2)
    model = DecisionTree({"a": REAL, "kind": CATEGORICAL}, "y", by=["g"]).fit(
        df.where("id < 495")
    )
    test_df = df.withColumns(
        {"a": F.expr("if(id % 9 = 0, NULL, -a)"), "at": array_to_vector(F.array("id"))}
    )
    expected = model.transform(test_df).orderBy("id").collect()

    monkeypatch.setattr(descent, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(joins, "ROWS_PER_COPY", 25)
    monkeypatch.setattr(runtime, "checkpoint", Mock(wraps=runtime.checkpoint))
    scored_df = replace(model, max_shipped_nodes=shipped).transform(test_df)
    assert len(re.findall(r"\bExchange", get_executed_plan(scored_df))) == shuffles
    assert scored_df.orderBy("id").collect() == expected
    assert (
        max(row.leaf_depth or 0 for row in expected) > 12
        and expected[-1].prediction is None
    )
    assert not any(
        "x" in call.args[0].columns for call in runtime.checkpoint.call_args_list
    )


@pytest.mark.usefixtures("many_tasks")
def test_apply_by_piece_distributes_hot_key_across_tasks(spark, monkeypatch):
    def load_piece(parts):
        total = sum(parts["term"].to_pylist())
        partition_id = TaskContext.get().partitionId()
        return lambda batch: {
            "total": pa.array([total] * len(batch)),
            "task": pa.array([partition_id] * len(batch)),
        }

    monkeypatch.setattr(joins, "ROWS_PER_COPY", 100)
    df = spark.range(1000, numPartitions=8).selectExpr(
        "if(id < 990, 0, id % 3) AS key", "-1L AS total", "0L AS task"
    )
    parts_df = spark.range(400).selectExpr("id % 2 AS key", "id AS term")
    actual = pieces.apply_by_piece(df, parts_df, ["key"], load_piece).toPandas()
    assert actual.value_counts(["key", "total"]).to_dict() == {
        (0, 39800): 994,
        (1, 40000): 3,
        (2, -1): 3,
    }
    assert actual.task.value_counts().max() < 500


def test_rows_routed_to_branches_contain_no_null_arrays(spark, monkeypatch):
    def validate_and_apply(load_piece, batches):
        def count_null_arrays(column):
            if pa.types.is_struct(column.type):
                return sum(map(count_null_arrays, column.flatten()))
            return (
                column.null_count + count_null_arrays(column.flatten())
                if pa.types.is_list(column.type)
                else 0
            )

        batches = list(batches)
        if any(
            count_null_arrays(batch.filter(batch["is_row"]).to_struct_array())
            for batch in batches
        ):
            raise ValueError("Rows came with null arrays.")
        return apply_in_task(load_piece, batches)

    df = spark.range(200, numPartitions=1).selectExpr(
        "double(id) AS x", "id DIV 20 % 2 AS y"
    )
    model = DecisionTree({"x": REAL}, "y").fit(df)
    apply_in_task = pieces._apply_in_task
    monkeypatch.setattr(pieces, "_apply_in_task", validate_and_apply)
    assert (
        replace(model, max_shipped_nodes=0)
        .transform(df)
        .where("prediction = y")
        .count()
        == 200
    )
