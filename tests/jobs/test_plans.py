"""Check that jobs whose output grows with the input have scalable physical plans."""

import re

import pytest

from scoreloom.cli import discover_jobs

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job_name: str) -> str:
        discover_jobs()[job_name](spark, small_data).explain("formatted")
        plan = capsys.readouterr().out
        assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
        return plan

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "mushroom_ordinal_codes",
        "sensor_standard_scale",
    ],
)
def test_feature_preprocessing_avoids_shuffles_and_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan and "Python" not in plan


def test_metrics_prune_columns_and_push_down_filters_to_both_scans(plan_of):
    plan = plan_of("regression_metrics")
    assert get_scanned_columns(plan) == [
        {"loan_id", "model_name", "predicted_risk"},
        {"loan_id", "risk_score"},
    ]
    assert (
        "LessThanOrEqual(predicted_risk" in plan
        and "LessThan(risk_score,150.0)" in plan
    )


def test_sparse_product_shuffles_inputs_by_inner_index_only(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)", plan_of("sparse_matrix_product")
    )
    assert sorted(shuffle_keys) == ["inner_id", "inner_id", "row_id"]
