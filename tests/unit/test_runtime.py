from threading import Event

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreloom import runtime
from scoreloom.functions.vectors import map_vectors


def test_sql_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    explicit_key, unset_key = list(runtime.SQL_DEFAULTS)[:2]
    session.conf.set(explicit_key, "false")
    runtime.apply_sql_defaults(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "false",
        runtime.SQL_DEFAULTS[unset_key],
    )


def test_tasks_in_isolated_session_can_import_package(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.artifact.isolation.enabled", "true")
    negated = map_vectors(
        isolated_session, F.array(F.col("id") + 0.5), np.negative, "array<double>"
    )
    assert isolated_session.range(1, numPartitions=1).select(negated).first()[0] == [
        -0.5
    ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, size, join
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(
        runtime.materialize_lookup_table(spark.range(size)), "id"
    )
    joined_df.explain()
    assert join in capsys.readouterr().out and joined_df.count() == size


@pytest.mark.parametrize(
    "cell",
    [
        "repeat('x', {})",
        "array(struct(repeat('x', {})))",
        "array_repeat(id, int({} / 8))",
    ],
)
def test_is_small_applies_byte_limit_to_wide_rows(spark, monkeypatch, cell):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    assert [
        runtime.is_small(spark.range(2).selectExpr(cell.format(size)))
        for size in (400, 600)
    ] == [True, False]


def test_nested_cached_context_does_not_unpersist_outer_cache(spark):
    df = spark.range(7)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_background_actions_run_concurrently_and_inherit_job_description(spark):
    sc, block_started = spark.sparkContext, Event()
    sc.setJobDescription("report")
    actions = lambda: block_started.wait(30), lambda: sc.getLocalProperty(
        "spark.job.description"
    )
    with runtime.meanwhile(spark, *actions) as future:
        block_started.set()
    sc.setJobDescription(None)
    assert future.result(timeout=0) == [True, "report"]


def test_background_action_error_is_raised_on_context_exit(spark):
    with pytest.raises(ZeroDivisionError), runtime.meanwhile(spark, lambda: 1 / 0):
        pass
