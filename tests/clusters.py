"""Helpers for simulating cluster configurations and job cancellation in the local Spark session."""

from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from pyspark import SparkContext
from scoreloom.operators.blocks import BlockStates

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def pretend_cores(spark, cores: int, batch_rows: int):
    """Temporarily patch ``defaultParallelism`` and override the Arrow batch size."""
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, batch_rows)
    try:
        with patch.object(SparkContext, "defaultParallelism", cores):
            yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SIZE_KEY)


@contextmanager
def cancelled_jobs(spark):
    """Cancel every Spark job started in the ``with`` block by assigning it to a cancelled job group."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc._jsc.sc().cancelJobGroupAndFutureJobs(job_group_id)
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def cancel_next_job(spark, monkeypatch) -> None:
    """Simulate a killed job by having Spark cancel the next ensemble pass (``BlockStates.summarise`` call)."""
    original_summarise = BlockStates.summarise

    def summarise_with_cancellation(self, *args):
        monkeypatch.setattr(BlockStates, "summarise", original_summarise)
        with cancelled_jobs(spark):
            return original_summarise(self, *args)

    monkeypatch.setattr(BlockStates, "summarise", summarise_with_cancellation)
