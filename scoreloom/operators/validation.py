"""Data quality checks. Each reports ``(check_name, n_checked, n_failed, passed)`` rows instead of raising."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """Aggregate expressions for the number of items checked and the number that failed."""

    n_checked: Column
    n_failed: Column


def expect_all_rows(condition: Column, among: Column | None = None) -> Check:
    """Check that every row, optionally filtered by ``among``, meets the condition; null counts as a failure."""
    among = F.lit(True) if among is None else among
    return Check(F.count_if(among), F.count_if(among & ~condition.eqNullSafe(True)))


def expect_all_classes_present(label: str, classes: list) -> Check:
    """Check that each class appears in the label column at least once."""
    missing_flags = [
        (F.count_if(F.col(label) == value) == 0).cast("int") for value in classes
    ]
    return Check(F.lit(len(classes)), sum(missing_flags, F.lit(0)))


def run_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Run all the checks in one pass over ``df``."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            check.n_checked.cast("bigint").alias("n_checked"),
            check.n_failed.cast("bigint").alias("n_failed"),
        )
        for name, check in checks.items()
    ]
    report_df = (
        df.groupBy().agg(F.array(*results).alias("results")).select(F.inline("results"))
    )
    return report_df.withColumn("passed", F.col("n_failed") == 0)


def raise_on_failure(report_df: DataFrame) -> None:
    """Raise a ``ValueError`` listing the failed checks in a :func:`run_checks` report, if there are any."""
    failures = [
        f"{row.check_name} ({row.n_failed} of {row.n_checked})"
        for row in report_df.filter("NOT passed").collect()
    ]
    if failures:
        raise ValueError(f"Failed checks: {', '.join(failures)}.")
