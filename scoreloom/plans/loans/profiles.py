"""Data profiling jobs for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.dates import parse_iso_date
from scoreloom.functions.numeric import finite
from scoreloom.operators import profile
from scoreloom.operators.ordering import sort_positions
from scoreloom.plans import job
from scoreloom.plans.loans.tables import DATE, KEY, RISK, load_applications
from scoreloom.sources.schemas import LOAN_NUMERIC_COLUMNS
from scoreloom.sources.tables import DataSource

PROFILED_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


@job
def loan_numeric_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute exact summary statistics for each numeric column and flag all-zero columns."""
    return profile.describe(
        load_applications(spark, data), [RISK, *LOAN_NUMERIC_COLUMNS]
    )


@job
def approx_numeric_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate quartiles, clipping bounds and distinct counts of every numeric column in a single pass."""
    return profile.describe_approximately(
        load_applications(spark, data),
        [RISK, *LOAN_NUMERIC_COLUMNS],
        PROFILED_QUANTILES,
    )


@job
def branch_purpose_crosstab(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count applications by branch and purpose, with totals per branch, per purpose and overall."""
    counts = profile.crosstab(
        load_applications(spark, data), "branch_id", "loan_purpose"
    )
    return counts.replace(
        {"row_total": "branch_total", "column_total": "purpose_total"}, subset="kind"
    )


@job
def branch_daily_calendar(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count daily applications from each branch's first to last application date, including days with none."""
    loans = (
        load_applications(spark, data)
        .filter("branch_id IS NOT NULL")
        .withColumn("calendar_date", parse_iso_date(DATE))
    )
    return profile.daily_calendar(
        loans, "branch_id", "calendar_date"
    ).withColumnRenamed("n_rows", "n_applications")


@job
def loans_sorted_by_amount(spark: SparkSession, data: DataSource) -> DataFrame:
    """Assign each application a global sort position by ascending loan amount, with nulls last."""
    amounts = load_applications(spark, data).select(
        KEY, finite("loan_amount").alias("loan_amount")
    )
    return sort_positions(amounts, "loan_amount", KEY)
