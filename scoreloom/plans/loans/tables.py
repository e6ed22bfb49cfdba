"""Loan table loaders and label validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.columns import numeric_columns, require_columns
from scoreloom.operators.filters import in_range
from scoreloom.sources.schemas import APPLICATION_TYPES, REQUEST_TYPES
from scoreloom.sources.tables import DataSource, load

KEY = "loan_id"
RISK = "risk_score"
APPROVED = "loan_approved"
DATE = "application_date"

# Risk score bounds for exploration, validation and training. The training bounds are exclusive.
EXPLORATION_RISK_RANGE = (-1000, 1000)
VALID_RISK_RANGE = (0, 150)
PLAUSIBLE_RISK_RANGE = (-100, 150)


def load_applications(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load all labelled applications."""
    return load(spark, data, "loan_applications")


def load_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the unlabelled applications to be scored."""
    return load(spark, data, "loan_requests")


def infer_extra_feature_types(loans: DataFrame) -> dict[str, str]:
    """Map each column outside the standard loan schemas to ``double`` if numeric, otherwise ``string``."""
    known_types = APPLICATION_TYPES | REQUEST_TYPES
    numeric_names = set(numeric_columns(loans))
    return {
        name: "double" if name in numeric_names else "string"
        for name in loans.columns
        if name not in known_types
    }


def has_plausible_risk() -> Column:
    """Return a predicate for a non-null risk score strictly within ``PLAUSIBLE_RISK_RANGE``."""
    return in_range(RISK, *PLAUSIBLE_RISK_RANGE, inclusive=False)


def has_approval_label() -> Column:
    """Return a predicate for applications labelled as denied (0) or approved (1)."""
    return F.col(APPROVED).isin(0, 1)


def filter_plausible_risk(loans: DataFrame) -> DataFrame:
    """Return the rows with a plausible risk score, for training a risk model."""
    return require_columns(loans, [KEY, RISK], "loan_applications").filter(
        has_plausible_risk()
    )


def filter_approval_labelled(loans: DataFrame) -> DataFrame:
    """Return the rows with a valid approval label, for training an approval model."""
    return require_columns(loans, [KEY, APPROVED], "loan_applications").filter(
        has_approval_label()
    )
