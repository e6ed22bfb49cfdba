"""Ingest raw text files into typed tables.

``data`` holds either the ``landing_lines`` table or the raw files, one subfolder per batch. Each job parses its input
once, writing valid rows to ``lines/status=accepted`` and invalid rows, with rejection reasons, to ``rejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.text import parse_number_pair
from scoreloom.plans import job
from scoreloom.runtime import cached
from scoreloom.sources.delimited import parse_csv
from scoreloom.sources.lines import accepted, rejected
from scoreloom.sources.matrices import (
    MATRIX_FILES,
    pair_matrix_lines,
    parse_matrix_lines,
)
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import (
    ACTIVITIES,
    APPLICATION_TYPES,
    LOAN_HISTORY_COLUMNS,
    LOAN_CATEGORICAL_COLUMNS,
    SENSOR_FEATURE_COUNT,
)
from scoreloom.sources.tables import (
    HEALTH_LAYOUT,
    MUSHROOM_LAYOUT,
    DataSource,
    delivered_lines,
    loan_layout,
)

DELIVERED_LOAN_COLUMNS = (
    "loan_id",
    "application_date",
    "annual_income",
    "monthly_income",
    "credit_score",
    "loan_amount",
    "debt_to_income_ratio",
    "interest_rate",
    "monthly_loan_payment",
    "total_debt_to_income_ratio",
    *LOAN_HISTORY_COLUMNS,
    *LOAN_CATEGORICAL_COLUMNS,
    "risk_score",
    "loan_approved",
)


@job
def loan_csv_ingest(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Ingest ``loans.csv`` files by header name, allowing reordered, missing or extra columns."""
    layout = loan_layout(
        {name: APPLICATION_TYPES[name] for name in DELIVERED_LOAN_COLUMNS}
    )
    parsed = parse_csv(delivered_lines(spark, data, ["loans.csv"]), layout)
    return _write_delivery(parsed, Output(spark, "loan_csv_ingest", output_dir))


@job
def health_csv_ingest(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Ingest ``health.csv`` files by position, ignoring headers, and split blood pressure into systolic and diastolic."""
    parsed = parse_csv(delivered_lines(spark, data, ["health.csv"]), HEALTH_LAYOUT)
    pressure_columns = dict(
        zip(("systolic", "diastolic"), parse_number_pair("blood_pressure"))
    )
    return _write_delivery(
        parsed.withColumns(pressure_columns),
        Output(spark, "health_csv_ingest", output_dir),
    )


@job
def mushroom_csv_ingest(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Read the headerless ``mushrooms.data`` files by position; ``?`` stays an ordinary category."""
    parsed = parse_csv(
        delivered_lines(spark, data, ["mushrooms.data"]), MUSHROOM_LAYOUT
    )
    return _write_delivery(parsed, Output(spark, "mushroom_csv_ingest", output_dir))


@job
def sensor_text_ingest(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Join each batch's sensor matrices to their label files line by line, and union the train and test splits."""
    output = Output(spark, "sensor_text_ingest", output_dir)
    lines = delivered_lines(spark, data, list(MATRIX_FILES))
    with cached(parse_matrix_lines(lines, SENSOR_FEATURE_COUNT, ACTIVITIES)) as parsed:
        accepted_rows, rejected_lines = pair_matrix_lines(parsed)
        output.table("rejected", rejected(rejected_lines))
        return output.table(
            "lines/status=accepted",
            accepted_rows.withColumnRenamed("label", "activity"),
        )


def _write_delivery(parsed: DataFrame, output: Output) -> DataFrame:
    status = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    lines = output.table(
        "lines", parsed.withColumn("status", status), partition="status"
    )
    output.table("rejected", rejected(lines.filter("status = 'rejected'")))
    return accepted(lines.filter("status = 'accepted'")).drop("status")
