"""Data quality checks to run before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import parse_iso_date
from scoreloom.functions.numeric import is_finite
from scoreloom.functions.vectors import is_complete_vector
from scoreloom.operators.columns import require_columns, union_all
from scoreloom.operators.validation import (
    Check,
    expect_all_classes_present,
    expect_all_rows,
    run_checks,
)
from scoreloom.plans import job
from scoreloom.sources.delimited import unpivot_csv_cells
from scoreloom.sources.inference import infer_types
from scoreloom.sources.schemas import ACTIVITIES, SENSOR_FEATURE_COUNT
from scoreloom.sources.tables import DataSource, delivered_lines, load

REQUIRED_COLUMNS = {
    "loan_applications": ["risk_score", "loan_approved", "application_date"],
    "loan_requests": ["loan_id"],
    "submission_template": ["loan_id"],
    "sensor_windows": ["features", "activity"],
}


@job
def input_validation_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Validate labels, dates, template IDs and vector shapes, one row per check. Only a missing column raises an error."""
    applications, requests, template, windows = (
        require_columns(load(spark, data, table), columns, table)
        for table, columns in REQUIRED_COLUMNS.items()
    )
    application_checks = {
        "risk_present": expect_all_rows(is_finite("risk_score")),
        "label_binary": expect_all_rows(
            F.col("loan_approved").isin(0, 1), among=F.isnotnull("loan_approved")
        ),
        "both_classes": expect_all_classes_present("loan_approved", [0, 1]),
        "date_valid": expect_all_rows(
            parse_iso_date("application_date").isNotNull(),
            among=F.isnotnull("application_date"),
        ),
    }

    ids = template.selectExpr("loan_id", "true AS listed").join(
        requests.selectExpr("loan_id", "true AS requested"), "loan_id", "full"
    )
    id_checks = {
        "template_length": Check(F.lit(1), F.count("listed") != F.count("requested")),
        "template_ids_known": expect_all_rows(
            F.col("requested"), among=F.col("listed")
        ),
        "request_ids_listed": expect_all_rows(
            F.col("listed"), among=F.col("requested")
        ),
    }

    window_checks = {
        "sensor_shape": expect_all_rows(
            is_complete_vector("features", SENSOR_FEATURE_COUNT)
        ),
        "sensor_label": expect_all_rows(F.col("activity").isin(*ACTIVITIES)),
    }
    return union_all(
        [
            run_checks(applications, application_checks),
            run_checks(ids, id_checks),
            run_checks(windows, window_checks),
        ]
    )


@job
def delivered_column_types(spark: SparkSession, data: DataSource) -> DataFrame:
    """Infer each column's type in the raw CSV files, with the counts that rule out narrower types.

    Detects schema drift (a new or renamed header, or text in a numeric column) before it causes nulls in a typed table.
    """
    cells = unpivot_csv_cells(delivered_lines(spark, data, ["loans.csv", "health.csv"]))
    return infer_types(cells, ["file_name", "heading"])
