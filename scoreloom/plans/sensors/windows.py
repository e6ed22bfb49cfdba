"""Load and validate sensor windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.vectors import is_complete_vector
from scoreloom.operators.filters import count_rows
from scoreloom.runtime import apply_sql_defaults
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import ACTIVITIES, SENSOR_FEATURE_COUNT
from scoreloom.sources.tables import DataSource, count_rejected, load

KEY, ACTIVITY = "window_id", "activity"
EXPLAINED_VARIANCE = 0.9
# The default Arrow batch of 10,000 rows takes 45 MB here, and each Python worker retains memory for several batches.
WIDE_ROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def load_windows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load all sensor windows from both splits."""
    return load(apply_sql_defaults(spark, WIDE_ROW_DEFAULTS), data, "sensor_windows")


def load_valid_windows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the windows from both splits that have a valid feature vector."""
    return load_windows(spark, data).filter(has_valid_vector())


def has_valid_vector() -> Column:
    """Check that the feature vector has the expected length and only finite values."""
    return is_complete_vector("features", SENSOR_FEATURE_COUNT)


def is_known_activity(column: str = ACTIVITY) -> Column:
    """Check that ``column`` contains a known activity code."""
    return F.col(column).isin(*ACTIVITIES)


def report_excluded_windows(
    windows: DataFrame, data: DataSource, writer: Output
) -> None:
    """Report counts of windows excluded for rejected input lines, invalid vectors or unknown activities."""
    exclusions = {
        "broken_vector": ~has_valid_vector(),
        "unknown_activity": has_valid_vector() & ~is_known_activity().eqNullSafe(True),
    }
    writer.summary(
        "windows",
        **count_rows(windows, exclusions),
        rejected_lines=count_rejected(data, "sensor_windows"),
        rejected_windows=count_rejected(data, "sensor_windows", file_prefix="x_"),
    )
