"""Streaming jobs that score and clean incoming loan requests.

Each model is fitted on the applications during the first run, saved to the output directory and reused on every
restart, so all requests are transformed consistently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.base import ParallelBranches, SelectFeatures
from scoreloom.features.categories import ModeImputer, RareLevelGrouper
from scoreloom.features.numbers import Winsorizer
from scoreloom.functions.vectors import vector
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    KEY,
    RISK,
    load_applications,
    filter_plausible_risk,
)
from scoreloom.plans.risk.linear import fit_clipped_ridge
from scoreloom.sources.output import Output
from scoreloom.sources.saved_models import is_saved, load_model
from scoreloom.sources.schemas import (
    LOAN_NUMERIC_COLUMNS,
    LOAN_CATEGORICAL_COLUMNS,
    REQUEST_TYPES,
)
from scoreloom.sources.tables import DataSource
from scoreloom.streaming.tables import append, read_stream


@job
def stream_risk_scoring(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Predict the risk of each incoming request with a clipped ridge model and append it to the ``scores`` table."""

    def fit_model() -> PipelineModel:
        return fit_clipped_ridge(
            filter_plausible_risk(load_applications(spark, data)),
            [KEY, RISK, "received_at"],
        )

    output = Output(spark, "stream_risk_scoring", output_dir)
    scored_df = _load_or_fit_model(fit_model, output).transform(
        read_stream(spark, data, "loan_requests", REQUEST_TYPES)
    )
    return append(
        scored_df.select(KEY, "received_at", F.col("prediction").alias(RISK)),
        output,
        "scores",
    )


@job
def stream_request_features(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Append incoming requests to the ``features`` table after imputing, winsorizing and grouping rare levels."""

    def fit_model() -> PipelineModel:
        selector = SelectFeatures(
            [*LOAN_NUMERIC_COLUMNS, *LOAN_CATEGORICAL_COLUMNS], [KEY]
        )
        preprocessor = ParallelBranches(
            [[Winsorizer(impute=True)], [RareLevelGrouper(), ModeImputer()]]
        )
        return Pipeline(stages=[selector, preprocessor]).fit(
            load_applications(spark, data)
        )

    output = Output(spark, "stream_request_features", output_dir)
    cleaned_df = _load_or_fit_model(fit_model, output).transform(
        read_stream(spark, data, "loan_requests", REQUEST_TYPES)
    )
    return append(
        cleaned_df.select(
            KEY,
            vector(LOAN_NUMERIC_COLUMNS).alias("numbers"),
            *LOAN_CATEGORICAL_COLUMNS,
        ),
        output,
        "features",
    )


def _load_or_fit_model(
    fit_model: Callable[[], PipelineModel], output: Output
) -> PipelineModel:
    if is_saved(output.spark, output.path("model")):
        return load_model(output.spark, output.path("model"))
    model = fit_model()
    output.model("model", model)
    return model
