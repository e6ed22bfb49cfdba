"""Incrementally update metrics and the submission from external scores, including late and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.operators.filters import in_range
from scoreloom.operators.metrics import (
    CONFUSION_CELLS,
    DECISION_THRESHOLD,
    confusion_cells,
    confusion_rates,
)
from scoreloom.plans import job
from scoreloom.plans.loans.tables import (
    APPROVED,
    KEY,
    load_applications,
    filter_approval_labelled,
)
from scoreloom.plans.scores.evaluation import PROBABILITY
from scoreloom.plans.scores.template import read_template
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import SCORE_TYPES
from scoreloom.sources.tables import DataSource
from scoreloom.streaming.tables import read_stream, upsert, upsert_with_changelog


@job
def stream_daily_metrics(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert each external model's daily confusion matrix counts and rates into the ``metrics`` table.

    There is no watermark, because a late score must still count towards its event date. The table is the only state.
    """
    labels_df = filter_approval_labelled(load_applications(spark, data)).select(
        KEY, APPROVED
    )
    group_columns = ["model_name", "score_date"]

    def aggregate_metrics(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy(*group_columns)
            .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
            .withColumns(confusion_rates())
        )

    def compute_batch_metrics(scores_df: DataFrame) -> DataFrame:
        # Pre-aggregate before the join to avoid skew from loans with many scores.
        predicted_label = (
            (F.col(PROBABILITY) >= DECISION_THRESHOLD).cast("int").alias("predicted")
        )
        labelled_counts_df = (
            scores_df.groupBy(KEY, *group_columns, predicted_label)
            .count()
            .join(labels_df, KEY)
        )
        return aggregate_metrics(
            labelled_counts_df.withColumns(
                confusion_cells(APPROVED, "predicted", F.col("count"))
            )
        )

    valid_df = read_stream(spark, data, "outside_scores", SCORE_TYPES).filter(
        is_finite(PROBABILITY)
    )
    stream_df = valid_df.select(
        KEY,
        "model_name",
        PROBABILITY,
        F.col("scored_at").cast("date").alias("score_date"),
    )
    return upsert(
        stream_df,
        compute_batch_metrics,
        aggregate_metrics,
        "score_date",
        Output(spark, "stream_daily_metrics", output_dir),
        "metrics",
    )


@job
def stream_submission_upsert(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert each template loan's latest valid probability into ``submission`` and return the populated template.

    Timestamp ties are broken by highest probability, then by model name in ascending order.
    """
    template_df = read_template(spark, data)
    output = Output(spark, "stream_submission_upsert", output_dir)
    recency_window = Window.partitionBy(KEY).orderBy(
        F.desc("scored_at"), F.desc(APPROVED), "model_name"
    )

    def get_latest_scores(scores_df: DataFrame) -> DataFrame:
        # Spark applies the rank limit before the shuffle, so loans with many scores do not cause skew.
        return (
            scores_df.withColumn("place", F.row_number().over(recency_window))
            .filter("place = 1")
            .drop("place")
        )

    def get_latest_template_scores(scores_df: DataFrame) -> DataFrame:
        return get_latest_scores(scores_df).join(template_df, KEY, "left_semi")

    valid_df = read_stream(spark, data, "outside_scores", SCORE_TYPES).filter(
        in_range(PROBABILITY, 0, 1)
    )
    stream_df = valid_df.select(
        KEY, F.col(PROBABILITY).alias(APPROVED), "model_name", "scored_at"
    )
    return template_df.join(
        upsert_with_changelog(
            stream_df,
            get_latest_template_scores,
            get_latest_scores,
            output,
            "submission",
        ),
        KEY,
        "left",
    )
