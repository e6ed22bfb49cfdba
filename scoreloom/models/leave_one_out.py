"""Leave-one-out cross-validation of any regression model, over every row of a DataFrame."""

from __future__ import annotations

from functools import partial
from itertools import islice

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.columns import require_columns
from scoreloom.runtime import cached, side_by_side, create_small_dataframe
from scoreloom.sources.output import Output

# Number of refits whose predictions are batched into one write.
_REFITS_PER_PAGE = 256


def leave_one_out(
    estimator: Estimator, df: DataFrame, key: str, label: str
) -> DataFrame:
    """Return ``(key, label, predicted, squared_error)``, scoring each row with a model trained on all other rows.

    ``estimator`` is any ``pyspark.ml`` estimator or pipeline whose model adds a ``prediction`` column, and ``key`` must
    be unique. Duplicates of the held-out row under other keys remain in its training set. A single-row input leaves no
    training data, so its prediction and error are null.

    By default this takes one distributed fit per row. An estimator can provide an equivalent fast path by implementing
    ``left_out_prediction(df)``, which returns a column, or ``None`` if its settings do not support it. Linear models
    and the mean baseline implement it and take two passes in total, as does any custom
    :class:`~scoreloom.models.linear.MomentLearner`.
    """
    require_columns(df, [key, label])
    if df.limit(2).count() < 2:
        prediction = F.lit(None)
    else:
        prediction = (
            estimator.left_out_prediction(df)
            if hasattr(estimator, "left_out_prediction")
            else None
        )
    if prediction is None:
        scored_df = df.select(key, label).join(
            _predict_by_refitting(estimator, df, key), key
        )
    else:
        scored_df = df.select(key, label, prediction.cast("double").alias("predicted"))
    return scored_df.withColumn(
        "squared_error", F.pow(F.col(label) - F.col("predicted"), 2)
    )


def _predict_by_refitting(estimator: Estimator, df: DataFrame, key: str) -> DataFrame:
    """Refit once per held-out row, running fits concurrently. Keys are read and predictions written in batches."""

    def predict_held_out(key_value: object) -> tuple:
        model = estimator.fit(cached_df.filter(F.col(key) != key_value))
        prediction_row = (
            model.transform(cached_df.filter(F.col(key) == key_value))
            .select(F.col("prediction").cast("double"))
            .first()
        )
        return key_value, prediction_row and prediction_row[0]

    spark = df.sparkSession
    schema = df.select(key, F.lit(None).cast("double").alias("predicted")).schema
    output_dir = Output(spark, "leave_one_out").folder
    with cached(df) as cached_df:
        keys = (row[0] for row in cached_df.select(key).toLocalIterator())
        while key_batch := list(islice(keys, _REFITS_PER_PAGE)):
            predictions = side_by_side(
                spark,
                *(partial(predict_held_out, key_value) for key_value in key_batch),
            )
            create_small_dataframe(spark, predictions, schema).coalesce(
                1
            ).write.parquet(output_dir, "append")
    return spark.read.schema(schema).parquet(output_dir)
