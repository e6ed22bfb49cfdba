"""Activity recognition with bagged classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.numbers import VectorScaler
from scoreloom.models.ensembles.bagging import Bagging
from scoreloom.models.ensembles.class_trees import BinnedTreeClassifier
from scoreloom.models.svm import LinearSvm
from scoreloom.operators.columns import union_all
from scoreloom.operators.splits import DEFAULT_SEED, class_labels, class_index
from scoreloom.plans import job
from scoreloom.plans.sensors.windows import ACTIVITY, KEY, load_valid_windows
from scoreloom.runtime import cached, side_by_side, create_small_dataframe
from scoreloom.sources.output import Output
from scoreloom.sources.tables import DataSource

CLASS_NO = "class_no"

_RESULT_SCHEMA = f"base_model string, {KEY} bigint, {ACTIVITY} int, probabilities array<double>, predicted int"


def standard_base_estimators() -> dict[str, Estimator]:
    """Return a depth-5 Gini tree, which predicts probabilities, and a linear SVM, which predicts only a class."""
    return {
        "tree": BinnedTreeClassifier(KEY, CLASS_NO, max_depth=5),
        "svm": LinearSvm(KEY, CLASS_NO, costs=[0.1], folds=0, scaling="none"),
    }


@job
def multiclass_bagging(
    spark: SparkSession,
    data: DataSource,
    output_dir: str | None = None,
    bases: Mapping[str, Estimator] | None = None,
    members: int = 10,
    size: int | float = 0.8,
    replace: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a bagging ensemble per base estimator and predict activity probabilities for each test window.

    ``bases`` predict the zero-based ``class_no`` from standardised ``features`` and default to
    :func:`standard_base_estimators`. Each ensemble has ``members`` models, each fitted on a sample of the training
    windows. ``size`` is the sample fraction or row count, and ``replace`` enables sampling with replacement.

    The classes are all activities in the training set. The ``summary`` lists them in the order of the ``probabilities``
    array and reports each ensemble's test accuracy. Returns an empty DataFrame if there are no training windows.
    """
    output, bases = (
        Output(spark, "multiclass_bagging", output_dir),
        bases or standard_base_estimators(),
    )
    windows = (
        load_valid_windows(spark, data)
        .filter(F.isnotnull(ACTIVITY))
        .select(KEY, "split_name", ACTIVITY, "features")
    )
    training = windows.filter("split_name = 'train'")
    test = windows.filter("split_name = 'test'")
    classes, scaler = side_by_side(
        spark,
        lambda: class_labels(training, ACTIVITY),
        lambda: VectorScaler().fit(training),
    )

    def fit_and_predict(name: str, scaled_training: DataFrame) -> DataFrame:
        ensemble = Bagging(
            bases[name], KEY, CLASS_NO, members, size, replace, seed
        ).fit(scaled_training)
        return ensemble.transform(scaler.transform(test)).select(
            F.lit(name).alias("base_model"),
            KEY,
            ACTIVITY,
            F.col("probability").alias("probabilities"),
            F.lit(classes)[F.col("prediction")].alias("predicted"),
        )

    with cached(
        scaler.transform(training).withColumn(CLASS_NO, class_index(ACTIVITY, classes))
    ) as scaled_training:
        scored = (
            side_by_side(
                spark,
                *(partial(fit_and_predict, name, scaled_training) for name in bases),
            )
            if classes
            else []
        )
    predictions = output.table(
        "predictions",
        union_all([create_small_dataframe(spark, [], _RESULT_SCHEMA), *scored]),
    )
    accuracies = predictions.groupBy("base_model").agg(
        F.expr(f"avg(int(predicted = {ACTIVITY}))")
    )
    output.summary(classes=classes, accuracy=dict(sorted(accuracies.collect())))
    return predictions
