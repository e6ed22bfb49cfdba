from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scoreloom.operators import splits
from tests import brute


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


@pytest.mark.parametrize("n", [0, 1, 3, 11, 30_000])
def test_holdout_and_kfold_follow_hash_order(spark, n):
    df = spark.range(n)
    holdout_mask = brute.is_held_out(range(n), Fraction(3, 10))
    assert [
        name == "valid" for name in column(splits.holdout(df, "id", 0.3), "split_name")
    ] == holdout_mask.tolist()
    assert column(splits.kfold(df, "id"), "fold") == brute.folds(range(n)).tolist()


def test_kfold_finds_fold_boundaries_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", 1)
    assert (
        column(splits.kfold(spark.range(5_000), "id"), "fold")
        == brute.folds(range(5_000)).tolist()
    )


def test_stratified_holdout_uses_largest_remainders(spark):
    df = spark.createDataFrame(
        list(enumerate("a" * 7 + "b" * 7 + "c" * 5 + "d")), ["id", "label"]
    )
    validation_df = splits.stratified_holdout(df, "id", "label").filter(
        "split_name = 'valid'"
    )
    assert Counter(column(validation_df, "label")) == {"a": 2, "b": 1, "c": 1}


def test_folds_are_assigned_independently_per_stratum(spark):
    df = spark.range(500).withColumn("stratum", F.expr("if(id < 489, 0, 2)"))
    folds_df = df.withColumn(
        "fold", splits.fold_number(df, "id", stratum=F.col("stratum"))
    )
    assert column(folds_df, "fold") == [
        *brute.folds(range(489)),
        *brute.folds(range(489, 500)),
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: splits.stratified_kfold(df, "id", "y"),
    ],
)
def test_sampling_ignores_row_order_and_partitioning_and_handles_empty_input(
    spark, draw
):
    df = spark.range(200).withColumn("y", F.col("id") % 7)
    assert sorted(draw(df.coalesce(1)).collect()) == sorted(
        draw(df.orderBy(F.desc("id")).repartition(7)).collect()
    )
    assert draw(df.filter("id < 0")).isEmpty()


def test_invalid_split_parameters_raise(spark):
    with pytest.raises(ValueError, match="share"):
        splits.holdout(spark.range(5), "id", 1.5)
    with pytest.raises(ValueError, match="two folds"):
        splits.kfold(spark.range(5), "id", 1)
