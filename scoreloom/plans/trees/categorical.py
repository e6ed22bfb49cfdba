"""Decision tree, encoding and cross-validation jobs for tables with only categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.categories import (
    ConstantImputer,
    OrdinalEncoder,
    level_code,
    sorted_levels,
)
from scoreloom.functions.vectors import vector
from scoreloom.models import stock
from scoreloom.models.trees.tree import CATEGORICAL, REAL, DecisionTree
from scoreloom.operators.filters import count_rows
from scoreloom.operators.splits import holdout, stratified_kfold
from scoreloom.plans import job
from scoreloom.runtime import checkpoint, side_by_side, create_small_dataframe
from scoreloom.sources.output import Output
from scoreloom.sources.schemas import BOARD_CELLS, MUSHROOM_FEATURES
from scoreloom.sources.tables import DataSource, load

FOLDS = 5


@dataclass(frozen=True)
class CategoricalTable:
    """A table of categorical ``features`` with a binary ``label``."""

    name: str
    key: str
    label: str
    classes: tuple[str, str]
    features: Sequence[str]

    def labelled(self, spark: SparkSession, data: DataSource) -> DataFrame:
        """Load the rows labelled with one of ``classes``, imputing missing features with ``?``."""
        labelled_df = load(spark, data, self.name).filter(
            F.col(self.label).isin(*self.classes)
        )
        return ConstantImputer("?", self.features).transform(labelled_df)


MUSHROOMS = CategoricalTable(
    "mushrooms", "specimen_id", "edibility", ("e", "p"), MUSHROOM_FEATURES
)
BOARD_GAMES = CategoricalTable(
    "board_games", "game_id", "outcome", ("negative", "positive"), BOARD_CELLS
)


@job
def mushroom_tree_holdout(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Fit an unconstrained tree with native categorical splits on half of the specimens and score the other half.

    Writes the predictions, the fitted ``tree`` and the test accuracy to the output directory.
    """
    writer = Output(spark, "mushroom_tree_holdout", output_dir)
    key = MUSHROOMS.key
    label = MUSHROOMS.label
    specimens = holdout(MUSHROOMS.labelled(spark, data), key, share=0.5)
    estimator = DecisionTree(
        dict.fromkeys(MUSHROOMS.features, CATEGORICAL), label, classes=MUSHROOMS.classes
    )
    tree = estimator.fit(specimens.filter("split_name = 'train'"))
    scored_df = tree.transform(specimens.filter("split_name = 'valid'"))
    predictions, _ = side_by_side(
        spark,
        lambda: writer.table(
            "predictions",
            scored_df.selectExpr(key, label, "prediction AS predicted", "leaf_depth"),
        ),
        lambda: writer.model("tree", tree),
    )
    counts = count_rows(predictions, {"right": F.col("predicted") == F.col(label)})
    writer.summary(
        **counts, accuracy=counts["right"] / counts["rows"] if counts["rows"] else None
    )
    return predictions


@job
def mushroom_ordinal_codes(
    spark: SparkSession, data: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the label and all features, and write the encoder's ``vocabulary``."""
    specimens = load(spark, data, MUSHROOMS.name)
    encoder = OrdinalEncoder([MUSHROOMS.label, *MUSHROOMS.features]).fit(specimens)
    Output(spark, "mushroom_ordinal_codes", output_dir).table(
        "vocabulary", encoder.vocabulary
    )
    return encoder.transform(specimens).select(
        MUSHROOMS.key,
        F.col(MUSHROOMS.label).alias("label_code"),
        F.array(*MUSHROOMS.features).alias("codes"),
    )


@job
def stratified_kfold_assignment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Assign games to five folds stratified by outcome. The source table is sorted by outcome."""
    key, label = BOARD_GAMES.key, BOARD_GAMES.label
    games = (
        load(spark, data, BOARD_GAMES.name)
        .select(key, label)
        .filter(F.isnotnull(label))
    )
    return stratified_kfold(games, key, label, FOLDS)


@job
def tree_encoding_comparison(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare five-fold accuracy of unconstrained trees: native categorical, ordinal, one-hot and MLlib baseline."""
    rows = side_by_side(
        spark,
        *(
            partial(_compare_categorical_encodings, spark, data, table)
            for table in (MUSHROOMS, BOARD_GAMES)
        ),
    )
    accuracy_ddl = ", ".join(
        f"{name}_accuracy double"
        for name in ("categorical", "ordinal", "one_hot", "stock")
    )
    return create_small_dataframe(spark, rows, f"dataset string, {accuracy_ddl}")


def _compare_categorical_encodings(
    spark: SparkSession, data: DataSource, table: CategoricalTable
) -> tuple:
    folds_df = stratified_kfold(
        table.labelled(spark, data), table.key, table.label, FOLDS
    )
    # Deduplicate each fold into weighted rows. Board positions repeat often, so this greatly reduces the row count.
    is_positive = (F.col(table.label) == table.classes[1]).cast("int").alias("label")
    weighted_df = checkpoint(
        folds_df.groupBy("fold", is_positive, *table.features).agg(
            F.count("*").alias("weight")
        )
    )
    levels_by_feature = sorted_levels(weighted_df, table.features)
    encoded_df = weighted_df.withColumns(
        {name: level_code(name, levels) for name, levels in levels_by_feature.items()}
    )
    accuracies = side_by_side(
        spark,
        lambda: _cross_validated_accuracy(weighted_df, CATEGORICAL),
        lambda: _cross_validated_accuracy(encoded_df, REAL),
        lambda: _cross_validated_accuracy(weighted_df, CATEGORICAL, one_hot=True),
        lambda: _mllib_baseline_accuracy(
            encoded_df.withColumn("features", vector(table.features))
        ),
    )
    return table.name, *accuracies


def _cross_validated_accuracy(
    df: DataFrame, feature_type: str, one_hot: bool = False
) -> float | None:
    """Return the mean accuracy across folds. All trees are fitted together, each with its own fold held out."""
    features = {
        name: feature_type
        for name in df.columns
        if name not in ("fold", "label", "weight")
    }
    other_folds = F.array_remove(F.lit(list(range(FOLDS))), F.col("fold"))
    estimator = DecisionTree(
        features,
        "label",
        classes=[0, 1],
        threshold_goes_left=False,
        one_hot=one_hot,
        by=["fold"],
        weight="weight",
    )
    scored_df = estimator.fit(df.withColumn("fold", F.explode(other_folds))).transform(
        df
    )
    accuracy = F.expr("sum(weight * int(prediction = label)) / sum(weight)")
    return (
        scored_df.groupBy("fold")
        .agg(accuracy.alias("accuracy"))
        .agg(F.avg("accuracy"))
        .first()[0]
    )


def _mllib_baseline_accuracy(df: DataFrame) -> float | None:
    folds = [row.fold for row in df.select("fold").distinct().collect()]
    if len(folds) < 2:
        return None
    splits = [
        (df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold))
        for fold in sorted(folds)
    ]
    return fmean(
        side_by_side(
            df.sparkSession,
            *(partial(stock.tree_accuracy, *split, "label") for split in splits),
        )
    )
