"""Write a job's tables, models and metrics to its output directory."""

from __future__ import annotations

import json
import uuid
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.runtime import log, get_checkpoint_dir, side_by_side
from scoreloom.sources.saved_models import save_model, write_text


class Output:
    """Writes each artifact to a subdirectory of ``folder``, overwriting any previous artifact with the same name.

    If ``folder`` is omitted, each run uses a new directory under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = (
            str(folder)
            if folder
            else f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the output path for the named artifact."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.path(name), "overwrite", partition
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dataframes: DataFrame) -> list[DataFrame]:
        """Write multiple tables concurrently."""
        return side_by_side(
            self.spark,
            *(partial(self.table, name, df) for name, df in dataframes.items()),
        )

    def model(self, name: str, model: Any) -> None:
        """Save a fitted stage or pipeline for loading with :func:`scoreloom.sources.saved_models.load_model`."""
        save_model(self.spark, model, self.path(name))

    def summary(self, name: str = "summary", **metrics: Any) -> None:
        """Log summary metrics and write them as a single JSON line."""
        metrics_json = json.dumps(metrics, ensure_ascii=False)
        log.info("%s %s: %s", self.job, name, metrics_json)
        write_text(self.spark, metrics_json, self.path(name))

    def submission(
        self,
        df: DataFrame,
        key_col: str,
        value_col: str,
        value_header: str,
        single_file: bool = False,
    ) -> None:
        """Write a CSV with the header ``ID,<value_header>``, sorted by ID. Part file names follow the sort order."""
        sorted_df = df.select(
            F.col(key_col).alias("ID"), F.col(value_col).alias(value_header)
        ).orderBy("ID")
        output_df = sorted_df.coalesce(1) if single_file else sorted_df
        output_df.write.mode("overwrite").csv(self.path("submission"), header=True)
