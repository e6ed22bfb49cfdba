"""Serialize fitted stages and pipelines to JSON, storing any DataFrames they hold as Parquet alongside it."""

from __future__ import annotations

import dataclasses
import importlib
import json
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import path_exists, create_small_dataframe


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a scoreloom stage, or a ``PipelineModel`` of such stages."""
    tables: list[DataFrame] = []

    def encode(value: Any) -> Any:
        if isinstance(value, np.generic):
            return value.item()
        if isinstance(value, np.ndarray):
            return {
                "@array": value.ravel().tolist(),
                "dtype": value.dtype.name,
                "shape": value.shape,
            }
        if isinstance(value, DataFrame):
            tables.append(value)
            return {"@table": len(tables) - 1}
        if isinstance(value, PipelineModel):
            return {"@pipeline": value.stages}
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {
                "@class": f"{type(value).__module__}.{type(value).__name__}",
                **fields,
            }
        raise TypeError(f"A {type(value).__name__} cannot be saved.")

    model_json = json.dumps(model, default=encode)
    for index, table_df in enumerate(tables):
        table_df.write.mode("overwrite").parquet(f"{path}/table-{index}")
    write_text(spark, model_json, f"{path}/description")


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by :func:`save_model`. Class deserialization is restricted to scoreloom dataclasses."""

    def decode(entry: dict) -> Any:
        if "@array" in entry:
            return np.array(entry["@array"], entry["dtype"]).reshape(entry["shape"])
        if "@table" in entry:
            return spark.read.parquet(f"{path}/table-{entry['@table']}")
        if "@pipeline" in entry:
            return PipelineModel(entry["@pipeline"])
        if "@class" in entry:
            return _resolve_allowed_class(entry.pop("@class"))(**entry)
        return entry

    return json.loads(
        spark.read.text(f"{path}/description").first()[0], object_hook=decode
    )


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a model was fully saved, by checking for its JSON description, which is written last."""
    return path_exists(spark, f"{path}/description/part-*")


def write_text(spark: SparkSession, line: str, path: str) -> None:
    """Write one line of text to any file system that Spark can write to."""
    create_small_dataframe(spark, [(line,)], "value string").write.mode(
        "overwrite"
    ).text(path)


def _resolve_allowed_class(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    model_class = (
        getattr(importlib.import_module(module_name), class_name, None)
        if module_name.startswith("scoreloom.")
        else None
    )
    if not dataclasses.is_dataclass(model_class):
        raise ValueError(f"{qualified_name} is not a model of this library.")
    return model_class
