"""Base transformer and estimator classes, and helpers for resolving feature columns.

Stages are dataclasses and standard ``pyspark.ml`` stages, so they compose in a ``Pipeline``. A pipeline starts
with :class:`SelectFeatures`, which tags keys and labels as passthrough columns. Every other column is a feature,
including data-dependent columns added by later stages. Fitted transformers skip columns missing from their input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Any, NoReturn
from urllib.parse import unquote

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from scoreloom.functions.numeric import finite
from scoreloom.functions.sql import quoted
from scoreloom.functions.vectors import vector
from scoreloom.operators.columns import align_columns, numeric_columns, require_columns
from scoreloom.runtime import side_by_side

_PASSTHROUGH_METADATA = {"role": "carried"}


class NotFittedError(RuntimeError):
    """Raised when an unfitted estimator is used to transform or predict."""


@dataclass(eq=False)
class Step(Transformer):
    """Base transformer. Unless documented otherwise, subclasses are projections and support streaming DataFrames."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)


@dataclass(eq=False)
class Learner(Estimator):
    """Base estimator whose ``fit`` aggregates the training data and returns a :class:`Step`.

    The dataclass fields are its hyperparameters. Override them with ``dataclasses.replace`` or a Spark ML parameter
    grid over ``getParam(name)``.
    """

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def getParam(self, paramName: str) -> Param:
        """Return the ``Param`` for a field, for use with ``ParamGridBuilder`` and ``fit``."""
        if paramName not in (field.name for field in fields(self)):
            raise ValueError(f"{type(self).__name__} has no setting {paramName!r}.")
        return Param(self, paramName, "")

    def copy(self, extra: Mapping[Param, Any] | None = None) -> Learner:
        """Copy this estimator, applying the ``extra`` params that belong to it."""
        estimator = replace(
            self,
            **{
                key.name: value
                for key, value in (extra or {}).items()
                if key.parent == self.uid
            },
        )
        estimator.uid = self.uid
        return estimator

    def transform(self, dataset: DataFrame) -> NoReturn:
        """Raise :class:`NotFittedError`; only the model returned by ``fit`` can transform data."""
        raise NotFittedError(
            f"{type(self).__name__} is not fitted. Call fit() and use the model that it returns."
        )


def passthrough_columns(df: DataFrame) -> list[str]:
    """Return the key and label columns that pass through a pipeline unchanged."""
    return [
        field.name for field in df.schema if field.metadata == _PASSTHROUGH_METADATA
    ]


def feature_columns(df: DataFrame, dtype: type[DataType] = DataType) -> list[str]:
    """Return the non-passthrough columns, optionally filtered by data type."""
    return [
        field.name
        for field in df.schema
        if field.metadata != _PASSTHROUGH_METADATA and isinstance(field.dataType, dtype)
    ]


def numeric_features(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Return the requested ``columns`` that exist in ``df``, defaulting to all numeric features."""
    return (
        feature_columns(df, NumericType)
        if columns is None
        else list(filter_existing_columns(df, dict.fromkeys(columns)))
    )


def categorical_features(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    """Return the requested ``columns`` that exist in ``df``, defaulting to all string features."""
    return (
        feature_columns(df, StringType)
        if columns is None
        else list(filter_existing_columns(df, dict.fromkeys(columns)))
    )


def filter_existing_columns(df: DataFrame, values_by_column: Mapping) -> dict:
    """Return the entries whose key is a column of ``df``."""
    columns = set(df.columns)
    return {name: value for name, value in values_by_column.items() if name in columns}


def feature_names(pipeline_model: PipelineModel) -> list[str]:
    """Return the decoded feature names of a fitted pipeline, in vector order."""
    assembler = next(
        stage
        for stage in reversed(pipeline_model.stages)
        if isinstance(stage, AssembleVector)
    )
    return [unquote(name) for name in assembler.columns]


@dataclass(eq=False)
class ConformSchema(Step):
    """Cast columns to their training-time SQL ``types``. Missing columns and failed casts become null."""

    types: Mapping[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = {
            name: F.col(quoted(name)) if name in dataset.columns else F.lit(None)
            for name in self.types
        }
        return dataset.withColumns(
            {name: inputs[name].try_cast(dtype) for name, dtype in self.types.items()}
        )


@dataclass(eq=False)
class SelectFeatures(Step):
    """Select the passthrough (``carried``) columns and ``features``. Numeric features become finite doubles or null."""

    features: Sequence[str]
    carried: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = set(dataset.columns)
        numeric_cols = set(numeric_columns(dataset))
        exprs = [
            F.col(quoted(name)).alias(name, metadata=_PASSTHROUGH_METADATA)
            for name in self.carried
            if name in columns
        ]
        exprs += [quoted(name) for name in self.features if name in columns]
        return dataset.select(*exprs).withColumns(
            {name: finite(name) for name in self.features if name in numeric_cols}
        )


@dataclass(eq=False)
class ParallelBranches(Learner):
    """Fit chains of stages concurrently. No chain may read or modify columns that another chain modifies."""

    chains: Sequence[Sequence[Estimator | Transformer]]

    def copy(self, extra: Mapping[Param, Any] | None = None) -> ParallelBranches:
        """Copy all chains, applying the ``extra`` params to their stages."""
        return ParallelBranches(
            [[stage.copy(extra) for stage in chain] for chain in self.chains]
        )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        fit_funcs = [
            partial(Pipeline(stages=list(chain)).fit, dataset) for chain in self.chains
        ]
        return PipelineModel(side_by_side(dataset.sparkSession, *fit_funcs))


@dataclass(eq=False)
class KeepFeatures(Step):
    """Select the passthrough columns followed by the given features, in order."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        selected_cols = [
            *passthrough_columns(dataset),
            *filter_existing_columns(dataset, dict.fromkeys(self.columns)),
        ]
        return dataset.selectExpr(*map(quoted, selected_cols))


@dataclass(eq=False)
class AssembleVector(Step):
    """Replace the feature columns with a single ``features`` vector, using the column order from training."""

    columns: Sequence[str]
    absent_as_zero: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.absent_as_zero:
            require_columns(dataset, self.columns)
        passthrough_cols = passthrough_columns(dataset)
        aligned_df = align_columns(dataset, [*passthrough_cols, *self.columns])
        return aligned_df.select(
            *map(quoted, passthrough_cols), vector(self.columns).alias("features")
        )


@dataclass(eq=False)
class FeatureAssembler(Learner):
    """Record the numeric features to assemble, in schema order or, with ``by_name``, in code point order."""

    by_name: bool = False
    absent_as_zero: bool = False

    def _fit(self, dataset: DataFrame) -> AssembleVector:
        columns = numeric_features(dataset)
        return AssembleVector(
            sorted(columns, key=unquote) if self.by_name else columns,
            self.absent_as_zero,
        )
