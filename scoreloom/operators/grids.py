"""Regular grids on which a model can be scored to show its decision regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime import get_shuffle_partitions


def build_mesh_grid(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    step: float = 0.01,
    margin: float = 1.0,
) -> DataFrame:
    """Build a ``(*by, i, j, x, y)`` grid per group, from ``min - margin`` up to but excluding ``max + margin``."""
    spans = [
        F.array(F.min(axis) - margin, F.max(axis) + margin).alias(f"_span_{axis}")
        for axis in (x, y)
    ]

    def explode_axis(grid: DataFrame, axis: str, index: str) -> DataFrame:
        start = F.col(f"_span_{axis}")[0]
        stop = F.col(f"_span_{axis}")[1]
        indices = F.sequence(F.lit(0), F.ceil((stop - start) / step).cast("int"))
        points = grid.withColumn(index, F.explode(indices)).withColumn(
            axis, start + step * F.col(index)
        )
        return points.filter(F.col(axis) < stop)

    x_grid = explode_axis(df.groupBy(*by).agg(*spans), x, "i").repartition(
        get_shuffle_partitions(df.sparkSession), *by, "i"
    )
    return explode_axis(x_grid, y, "j").select(*by, "i", "j", x, y)
