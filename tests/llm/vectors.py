"""Helpers for building small vector DataFrames in tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from scoreloom.llm import tiles

# Rows that every operator must ignore. Their ids would otherwise select them as queries.
INVALID_ROWS = [
    (None, [1.0, 1.0], 0),
    (-5, None, 0),
    (-10, [1.0, None], 0),
    (-15, [1.0, np.nan], 0),
    (-20, [np.inf, 1.0], 0),
    (-25, [1.0, -np.inf], 0),
]


def create_vector_df(spark, rows: list[tuple]):
    """Create a ``(vec_id, embedding, label)`` DataFrame with extra columns that collide with operator column names."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    colliding_columns = (
        "id",
        "vector",
        "tile",
        "is_query",
        "score",
        "rank",
        "lows",
        "whitened",
        "pos",
        "deviation",
    )
    return df.coalesce(2).selectExpr(
        "*", *(f"'other' AS {name}" for name in colliding_columns)
    )


def labelled(matrix: np.ndarray, labels: int = 3) -> list[tuple]:
    return [
        (vec_id, vector.tolist(), vec_id % labels)
        for vec_id, vector in enumerate(matrix)
    ]


@contextmanager
def small_tiles(group_bytes: int) -> Iterator[None]:
    """Lower the tile size limits so that small inputs span multiple shards, query groups and waves."""
    with patch.multiple(tiles, GROUP_BYTES=group_bytes, BLOCK_ROWS=250):
        yield
