"""Sparse matrix multiplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.matrix import multiply, to_sparse_matrix
from scoreloom.plans import job
from scoreloom.sources.tables import DataSource, load


@job
def sparse_matrix_product(spark: SparkSession, data: DataSource) -> DataFrame:
    """Multiply the supplier-by-order quantity matrix by the order-by-part price matrix."""
    lineitem_df = load(spark, data, "lineitem")
    quantities = to_sparse_matrix(lineitem_df, "l_suppkey", "l_orderkey", "l_quantity")
    prices = to_sparse_matrix(lineitem_df, "l_orderkey", "l_partkey", "l_extendedprice")
    return multiply(quantities, prices)
