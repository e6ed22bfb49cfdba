"""Data profiling, feature engineering, modeling and evaluation for scoring tabular data on Apache Spark."""

__version__ = "0.2.0"
