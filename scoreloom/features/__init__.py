"""Feature preprocessing stages for pyspark.ml pipelines."""
