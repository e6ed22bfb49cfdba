"""Schema inference for CSV files without a declared schema.

Spark's ``inferSchema`` supports only one null token, so a numeric column containing both ``NA`` and ``None``
would be inferred as a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.text import parse_as
from scoreloom.runtime import checkpoint
from scoreloom.sources.delimited import CsvLayout, collect_header_names, parse_csv
from scoreloom.sources.lines import accepted, read_lines, rejected

INFERRED_LAYOUT = CsvLayout({}, headings={})
FILE_ORDER = ["_batch_id", "_line_no"]

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


class CsvTable(NamedTuple):
    """CSV parse result: the accepted ``rows``, with the ``FILE_ORDER`` columns first, and the ``rejected`` lines."""

    rows: DataFrame
    rejected: DataFrame


def read_csv(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files, inferring types from all rows. A header is expected unless column ``names`` are given.

    Raises ``ValueError`` on a malformed line. Use :func:`parse_table` to quarantine such lines instead.
    """
    table = parse_table(
        read_lines(spark, path),
        CsvLayout(dict.fromkeys(names), False) if names else INFERRED_LAYOUT,
    )
    if bad_record := table.rejected.first():
        raise ValueError(
            f"Line {bad_record.line_no} of {bad_record.path} is malformed: {bad_record.reason}."
        )
    return table.rows.drop(*FILE_ORDER)


def parse_table(lines: DataFrame, layout: CsvLayout = INFERRED_LAYOUT) -> CsvTable:
    """Parse CSV lines once and infer any column types that the layout does not declare.

    For a layout with ``headings``, columns absent from every file are dropped and undeclared columns are added.
    """
    types, header_map = layout.types, layout.headings
    if header_map is not None:
        file_headers = collect_header_names(lines)
        header_map = {
            name: header
            for name, header in header_map.items()
            if header in file_headers
        }
        for header in file_headers:
            if (
                header
                and header not in header_map.values()
                and header.lower() not in map(str.lower, header_map)
            ):
                header_map[header] = header
        types = {name: types.get(name) for name in header_map}

    # Use positional aliases until the final select, since column names may contain special characters.
    alias_to_name = {f"_{position}": name for position, name in enumerate(types)}
    aliased_headers = header_map and {
        alias: header_map[name] for alias, name in alias_to_name.items()
    }
    aliased_types = {
        alias: types[name] or "string" for alias, name in alias_to_name.items()
    }
    parsed_df = checkpoint(
        parse_csv(lines, CsvLayout(aliased_types, layout.has_header, aliased_headers))
    )
    df = _with_inferred_types(
        accepted(parsed_df),
        [alias for alias, name in alias_to_name.items() if not types[name]],
    )
    return CsvTable(
        df.select("batch_id", "line_no", *alias_to_name).toDF(*FILE_ORDER, *types),
        rejected(parsed_df),
    )


def _with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return df
    cells = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    types = infer_types(cells, ["position"]).select("position", "data_type").collect()
    return df.withColumns(
        {
            columns[position]: parse_as(columns[position], data_type)
            for position, data_type in types
        }
    )


def infer_types(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer the narrowest ``data_type`` of the string column ``value`` per group, with null and numeric counts.

    A group is inferred as ``string`` if it is entirely null or any non-null value is not a finite number.
    """
    is_integer = (
        F.col("value").rlike(_INTEGER_PATTERN)
        & F.col("value").try_cast("bigint").isNotNull()
    )
    counts = cells.groupBy(*group_cols).agg(
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.count("value").alias("n_values"),
        F.count(parse_as("value", "double")).alias("n_numbers"),
        F.count_if(is_integer).alias("n_whole"),
    )
    type_expr = "if(n_values = 0 OR n_numbers < n_values, 'string', if(n_whole < n_values, 'double', 'bigint'))"
    return counts.withColumn("data_type", F.expr(type_expr))
