"""Parse CSV lines into typed rows, with support for schema drift between files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import array_literal, literal, quoted
from scoreloom.functions.text import parse_csv_fields, parse_as
from scoreloom.runtime import collect_at_most, materialize_lookup_table

# Strings that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "null", "NULL")

MAX_HEADER_COLUMNS = 10_000

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FILE_KEY = ["batch_id", "file_name"]


@dataclass(frozen=True)
class CsvLayout:
    """Column names and SQL types for a CSV source.

    If ``headings`` is set, columns are resolved by header name, so their order may vary between files. Otherwise,
    they are resolved by position.
    """

    types: Mapping[str, str | None]
    has_header: bool = True
    headings: Mapping[str, str] | None = None


def parse_csv(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each non-empty data line into the layout's columns, with a ``reason`` if the line is rejected.

    Lines with an unclosed quote, too many fields or no valid header are rejected. Missing fields and unparseable
    numbers become null. Other strings are unchanged. Only rejected lines retain their ``line_text``.
    """
    data_df = _split_fields(lines.filter("line_text != ''"))
    if layout.has_header:
        data_df = data_df.filter("line_no != 1")
    if layout.headings:
        headers = _parse_header_fields(lines).select(
            *_FILE_KEY,
            F.size("fields").alias("width"),
            F.expr(
                f"transform({_header_array_literal(layout)}, h -> int(array_position(fields, h)) - 1)"
            ).alias("places"),
        )
        data_df = data_df.join(materialize_lookup_table(headers), _FILE_KEY, "left")
        positions = [f"places[{index}]" for index in range(len(layout.types))]
    else:
        data_df = data_df.withColumn("width", F.lit(len(layout.types)))
        positions = range(len(layout.types))

    reason_expr = (
        "CASE WHEN width IS NULL THEN 'no header' WHEN fields IS NULL THEN 'unclosed quote' "
        "WHEN size(fields) > width THEN 'too many fields' END AS reason"
    )
    null_tokens = ", ".join(map(literal, NULL_TOKENS))
    field_exprs = [
        f"if(get(fields, {position}) IN ({null_tokens}), NULL, get(fields, {position})) AS {quoted(name)}"
        for name, position in zip(layout.types, positions)
    ]
    typed_cols = {
        name: parse_as(name, data_type) for name, data_type in layout.types.items()
    }
    parsed_df = data_df.selectExpr(
        *lines.columns, reason_expr, *field_exprs
    ).withColumns(typed_cols)
    return parsed_df.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )


def unpivot_csv_cells(lines: DataFrame) -> DataFrame:
    """Unpivot the lines that :func:`parse_csv` would accept into ``(batch_id, file_name, heading, value)`` rows."""
    headers = materialize_lookup_table(
        _parse_header_fields(lines).withColumnRenamed("fields", "headings")
    )
    data_df = _split_fields(lines.filter("line_no != 1 AND line_text != ''"))
    valid_df = data_df.join(headers, _FILE_KEY).filter(
        "fields IS NOT NULL AND size(fields) <= size(headings)"
    )
    cells = valid_df.select(
        *_FILE_KEY,
        F.inline(F.arrays_zip("headings", "fields")).alias("heading", "value"),
    )
    return cells.replace(list(NULL_TOKENS), None, "value")


def collect_header_names(lines: DataFrame) -> list[str]:
    """Return the distinct header names across all files, ordered by minimum column position and then by name."""
    positions = (
        _parse_header_fields(lines)
        .selectExpr("posexplode(fields) AS (place, heading)")
        .groupBy("heading")
        .min("place")
    )
    header_rows = collect_at_most(positions, MAX_HEADER_COLUMNS, "headings")
    return [header for header, _ in sorted(header_rows, key=lambda row: row[::-1])]


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields``. Exploding a one-element array stops Spark from reparsing in every filter."""
    return lines.withColumn(
        "fields", F.explode_outer(F.array(parse_csv_fields("line_text")))
    )


def _parse_header_fields(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter("line_no = 1 AND line_text != ''")
    without_bom = header_lines.withColumn(
        "line_text", F.regexp_replace("line_text", _BYTE_ORDER_MARK, "")
    )
    return without_bom.select(
        *_FILE_KEY, parse_csv_fields("line_text").alias("fields")
    ).filter("fields IS NOT NULL")


def _header_array_literal(layout: CsvLayout) -> str:
    return array_literal(layout.headings[name] for name in layout.types)
