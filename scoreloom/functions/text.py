"""Parse numbers and fields from string columns. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.sql import quoted

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "Infinity".
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
NUMBER_ROW_PATTERN = r"\A[0-9eE+\-. \t]*+\z"
NUMBER_PAIR_PATTERN = r"\A *([0-9]+) */ *([0-9]+) *\z"

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def parse_as(name: str, data_type: str) -> Column:
    """Parse a string column as the given SQL type.

    Numbers must be finite decimals, with an optional exponent and surrounding spaces. Integer types accept any
    integral value in range, including ``5.0`` and ``1e3``, and long IDs are parsed without loss of precision.
    """
    text = quoted(name)
    is_number = f"{text} RLIKE r'{DECIMAL_PATTERN}'"
    as_double = f"try_cast({text} AS DOUBLE)"
    if data_type == "double":
        return F.expr(
            f"CASE WHEN {is_number} AND abs({as_double}) < double('inf') THEN {as_double} END"
        )
    if data_type in ("int", "bigint"):
        as_decimal = f"try_cast({text} AS DECIMAL(38, 18))"
        as_integer = f"try_cast({as_decimal} AS {data_type})"
        decimal_fallback = f"CASE WHEN {as_decimal} % 1 = 0 AND {as_integer} = {as_double} THEN {as_integer} END"
        return F.expr(
            f"CASE WHEN {is_number} THEN coalesce(try_cast({text} AS {data_type}), {decimal_fallback}) END"
        )
    return F.expr(f"try_cast({text} AS {data_type})")


def parse_number_pair(name: str) -> tuple[Column, Column]:
    """Parse a string such as ``120/80`` into two numbers. Both are null for any other format."""
    first, second = (
        F.regexp_extract(name, NUMBER_PAIR_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return first, second


def parse_number_row(name: str) -> Column:
    """Parse a space- or tab-delimited line into an array of doubles. Malformed numbers become null elements."""
    tokens = F.split(F.trim(F.translate(name, "\t", " ")), " +")
    return F.when(
        F.col(name).rlike(NUMBER_ROW_PATTERN), tokens.try_cast("array<double>")
    )


def parse_csv_fields(name: str) -> Column:
    """Split a CSV line into unquoted fields, returning null if it has an unclosed quote.

    ``from_csv`` is unsuitable here because it reports neither unclosed quotes nor the number of fields in a line.
    """
    line = F.col(name)

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
        return F.when(
            field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, unquote),
    )
