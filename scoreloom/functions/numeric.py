"""Numeric expressions that treat NaN and infinities as missing and never raise on division by zero."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.sql import as_double, literal, quoted

_MAX_DOUBLE = literal(sys.float_info.max)


def is_finite(name: str) -> Column:
    """Return true if finite, false for NaN and infinities, and null for null. Supports Parquet predicate pushdown."""
    return F.expr(
        f"{quoted(name)} >= -{_MAX_DOUBLE} AND {quoted(name)} <= {_MAX_DOUBLE}"
    )


def finite_or_default(expr: str, default: float | None = None) -> Column:
    """Evaluate a SQL expression on doubles, replacing null, NaN and infinite results with ``default``."""
    return F.expr(f"if(abs({expr}) <= {_MAX_DOUBLE}, {expr}, {literal(default)})")


def finite(name: str, default: float | None = None) -> Column:
    """Cast a column to double, replacing null, NaN and infinities with ``default``."""
    return finite_or_default(as_double(name), default)


def clip(name: str, low: float, high: float) -> Column:
    """Clip a column to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    x = quoted(name)
    low_sql = literal(low)
    high_sql = literal(high)
    return F.expr(
        f"CASE WHEN {x} < {low_sql} THEN {low_sql} WHEN {x} > {high_sql} THEN {high_sql} ELSE {x} END"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for null inputs or a zero denominator, as is usual for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def equal_width_bin(value: str, low: str, high: str, bins: int) -> Column:
    """Return the 0-based bin of ``value`` between columns ``low`` and ``high``. The last bin includes the maximum."""
    x = quoted(value)
    low = quoted(low)
    high = quoted(high)
    return F.expr(
        f"if({high} > {low}, int(least({bins - 1}, floor({bins} * ({x} - {low}) / ({high} - {low})))), 0)"
    )
