"""Helpers for rendering SQL identifiers and literals.

Projections over hundreds of columns are written as SQL expressions, because every ``Column`` operator is a
separate call into the JVM and building them would take longer than running them.
"""

from __future__ import annotations

import math
import re

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _?|.-]*")


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain spaces, dots or brackets."""
    return "`" + name.replace("`", "``") + "`"


def as_double(name: str) -> str:
    """Return SQL that casts a numeric column to double."""
    return f"CAST({quoted(name)} AS DOUBLE)"


def literal(value: str | float | None) -> str:
    """Render a string or double literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array_literal(values) -> str:
    """Render a SQL array of string or double literals."""
    return f"array({', '.join(literal(value) for value in values)})"
