"""Strict date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Maps each date part to its SQL function. Weeks are ISO weeks; weekdays range from 0 (Monday) to 6 (Sunday).
CALENDAR_PARTS = {
    "year": "year",
    "month": "month",
    "week": "weekofyear",
    "day": "dayofmonth",
    "weekday": "weekday",
}


def parse_iso_date(name: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    text = F.col(name).cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_invalid_date(name: str) -> Column:
    """Return true for non-null values that :func:`parse_iso_date` cannot parse."""
    return F.col(name).isNotNull() & parse_iso_date(name).isNull()
