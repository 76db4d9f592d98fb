"""Calendar keys and durations for ``timestamp_ntz`` values.

``date_format`` and ``timestamp_diff`` convert a ``timestamp_ntz`` using the session time zone, which shifts times
that fall in a daylight-saving gap. Casts and subtraction don't, so they are used instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgrain.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: str | dt.date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def get_month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """Return the first day of a ``YYYY-MM`` month and the first day of the next month."""
    try:
        start = dt.date.fromisoformat(f"{month}-01")
    except ValueError:
        raise ValueError(f"A month is written YYYY-MM, not {month!r}") from None
    return start, (start + dt.timedelta(days=31)).replace(day=1)


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def to_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.substring(to_calendar_date(timestamp).cast("string"), 1, 7)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional days from ``start`` to ``end``."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the calendar attributes of a date, keyed by column name."""
    year, month = F.year(date), F.month(date)
    return {
        "year": year,
        "quarter": F.concat(F.lit("Q"), F.quarter(date)),
        "month_number": month,
        "month_name": F.date_format(F.trunc(date, "month"), "MMMM"),
        "year_month": to_year_month(date),
        "year_month_sort": year * 100 + month,
    }
