"""Calendar attributes and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Uses the calendar year, not the ISO year, so week 1 can fall in December."""
    return {
        "cal_year": F.year(date_col),
        "cal_month": F.month(date_col),
        "cal_day": F.dayofmonth(date_col),
        "iso_week": F.weekofyear(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
    }


def to_local_date(time_col: str) -> Column:
    """Return the wall-clock date of a timestamp."""
    return F.col(time_col).cast("date")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_local_date(time_col), "month")


def period_start(time_col: str, minutes: int) -> Column:
    """Return the start of the tumbling window containing a timestamp. Rows with a null timestamp are dropped."""
    return F.window(time_col, f"{minutes} minutes").start


def micros_between(start: str, end: str) -> str:
    """Return SQL for the wall-clock microseconds from ``start`` to ``end``, ignoring daylight saving transitions."""
    return f"bigint(CAST({end} - {start} AS decimal(18,6)) * 1000000)"
