"""Date expressions for invoice timestamps and the calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions._util import as_col

ISO_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text) -> Column:
    """Invoice-date text to a date, or null when it is malformed.

    Only a leading ``YYYY-MM-DD`` that forms a real calendar day is accepted;
    what follows it (the time of day) is ignored.  ``3/5/2022 7:45``,
    ``2022-3-5``, ``2022-03`` and ``2022-02-30`` give null.  No time zone is
    involved.
    """
    text = as_col(text)
    return F.when(text.rlike(ISO_DAY_PREFIX),
                  F.substring(text, 1, 10).try_cast("date"))


def shift_months(day, months: int) -> Column:
    """Move ``day`` by ``months`` months, keeping the day of month.

    A day that does not exist in the target month rolls forward by the excess
    days instead of clamping: six months before 2023-08-31 is 2023-03-03.
    """
    day = as_col(day)
    return F.date_add(F.add_months(F.trunc(day, "MM"), months),
                      F.dayofmonth(day) - 1)


def week_number(day) -> Column:
    """Monday-based week of the year, 0-53.

    Days before the year's first Monday are week 0; that Monday starts week 1.
    Not the ISO week.
    """
    day = as_col(day)
    return ((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")


def month_name(day) -> Column:
    """English month name with an initial capital, e.g. ``January``."""
    return F.date_format(as_col(day), "MMMM")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(as_col(ts)) / micros_per_day).cast("int"))
