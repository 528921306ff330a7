"""Date helpers for calendar months."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(month: date) -> date:
    """Return the last day of the given month."""
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])


def months_spanned(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month that overlaps the inclusive date range."""
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def in_month(date_col: str, month: date) -> Column:
    """Return a filter for dates in ``month``, using a range predicate so that scans can be pruned."""
    return F.col(date_col).between(month.replace(day=1), month_end(month))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: str) -> Column:
    """Return the month (1-12) of a date or ISO date string, or null if it cannot be parsed."""
    return F.month(F.col(date_col).try_cast("date"))
