"""Month arithmetic shared by the reports (driver-side constants and columns)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.plans.datasets import as_date


def month_of(today) -> dt.date:
    """First day of ``today``'s month."""
    day = as_date(today)
    return dt.date(day.year, day.month, 1)


def add_months(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def last_complete_month(today) -> dt.date:
    """The last complete month: the month before ``today``'s month."""
    return add_months(month_of(today), -1)


def month_index(c: Column | str) -> Column:
    """Months since year 0, so that calendar months can be compared as integers."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col)
