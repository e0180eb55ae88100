"""Date expressions for the daily price export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year/month/day with or without zero padding: 'yyyy/M/d' accepts '2014/3/7' and '2014/03/07'.
DAY_PATTERN = "yyyy/M/d"


def parse_day(c: Column | str) -> Column:
    """Text date to DateType; NULL when the text is not a real calendar date."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, DAY_PATTERN)


def next_day(c: Column | str) -> Column:
    """The calendar day after ``c``."""
    return F.date_add(F.col(c) if isinstance(c, str) else c, 1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as an exact decimal, both as stored, whatever the session time zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return sum(F.extract(F.lit(unit), end - start) * n for unit, n in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of ``c``."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def yyyy_mm(c: Column | str) -> Column:
    """Zero-padded 'yyyy-MM' text of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
