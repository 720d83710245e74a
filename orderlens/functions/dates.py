"""Calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_gap(end: Column | str, start: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Counts date boundaries crossed, so 23:00 to 01:00 the next day is 1 and two
    times on the same date give 0, whatever the hours.
    """
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(F.to_date(e), F.to_date(s))


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Exact duration from ``start`` to ``end`` in seconds, fractions included."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Exact duration from ``start`` to ``end`` in days, fractions included."""
    return seconds_between(end, start) / F.lit(86_400.0)


def month_index(time: Column | str) -> Column:
    """Months since the start of year 0, so consecutive months differ by 1."""
    return F.year(time) * 12 + F.month(time) - 1


def month_start(index: Column | str) -> Column:
    """The first instant of the month with this :func:`month_index`."""
    i = F.col(index) if isinstance(index, str) else index
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)).cast("timestamp_ntz")
