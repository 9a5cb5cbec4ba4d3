"""Column expressions shared by the feature, label and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_count(c: Column | str, count_nulls: bool = True) -> Column:
    """Aggregate: number of distinct values, with null counted as one value.

    Wrapping the value in a struct makes a null value a non-null struct, so
    ``collect_set`` keeps it. Unlike several ``count(DISTINCT ...)`` in one
    aggregate, this adds no row-multiplying Expand to the plan; each set is
    bounded by the rows of one group (the lines of one order).
    """
    c = _col(c)
    values = F.collect_set(F.struct(c.alias("v"))) if count_nulls else F.collect_set(c)
    return F.size(values).cast("bigint")


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``; null if either is null.

    Both are zone-less timestamps, so the difference is exact and no
    daylight-saving shift can occur.
    """
    diff = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    return diff.cast("interval second").cast("bigint")


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``end``; null if either is null."""
    return seconds_between(end, start) / F.lit(3600.0)


def mean_hours(seconds: Column | str) -> Column:
    """Mean of whole-second durations in hours, null when there are none.

    The seconds are summed as integers and divided once, so the mean is the
    same double whatever the order in which tasks add up their rows.
    """
    n = F.count(_col(seconds))
    return F.when(n > 0, F.sum(_col(seconds)) / (F.lit(3600.0) * n))


def month_end(c: Column | str) -> Column:
    """The last day of the calendar month of a date or timestamp."""
    return F.last_day(F.to_date(_col(c)))
