"""Strict text parsers for the raw exports.

Every parser returns null instead of failing, so one malformed value never
stops a job (ANSI mode raises on bad casts). Each one checks the exact text
form with a regular expression first, then lets Spark validate the calendar
(``try_cast`` rejects 30 February or hour 24). All run inside whole-stage
code generation; none uses Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with two-digit fields and a single space.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# M/d/yyyy with one- or two-digit month and day.
US_DATE_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Integers with comma thousands separators, such as 72,872,419.
SEPARATED_INTEGER_TEXT = r"^\d{1,3}(,\d{3})*$"
# Plain decimal numbers, such as 87.22 or 0.778.
DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from exact ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def us_date(c: Column | str) -> Column:
    """Date from unpadded ``M/d/yyyy`` text naming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_TEXT), F.try_to_date(c, "M/d/yyyy"))


def separated_integer(c: Column | str) -> Column:
    """Integer written with comma thousands separators, else null."""
    c = _col(c)
    return F.when(
        c.rlike(SEPARATED_INTEGER_TEXT), F.regexp_replace(c, ",", "").try_cast("bigint")
    )


def decimal_number(c: Column | str) -> Column:
    """Double from plain decimal text, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def blank_to_null(c: Column | str) -> Column:
    """Null for empty or all-blank text, the value unchanged otherwise."""
    c = _col(c)
    return F.when(~c.rlike(r"^\s*$"), c)
