"""Column expressions built only from Spark's built-in functions.

Nothing here is a Python UDF: every expression is compiled into Spark's
whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# White space as Unicode defines it, plus the ASCII separators 0x1C-0x1F.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"
_INNER_SPACE = rf"(?U){_SPACE}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name immediately followed by last name; NULL if either part is NULL."""
    return F.concat(_col(first), _col(last))


def trimmed_lower(c: str | Column) -> Column:
    """Strip surrounding white space and lower-case by Unicode rules."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def normalized_text(c: str | Column) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(_col(c), _EDGE_SPACE, ""), _INNER_SPACE, " "))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def calendar_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp as stored."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")
