"""Column expressions shared by the queries; all run inside Spark's JVM code."""

from rentlens.functions.columns import (
    calendar_day,
    full_name,
    hours_between,
    micros_between,
    month_start,
    normalized_text,
    trimmed_lower,
)

__all__ = [
    "calendar_day",
    "full_name",
    "hours_between",
    "micros_between",
    "month_start",
    "normalized_text",
    "trimmed_lower",
]
