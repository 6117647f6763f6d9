"""Helpers for points arithmetic and for the titles and keys of published reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_negative(points: Column) -> Column:
    """Replace negative points, which are invalid, with null. Zero is a valid score."""
    return F.when(points >= 0, points)


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change (0.5 = +50%); null if an input is null or `previous` is zero."""
    return F.try_divide(current - previous, previous)


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two values, ignoring nulls like SQL `sum`; null if both are null."""
    return F.coalesce(left + right, left, right)


def report_title(month: Column, k: int) -> Column:
    """Build a monthly chart's title using the requested `k`, regardless of the row count."""
    return F.concat(F.lit(f"Top {k} Constructors — "), month)


def report_key_prefix(k: int) -> str:
    """Return the prefix that precedes the month in a top-`k` report key."""
    return f"top{k}_"


def report_key(month: Column, k: int) -> Column:
    """Build the key under which a monthly report is published."""
    return F.concat(F.lit(report_key_prefix(k)), month)
