"""Expressions for formatting values for display in tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_number(number: Column, places: int = 3) -> Column:
    """Round half to even at ``places`` decimals, with a 1e-9 tie tolerance for floating-point error in sums."""
    scale = 10**places
    half_units = number * (2 * scale)
    snapped = F.when(
        F.abs(half_units - F.rint(half_units)) <= 2e-9 * scale, F.rint(half_units)
    ).otherwise(half_units)
    return F.when(F.abs(half_units) < 2.0**53, F.rint(snapped / 2) / scale).otherwise(
        number
    )


def format_date(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return timestamp.cast("date").cast("string")
