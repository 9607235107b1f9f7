"""Numeric expressions for money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_positive_amount(c: Column | str) -> Column:
    """True for a real number above zero, false for NaN and other numbers, NULL for NULL.

    Spark orders NaN above every number, so ``NaN > 0`` would be true without the
    explicit test. Used in a filter, a NULL amount is dropped, and the plain comparison
    is pushed down to the Parquet scan.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (c > F.lit(0.0)) & ~F.isnan(c)


def round_money(c: Column | str) -> Column:
    """Round a double to 2 decimals by its exact binary value, exact halves to even.

    This is how Python's built-in ``round(x, 2)`` behaves: 2.675 is stored just below
    2.675 and becomes 2.67. Spark's ``round`` and ``bround`` work on the shortest
    decimal string instead and give 2.68. ``format_number`` formats the exact binary
    value with half-even rounding, so parsing its output back matches Python. Values
    the pattern cannot carry (infinities) are passed through unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    formatted = F.call_function("format_number", c, F.lit("0.00"))
    return F.coalesce(formatted.try_cast("double"), c)
