"""Expressions for line item amounts, revenue and currency rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def line_value() -> Column:
    return col("quantity") * col("unit_price")


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark treats as greater than infinity."""
    return F.abs(number) < math.inf


def round_to_cents(amount: Column) -> Column:
    """Round half up to two decimal places.

    Floating-point summation error is rounded off first, so that task completion order does not
    affect how an exact half cent is rounded.
    """
    return F.round(F.round(amount, 8), 2)


def revenue() -> Column:
    """Sum the line item amounts and round the total to cents."""
    return round_to_cents(F.sum(line_value()))


def sum_finite(amount: Column) -> Column:
    """Sum the amounts and round to cents, treating null and non-finite values as 0."""
    return round_to_cents(F.sum(when(is_finite(amount), amount).otherwise(0.0)))


def to_integer_cents(amount: Column) -> Column:
    """Convert a rounded amount to integer cents to avoid floating-point error in sums."""
    return (amount * 100).try_cast("decimal(26,0)")
