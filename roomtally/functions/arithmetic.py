"""Arithmetic helpers that handle nulls and division by zero."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column

Number = int | float | Decimal


def safe_add(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Add the columns, treating nulls as 0."""
    return reduce(operator.add, map(F.zeroifnull, (first, *others)))


def safe_subtract(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Subtract the other columns from the first, treating nulls as 0."""
    return reduce(operator.sub, map(F.zeroifnull, (first, *others)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding. Return null for a null operand or a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the rounded ratio of two counts or monetary amounts, or 0 if the denominator is 0.

    Rounds half away from zero. Uses decimal division because doubles would miss exact ties.
    """
    dividend, divisor = (
        as_column(operand).cast("decimal(22,4)") for operand in (numerator, denominator)
    )
    return F.when((dividend == 0) | (divisor == 0), 0).otherwise(
        F.round(dividend / divisor, decimals)
    )


def width_bucket(
    value: ColumnOrName,
    low: Column | Number,
    high: Column | Number,
    num_buckets: Column | int,
) -> Column:
    """Return the 1-based bucket of ``value`` in an equal-width histogram over ``[low, high)``.

    Values below ``low`` map to 0, values at or above ``high`` to ``num_buckets + 1``, and null to
    null. Unlike Spark's ``width_bucket``, this does not cast to double, so a decimal exactly on a
    boundary always falls in the upper bucket.
    """
    value = as_column(value)
    high = F.lit(high)
    num_buckets = F.lit(num_buckets)
    # Widen integers to bigint, since the difference of two 32-bit integers can overflow.
    low = F.lit(low) + F.expr("0L")
    bucket = F.floor((value - low) * num_buckets / (high - low)) + 1
    return (
        F.when(value < low, 0)
        .when(value >= high, num_buckets + 1)
        .otherwise(bucket)
        .cast("int")
    )
