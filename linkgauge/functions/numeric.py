"""Numeric helpers that safely handle null, NaN and infinite measurements."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

# Means are first rounded to this many decimals to remove floating-point noise caused by summation
# order, so the final rounded value does not depend on how the rows were partitioned.
STABLE_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles with a single JVM call instead of one per element."""
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for infinities and NaN (which Spark orders last)."""
    return F.abs(value) < math.inf


def all_finite(*values: Column | str) -> Column:
    return reduce(operator.and_, map(is_finite, values))


def all_not_null(*names: str) -> Column:
    """Return whether all the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, names))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_stable(value: Column) -> Column:
    return F.round(value, STABLE_DECIMALS)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, matching the stored client summary."""
    return F.round(round_stable(value), decimals)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even (banker's rounding), matching the dashboard figures."""
    return bround(round_stable(value), decimals)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))
