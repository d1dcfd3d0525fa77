"""Missing-value handling, rounding and formatting for numeric columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as greater than every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def square(value: Column) -> Column:
    """Square ``value`` by multiplication, which is much cheaper than ``pow``."""
    return value * value


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_to_cents(amount: Column | str) -> Column:
    """Round to cents so that floating-point summation error cannot reorder equal amounts."""
    return F.round(amount, 2)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Scale, round half to even and scale back, as NumPy does."""
    return F.rint(value * 10**digits) / 10**digits


def format_amount(amount: Column | str, digits: int = 2, prefix: str = "") -> Column:
    """Format an amount like ``12,345.60`` in any locale, with an optional currency prefix."""
    return F.concat(F.lit(prefix), F.format_number(F.round(amount, digits), digits))


def format_percent(percent: Column | str, digits: int = 1) -> Column:
    """Format a value already in percent like ``7.0%`` or ``-1234.5%``, regardless of locale."""
    return F.concat(F.replace(format_amount(percent, digits), F.lit(",")), F.lit("%"))
