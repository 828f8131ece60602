"""Arithmetic helpers for operations that Spark's built-in operators express differently or do not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log2,
    nanvl,
    pmod,
    signum,
)

from ridecast.schemas import MONEY_TOTAL

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def truncating_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return truncating_div(floor_to(value, divisor), lit(divisor))


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark otherwise includes NaN in counts and sorts it above every number."""
    return nanvl(value, lit(None))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of monetary amounts, or zero if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def log_scale_bin(value: ColumnOrName, bins_per_doubling: int = 1024) -> Column:
    """Assign values to narrow, equal-width bins on a log scale, preserving their sort order.

    This splits any numeric column into a bounded number of ordered bins without knowing its range.
    """
    # No positive double is below 2 ** -1100, so the shifted logarithm is positive.
    bin_index = floor((log2(F.abs(value)) + 1100) * bins_per_doubling)
    return coalesce(signum(value) * bin_index, lit(0.0))
