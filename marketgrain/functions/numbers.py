"""Monetary totals, ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgrain.functions import ColumnOrName, as_column

_RELIABLE_DECIMAL_PLACES = 9


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum decimal amounts exactly, then cast to double. Return null if there are no amounts."""
    return F.sum(amount).cast("double")


def true_fraction(flag: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of non-null flags that are true."""
    return F.avg(as_column(flag).cast("int"))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def round_half_away(value: ColumnOrName, places: int = 2) -> Column:
    """Round to ``places`` decimal places, with ties rounded away from zero.

    Floating-point error can shift a mean of doubles off an exact tie, depending on summation order. That error is
    rounded off first, so published metrics don't depend on partitioning.
    """
    return F.round(F.round(value, _RELIABLE_DECIMAL_PLACES), places)
