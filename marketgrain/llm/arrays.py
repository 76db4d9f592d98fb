"""Array expressions that Spark doesn't provide, composed from built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    Uses the Hillis-Steele algorithm: each step doubles the stride, so ``n`` elements take ``n log n`` operations.
    Appending to an accumulator would copy it ``n`` times.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)

        def combine_at_stride(value: Column, index: Column) -> Column:
            return F.when(
                index >= stride, combine(F.get(acc, index - stride), value)
            ).otherwise(value)

        return F.transform(acc, combine_at_stride)

    def run_scan(initial: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, initial, scan_step)

    return let(values, run_scan)


def prefix_sum(values: Column) -> Column:
    """Compute the cumulative sum of an array."""
    return prefix_scan(values, lambda left, right: left + right)
