"""Exact medians for groups of any size.

Spark's ``median`` holds all values of a group in one task's memory. This module instead builds a histogram per group,
which supports partial aggregation. Cumulative counts locate the bucket containing the median, and the next scan is
restricted to that bucket. Once few enough candidates remain, each distinct value gets its own bucket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.sources.scratch import materialize

MAX_CANDIDATES = 250_000
BUCKETS = 4096

_SERIES_KEYS = ("group", "axis")


def exact_medians(
    df: DataFrame,
    key: str,
    columns: Mapping[str, str],
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return one row per non-null ``key`` with the median of each column in ``columns`` (output name to input name).

    Nulls and NaNs are ignored, duplicates are counted, and an even count yields the mean of the two middle values.
    No task sorts more than ``max_candidates`` values per group and column.
    """
    double_cols = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in columns.values()
    ]
    values_df = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("group"), F.array(*double_cols).alias("values")
    )
    median_bounds = _narrow_median_range(
        values_df.select("group", F.posexplode("values").alias("axis", "value")),
        max_candidates,
    )

    median = (F.col("low") + F.col("high")) / 2
    median_exprs = {
        name: F.max(F.when(F.col("axis") == i, median))
        for i, name in enumerate(columns)
    }
    return summarize(median_bounds, "group", **median_exprs).withColumnRenamed(
        "group", key
    )


def _narrow_median_range(values_df: DataFrame, max_candidates: int) -> DataFrame:
    """Narrow each (group, column) series to its middle values, scanning ``values_df`` once per iteration."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Log-scale buckets don't require the range up front, and extreme outliers don't widen them.
    log_bucket = F.rint(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS)
    linear_bucket = F.floor((value - low) / (high - low) * BUCKETS)

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        return values_df.join(ranges, list(_SERIES_KEYS)).where(
            value.between(low, high)
        )

    narrowed_ranges = []
    candidates, bucket = values_df, log_bucket
    while True:
        median_ranges = materialize(
            _find_median_bucket(candidates, bucket), "median-search"
        )
        # Refine only oversized ranges. A finer histogram of the others would have about one row per value.
        oversized_ranges = median_ranges.where(F.col("candidates") > max_candidates)
        narrowed_ranges.append(
            median_ranges.where(F.col("candidates") <= max_candidates)
        )
        if oversized_ranges.isEmpty():
            break
        candidates = filter_to_ranges(oversized_ranges)
        bucket = linear_bucket

    ranges = union_all(narrowed_ranges)
    candidates = filter_to_ranges(ranges.where("candidates > 0")).repartition("group")
    return union_all(
        [ranges.where("candidates = 0"), _find_median_bucket(candidates, value)]
    )


def _find_median_bucket(values_df: DataFrame, bucket: Column) -> DataFrame:
    """Return the ``low`` to ``high`` range containing each series' median. ``bucket`` must be non-decreasing in value.

    ``candidates`` counts the values in the range, and is 0 when ``low`` and ``high`` are the middle values themselves.
    ``lean`` is the number of values excluded above the range minus the number excluded below it.
    """
    histogram = summarize(
        values_df,
        *_SERIES_KEYS,
        bucket.alias("bucket"),
        size=F.count("value"),
        low=F.min("value"),
        high=F.max("value"),
        lean=F.max("lean") if "lean" in values_df.columns else F.lit(0),
    )
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("bucket")
    cumulative_count = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    count_above = total_count - cumulative_count
    count_below = cumulative_count - F.col("size")
    # A bucket contains a middle value when its size is at least the difference between the counts above and below it.
    median_buckets = histogram.withColumn(
        "lean", F.col("lean") + count_above - count_below
    ).where("abs(lean) <= size")

    # If two buckets qualify, the middle values are the maximum of the lower one and the minimum of the upper one.
    spans_two_buckets = F.count("*") == 2
    return summarize(
        median_buckets,
        *_SERIES_KEYS,
        candidates=F.when(
            ~spans_two_buckets & (F.min("low") < F.max("high")), F.sum("size")
        ).otherwise(0),
        low=F.when(spans_two_buckets, F.min("high")).otherwise(F.min("low")),
        high=F.when(spans_two_buckets, F.max("low")).otherwise(F.max("high")),
        lean=F.max("lean"),
    )
