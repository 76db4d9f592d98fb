"""Ranking utilities with a fixed sort order: value descending, then label ascending, with nulls last in both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_rank(
    df: DataFrame, value_col: str, label_col: str, limit: int | None = None
) -> DataFrame:
    """Sort rows in ranking order. With a limit, each task keeps only its top rows, avoiding a global sort."""
    sorted_df = df.orderBy(*_ranking_order(value_col, label_col))
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_n_per_group(
    df: DataFrame, group_col: str, value_col: str, label_col: str, limit: int
) -> DataFrame:
    """Return each group's top rows with a 1-based rank in ``place``. Spark also applies the limit pre-shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*_ranking_order(value_col, label_col))
    )
    return df.withColumn("place", rank).where(F.col("place") <= limit)


def leader(value_col: str, label_col: str, condition: Column | None = None) -> Column:
    """Return an aggregate for the top-ranked row's label, optionally restricted to rows matching ``condition``."""
    sort_key = F.struct(
        F.isnull(value_col), -F.col(value_col), F.isnull(label_col), label_col
    )
    return F.min_by(
        label_col, sort_key if condition is None else F.when(condition, sort_key)
    )


def quantile_score(df: DataFrame, value_col: str, num_quantiles: int) -> Column:
    """Score a non-null numeric column as ``1 + floor(num_quantiles * fraction of rows with a smaller value)``.

    The result is exact. Distinct values are ranked within log-scale buckets, and cumulative bucket counts convert
    those ranks to global ranks. Only the minimum value of each quantile is collected to the driver.
    """
    value = F.col(value_col).cast("double")
    counts = (
        df.groupBy(value_col)
        .count()
        .withColumn("bucket", F.floor(F.signum(value) * F.log1p(F.abs(value)) * 256))
    )
    cumulative_count = F.sum("size").over(Window.orderBy("bucket"))
    buckets = (
        counts.groupBy("bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn("through", cumulative_count)
    )
    count_at_or_above = F.sum("count").over(
        Window.partitionBy("bucket").orderBy(F.desc(value_col))
    )
    ranked_df = counts.join(buckets, "bucket").withColumn(
        "below", F.col("through") - count_at_or_above
    )
    thresholds = ranked_df.groupBy(
        F.expr(f"1 + {num_quantiles} * below div {max(df.count(), 1)}")
    ).agg(F.min(value_col))
    score = F.lit(1)
    for quantile, threshold in sorted(thresholds.collect()):
        score = F.when(F.col(value_col) >= threshold, quantile).otherwise(score)
    return score


def _ranking_order(value_col: str, label_col: str) -> list[Column]:
    return [F.desc_nulls_last(value_col), F.asc_nulls_last(label_col)]
