"""Medians and percentiles from quantile sketches. Each estimate is an observed value near the requested rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.model.dimensions import COORDINATE_SOURCE_COLUMNS, ZIP_PREFIX_COLUMN
from marketgrain.model.facts import is_delivered_with_timestamps
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup


def approx_prefix_medians(
    geolocation: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return each postal prefix's observation count and median coordinates, within a relative ``rank_error``."""
    medians = {
        name: F.percentile_approx(
            F.nanvl(column, F.lit(None)), 0.5, round(1 / rank_error)
        )
        for name, column in COORDINATE_SOURCE_COLUMNS.items()
    }
    return summarize(
        geolocation.where(F.col(ZIP_PREFIX_COLUMN).isNotNull()),
        ZIP_PREFIX_COLUMN,
        observations=F.count("*"),
        **medians,
    )


def approx_delivery_percentiles(
    model: Model, percentiles: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate duration percentiles of timestamped deliveries by customer state, as columns such as ``p90_days``."""
    deliveries = lookup(
        model.orders.where(is_delivered_with_timestamps()),
        model.customers,
        "customer_id",
    )
    estimates = F.percentile_approx(
        "delivery_days", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    percentile_columns = {
        f"p{p}_days": estimates[index] for index, p in enumerate(percentiles)
    }
    return summarize(
        deliveries,
        F.col("customer_state").alias("state"),
        orders=F.count("*"),
        **percentile_columns,
    )
