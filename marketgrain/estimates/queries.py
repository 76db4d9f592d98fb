"""Approximate queries over a directory of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.estimates import buyers, quantiles
from marketgrain.model.star import Model
from marketgrain.sources.inputs import Sources
from marketgrain.sources.scratch import scratch_folder


def approx_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a buyer sketch per state and month, then compute all four grains from the stored sketches."""
    sketch_dir = scratch_folder(spark, "sketches")
    buyers.store_buyer_sketches(Model.from_folder(spark, source_dir), sketch_dir)
    return buyers.approx_buyers(buyers.read_buyer_sketches(spark, sketch_dir))


def approx_prefix_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median coordinates of each postal prefix."""
    return quantiles.approx_prefix_medians(
        Sources.from_folder(spark, source_dir).geolocation
    )


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times by customer state."""
    return quantiles.approx_delivery_percentiles(Model.from_folder(spark, source_dir))
