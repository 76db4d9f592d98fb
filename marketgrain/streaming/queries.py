"""Backfill each streaming job into scratch space from a folder of Parquet sources and return its output table."""

from __future__ import annotations

import math
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from marketgrain.sources.inputs import SourceFolder, Sources
from marketgrain.sources.scratch import scratch_folder
from marketgrain.streaming.feeds import backfill_feed
from marketgrain.streaming.job import StreamJob
from marketgrain.streaming.orders import DailyOrderChanges, LiveOrderStatus
from marketgrain.streaming.reviews import LateDeliveryComplaints, LiveReviewsByOrder
from marketgrain.streaming.sales import LiveMonthlySales

BACKFILL_BATCHES = 3
ROWS_PER_STATE_PARTITION = 20_000

Job = TypeVar("Job", bound=StreamJob)


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all order items and return monthly sales for delivered orders."""
    job = _create_job(LiveMonthlySales, spark, source_dir, "items")
    job.start(
        _open_backfill_feed(spark, source_dir, "items"),
        Sources.from_folder(spark, source_dir).orders,
    ).awaitTermination()
    return job.read()


def stream_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all order updates and return order counts and delivery metrics by current status."""
    job = _create_job(LiveOrderStatus, spark, source_dir, "order_updates")
    job.start(
        _open_backfill_feed(spark, source_dir, "order_updates")
    ).awaitTermination()
    return job.read()


def stream_daily_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all order updates and return on-time and late change counts by day and status."""
    job = _create_job(DailyOrderChanges, spark, source_dir, "order_updates")
    job.start(
        _open_backfill_feed(spark, source_dir, "order_updates")
    ).awaitTermination()
    return job.read()


def stream_reviews_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all reviews and return the per-order review fact table."""
    job = _create_job(LiveReviewsByOrder, spark, source_dir, "reviews")
    job.start(_open_backfill_feed(spark, source_dir, "reviews")).awaitTermination()
    return job.read()


def stream_late_delivery_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all orders and reviews and return low-scoring reviews that follow a late delivery."""
    job = _create_job(LateDeliveryComplaints, spark, source_dir, "reviews")
    job.start(
        _open_backfill_feed(spark, source_dir, "orders"),
        _open_backfill_feed(spark, source_dir, "reviews"),
    ).awaitTermination()
    return job.read()


def _open_backfill_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return backfill_feed(spark, SourceFolder(source_dir), name, BACKFILL_BATCHES)


def _create_job(
    job_class: type[Job], spark: SparkSession, source_dir: str, name: str
) -> Job:
    """Create a job with state partitions sized to its input, since Spark commits every partition in every batch."""
    target_partitions = math.ceil(
        Sources.from_folder(spark, source_dir)[name].count() / ROWS_PER_STATE_PARTITION
    )
    num_partitions = min(
        max(target_partitions, 2), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return job_class(
        spark, scratch_folder(spark, "stream"), state_partitions=num_partitions
    )
