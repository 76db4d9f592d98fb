"""Streaming jobs that maintain tables from review records."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgrain.functions.times import (
    elapsed_days,
    elapsed_seconds,
    timestamp_ntz_literal,
)
from marketgrain.model.facts import fact_reviews_by_order, with_timing_columns
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.sources.files import read_manifest, update_manifest
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.schemas import to_ddl
from marketgrain.streaming.job import StreamJob

_COMPLAINTS_SCHEMA = {
    "order_id": "string",
    "review_id": "string",
    "review_score": "int",
    "days_late": "double",
}


class LiveReviewsByOrder(StreamJob):
    """Maintains the per-order review fact table. Each micro-batch upserts only the orders with new reviews."""

    def start(self, reviews: DataFrame) -> StreamingQuery:
        """Start the streaming query over review records."""
        return self._start_batches(fact_reviews_by_order(reviews), self._fact.upsert)

    def read(self) -> DataFrame:
        """Return the fact table as of the last completed micro-batch."""
        return self._fact.read()

    @property
    def _fact(self) -> KeyedTable:
        return self._table(
            "fact_reviews_by_order", MODEL_SCHEMAS["fact_reviews_by_order"]
        )


@dataclass(frozen=True)
class LateDeliveryComplaints(StreamJob):
    """Appends low-score reviews answered within ``window_days`` of a late delivery. Either event may arrive first.

    Only late deliveries and low-score reviews enter the join state, where they are retained indefinitely by default.
    If the streams have a known maximum event lateness, set ``max_disorder`` (e.g. ``"60 days"``) to add watermarks
    that evict older state.

    To mitigate skew, an order's reviews are salted across up to ``salts`` tasks and its delivery is replicated for each
    salt. The default, the square root of the state partition count, balances a hot key's load per task against the
    replication cost. Like the partition count, the salt count is fixed on the first start.
    """

    worst_score: int = 2
    window_days: int = 30
    max_disorder: str | None = None
    salts: int | None = None

    def start(self, orders: DataFrame, reviews: DataFrame) -> StreamingQuery:
        """Start the stream-stream join of orders and review records."""
        delivered_col = "order_delivered_customer_date"
        num_salts = self._fixed_salts()
        late_orders = (
            with_timing_columns(orders)
            .where("delivery_late")
            .select(
                F.col("order_id").alias("late_order_id"),
                _to_utc_instant(delivered_col).alias("delivered_at"),
                elapsed_days("order_estimated_delivery_date", delivered_col).alias(
                    "days_late"
                ),
                F.explode(F.lit(list(range(num_salts)))).alias("copy"),
            )
        )
        poor_reviews = reviews.where(F.col("review_score") <= self.worst_score).where(
            "review_answer_timestamp IS NOT NULL"
        )
        # Compute the partition id in a separate projection. In the final one it would block pushdown of the join's
        # not-null filters, which Spark drops while a stream is idle; a restart then would fail the state schema check.
        poor_reviews = poor_reviews.withColumn("task", F.spark_partition_id()).select(
            "order_id",
            "review_id",
            "review_score",
            _to_utc_instant("review_answer_timestamp").alias("answered_at"),
            F.pmod(F.hash("review_id", "task"), F.lit(num_salts)).alias("salt"),
        )
        if self.max_disorder:
            late_orders = late_orders.withWatermark("delivered_at", self.max_disorder)
            poor_reviews = poor_reviews.withWatermark("answered_at", self.max_disorder)

        in_window = f"answered_at >= delivered_at AND answered_at <= delivered_at + INTERVAL {self.window_days} DAYS"
        complaints = poor_reviews.join(
            late_orders,
            F.expr(f"order_id = late_order_id AND salt = copy AND {in_window}"),
        )
        return self._start(
            complaints.select(*_COMPLAINTS_SCHEMA)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        """Return the complaints from all completed micro-batches."""
        return self.spark.read.schema(to_ddl(_COMPLAINTS_SCHEMA)).parquet(self._path)

    def _fixed_salts(self) -> int:
        if "salts" not in read_manifest(self.spark, self.folder):
            num_partitions = self.state_partitions or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            update_manifest(
                self.spark,
                self.folder,
                salts=self.salts or math.ceil(math.sqrt(num_partitions)),
            )
        return read_manifest(self.spark, self.folder)["salts"]

    @property
    def _path(self) -> str:
        return f"{self.folder}/complaints"


def _to_utc_instant(timestamp_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, since watermarks require the ``timestamp`` type."""
    return F.timestamp_seconds(
        elapsed_seconds(timestamp_ntz_literal("1970-01-01"), timestamp_col)
    )
