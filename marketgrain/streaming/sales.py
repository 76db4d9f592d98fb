"""Streaming aggregation of order items into monthly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgrain.model.facts import is_delivered, with_timing_columns
from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.stored_lookup import BucketedLookup
from marketgrain.streaming.job import StreamJob, add_to_totals, deduplicate_stream


class LiveMonthlySales(StreamJob):
    """Maintains revenue and an exact distinct count of delivered orders by purchase month.

    Each item adds its price to revenue, and each order is counted when its id is first seen. Only ids are kept in state.
    """

    def start(self, items: DataFrame, orders: DataFrame) -> StreamingQuery:
        """Start the streaming query over order items. ``orders`` is a static table that is read once per start."""
        order_months = (
            with_timing_columns(orders)
            .where(is_delivered())
            .selectExpr("order_id", "purchase_month AS month")
        )
        month_lookup = BucketedLookup(order_months, "order_id")
        new_orders = deduplicate_stream(items.select("order_id")).withColumn(
            "first_line", F.lit(1)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            order_totals = summarize(
                batch_df,
                "order_id",
                product_revenue=F.sum("price"),
                orders=F.count("first_line"),
            )
            add_to_totals(
                self._report,
                ["month"],
                order_totals.join(month_lookup.near(batch_df), "order_id"),
                batch_id,
            )

        return self._start_batches(
            union_all([items.select("order_id", "price"), new_orders]), process_batch
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed micro-batch."""
        return self._report.read().selectExpr(
            "month", "double(product_revenue) AS product_revenue", "orders"
        )

    @property
    def _report(self) -> KeyedTable:
        return self._table(
            "monthly_sales",
            {"month": "string", "product_revenue": "decimal(28,2)", "orders": "bigint"},
        )
