"""Reports on sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money, true_fraction
from marketgrain.model.facts import is_delivered_with_timestamps, is_delivered
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import aggregate_and_join, lookup
from marketgrain.sources.scratch import materialize


def seller_scorecard(model: Model) -> DataFrame:
    """Return each seller's delivered revenue, delivery time, late delivery rate and review score.

    An order counts once per seller.
    """
    shipments = summarize(
        model.items,
        "order_id",
        "seller_id",
        revenue=F.sum("price"),
        freight=F.sum("freight_value"),
    )
    delivered = lookup(
        model.orders.where(is_delivered()), model.fact_reviews_by_order, "order_id"
    )
    # Materializing this side forces a new shuffle, so Spark can split partitions skewed by an order with many sellers.
    order_columns = (
        "order_id",
        "order_status",
        "delivery_days",
        "delivery_late",
        "avg_review_score",
    )
    delivered = materialize(delivered.select(*order_columns), "delivered-orders")
    scorecard = aggregate_and_join(
        model.dim_sellers.select("seller_id", "seller_state"),
        shipments.join(delivered, "order_id"),
        "seller_id",
        product_revenue=sum_money("revenue"),
        freight_value=sum_money("freight"),
        orders=F.count("*"),
        avg_delivery_days=F.avg("delivery_days"),
        late_rate=true_fraction(
            F.when(is_delivered_with_timestamps(), F.col("delivery_late"))
        ),
        avg_review_score=F.avg("avg_review_score"),
    )
    return scorecard.fillna(0, subset=["product_revenue", "freight_value", "orders"])
