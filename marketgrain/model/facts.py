"""Fact table builders, and the definitions of "delivered" and "late" shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money, coalesce_zero
from marketgrain.functions.times import to_calendar_date, elapsed_days, to_year_month
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup

DELIVERED = "delivered"


def is_delivered() -> Column:
    """Match orders whose status is exactly 'delivered' (case- and whitespace-sensitive)."""
    return F.col("order_status") == DELIVERED


def is_delivered_with_timestamps() -> Column:
    """Match delivered orders that have both a purchase and a delivery timestamp."""
    return is_delivered() & F.col("delivery_days").isNotNull()


def with_timing_columns(orders: DataFrame) -> DataFrame:
    """Add the purchase date and month, delivery duration and late flag to orders.

    The duration is computed for any status and may be negative. The flag is null unless the order is delivered and has
    a delivery timestamp. An order without an estimated delivery date is not considered late.
    """
    purchased_at = F.col("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    is_late = F.coalesce(
        delivered_at > F.col("order_estimated_delivery_date"), F.lit(False)
    )
    return orders.withColumns(
        {
            "purchase_date": to_calendar_date(purchased_at),
            "purchase_month": to_year_month(purchased_at),
            "delivery_days": elapsed_days(purchased_at, delivered_at),
            "delivery_late": F.when(is_delivered() & delivered_at.isNotNull(), is_late),
        }
    )


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order, with ``customer_unique_id`` and the timing columns."""
    return with_timing_columns(
        lookup(
            orders, customers.select("customer_id", "customer_unique_id"), "customer_id"
        )
    )


def fact_order_items(items: DataFrame, labelled_products: DataFrame) -> DataFrame:
    """Return one row per unit sold, with its category (null for unknown products). Revenue excludes freight."""
    categorised = lookup(
        items, labelled_products.select("product_id", "category_english"), "product_id"
    )
    return categorised.selectExpr(
        "*", "price AS item_revenue", "price + freight_value AS item_total_with_freight"
    )


def fact_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Return the mean score and review count per order, so every reviewed order has equal weight."""
    return summarize(
        reviews,
        "order_id",
        avg_review_score=F.avg("review_score"),
        review_records=F.count("*"),
    )


def fact_order_category(
    item_facts: DataFrame, orders: DataFrame, reviews_by_order: DataFrame
) -> DataFrame:
    """Return item totals per order and non-null category, with the order's delivery metrics and review score."""
    scores = reviews_by_order.select("order_id", "avg_review_score")
    return lookup(order_categories(item_facts, orders), scores, "order_id")


def order_categories(item_facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return item totals per order and non-null category, with the order's delivery metrics."""
    category_totals = summarize(
        item_facts.where(F.col("category_english").isNotNull()),
        "order_id",
        "category_english",
        category_product_revenue=coalesce_zero(sum_money("price")),
        category_freight=coalesce_zero(sum_money("freight_value")),
        item_lines=F.count("*"),
    )
    delivery_metrics = orders.select(
        "order_id", "order_status", "delivery_days", "delivery_late"
    )
    return lookup(category_totals, delivery_metrics, "order_id")
