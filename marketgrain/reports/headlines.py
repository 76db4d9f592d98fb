"""Single-row KPI summaries of the whole snapshot.

Their definitions differ intentionally. The summary divides revenue by all delivered orders and counts identified buyers
only. The dashboard divides by delivered orders that have items, and groups all orders with no buyer ID as one buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import (
    sum_money,
    coalesce_zero,
    safe_divide,
    round_half_away,
    true_fraction,
)
from marketgrain.model.facts import is_delivered_with_timestamps, is_delivered
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import unpivot_values, align_by_keys, summarize
from marketgrain.operators.joins import lookup
from marketgrain.operators.ranking import leader
from marketgrain.reports.buyers import repeat_buyers
from marketgrain.reports.delivery import delivery_aggregates
from marketgrain.reports.sales import is_sale, sales_aggregates


def headline_summary(model: Model) -> DataFrame:
    """Return unrounded revenue, delivery, review and repeat-buyer metrics, plus the top category and state."""
    deliveries = summarize(
        model.orders.where(is_delivered()),
        delivered_orders=F.count("*"),
        avg_delivery_days=F.avg("delivery_days"),
        dated_deliveries=F.count("delivery_days"),
        late_share=true_fraction(
            F.when(is_delivered_with_timestamps(), F.col("delivery_late"))
        ),
    )
    reviews = summarize(
        model.fact_reviews_by_order,
        avg_review_score=safe_divide(F.sum("avg_review_score"), F.count("*")),
        reviewed_orders=F.count("*"),
    )
    buyers = repeat_buyers(model)
    return align_by_keys(
        [deliveries, reviews, buyers, _revenue_and_leaders(model)]
    ).select(
        "product_revenue",
        "delivered_orders",
        safe_divide("product_revenue", "delivered_orders").alias("average_order_value"),
        "avg_delivery_days",
        "dated_deliveries",
        "late_share",
        *reviews.columns,
        *buyers.columns,
        "top_category",
        "top_category_revenue",
        "top_state",
        "top_state_revenue",
    )


def dashboard_kpis(model: Model) -> DataFrame:
    """Return the eight KPIs shown on the offline dashboard. The two rates are unrounded fractions."""
    return align_by_keys(
        [
            *_compute_dashboard_metrics(model),
            repeat_buyers(model, identified_only=False),
        ]
    ).select(
        F.col("product_revenue").alias("revenue"),
        "orders",
        round_half_away(safe_divide("product_revenue", "orders")).alias("aov"),
        round_half_away("avg_delivery_days").alias("delivery"),
        F.col("late_rate").alias("late"),
        round_half_away("order_score").alias("review"),
        F.col("repeat_share").alias("repeat"),
        "review_rows",
    )


def dashboard_metrics(model: Model) -> DataFrame:
    """Return the metrics table that is published with the reports."""
    return align_by_keys(_compute_dashboard_metrics(model)).select(
        "product_revenue",
        F.col("orders").alias("delivered_orders"),
        round_half_away(safe_divide("product_revenue", "orders")).alias(
            "average_order_value"
        ),
        round_half_away("avg_delivery_days").alias("average_delivery_days"),
        round_half_away("late_rate", 3).alias("late_delivery_rate"),
        round_half_away("order_score").alias("average_order_review"),
    )


def _revenue_and_leaders(model: Model) -> DataFrame:
    """Compute total revenue and the top category and state in one pass over the items.

    Orders with no matching customer row are excluded from the state ranking.
    """
    customers = model.customers.selectExpr(
        "customer_id", "customer_state", "true AS has_customer"
    )
    sales = lookup(
        model.grains.category_sales.where(is_delivered()), customers, "customer_id"
    )
    labels = {"category": F.col("category_english"), "state": F.col("customer_state")}
    is_category = F.col("ranking") == "category"
    unpivoted = sales.select("*", unpivot_values(labels, "ranking", "label")).where(
        is_category | F.col("has_customer")
    )
    return summarize(
        summarize(unpivoted, "ranking", "label", revenue=F.sum("revenue")),
        product_revenue=coalesce_zero(sum_money(F.when(is_category, F.col("revenue")))),
        top_category=leader("revenue", "label", is_category),
        top_category_revenue=F.max(F.when(is_category, F.col("revenue"))).cast(
            "double"
        ),
        top_state=leader("revenue", "label", ~is_category),
        top_state_revenue=F.max(F.when(~is_category, F.col("revenue"))).cast("double"),
    )


def _compute_dashboard_metrics(model: Model) -> list[DataFrame]:
    return [
        summarize(model.grains.sales.where(is_sale()), **sales_aggregates()),
        summarize(
            model.orders.where(is_delivered_with_timestamps()), **delivery_aggregates()
        ),
        summarize(
            model.fact_reviews_by_order,
            order_score=F.avg("avg_review_score"),
            review_rows=coalesce_zero(F.sum("review_records")),
        ),
    ]
