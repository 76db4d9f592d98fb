"""Build the DataFrame for each panel of the interactive dashboard.

Unlike the standard reports, panels exclude null labels, coalesce null sums to 0 and do not round their metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.dashboard.scope import Scope
from marketgrain.functions.numbers import sum_money, coalesce_zero, safe_divide
from marketgrain.model.facts import fact_reviews_by_order, is_delivered_with_timestamps
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import aggregate_and_join, lookup
from marketgrain.operators.ranking import sort_by_rank
from marketgrain.reports.delivery import delivery_aggregates


def kpis(scope: Scope) -> DataFrame:
    """Return one row with revenue, order count, distinct customers and average order value, all 0 for an empty scope."""
    totals = summarize(scope.order_totals, **_order_metrics())
    return totals.withColumn(
        "average_order_value", coalesce_zero(safe_divide("revenue", "orders"))
    )


def monthly_trend(scope: Scope) -> DataFrame:
    """Return revenue and order count by purchase month.

    Orders without items are counted. Revenue is null for a month that contains only such orders.
    """
    month = F.col("purchase_month").alias("order_month")
    trend = summarize(
        scope.order_totals, month, revenue=sum_money("revenue"), orders=F.count("*")
    )
    return trend.orderBy("order_month")


def category_sales(scope: Scope, limit: int | None = None) -> DataFrame:
    """Return revenue and distinct order count by category, highest revenue first."""
    sales = scope.item_totals("category_english")
    totals = summarize(
        sales, "category_english", revenue=_total_revenue(), orders=F.count("*")
    )
    return sort_by_rank(totals, "revenue", "category_english", limit)


def top_products(scope: Scope, limit: int = 15) -> DataFrame:
    """Return the top product ids by revenue, including ids missing from the product dimension."""
    totals = summarize(
        scope.item_totals("product_id"),
        "product_id",
        revenue=_total_revenue(),
        lines=F.sum("lines"),
    )
    return sort_by_rank(totals, "revenue", "product_id", limit)


def state_sales(scope: Scope, limit: int | None = None) -> DataFrame:
    """Return revenue, order count and distinct customers by customer state, highest revenue first.

    Orders without items are excluded.
    """
    sales = scope.order_totals.where("item_lines > 0 AND customer_state IS NOT NULL")
    return sort_by_rank(
        summarize(sales, "customer_state", **_order_metrics()),
        "revenue",
        "customer_state",
        limit,
    )


def experience_kpis(scope: Scope) -> DataFrame:
    """Return one row with average review score, average delivery time and late delivery rate.

    The average score weights each review record equally, rather than each order.
    """
    score_aggregates = {
        "score_total": F.sum("review_score"),
        "scores": F.count("review_score"),
    }
    orders = aggregate_and_join(
        scope.orders,
        scope.narrow(scope.model.fact_reviews),
        "order_id",
        **score_aggregates,
    )
    delivery_columns = {
        name: F.when(is_delivered_with_timestamps(), F.col(name))
        for name in ("delivery_days", "delivery_late")
    }
    return summarize(
        orders.withColumns(delivery_columns),
        avg_review_score=safe_divide(F.sum("score_total"), F.sum("scores")),
        **delivery_aggregates(),
    )


def delivery_reviews(scope: Scope) -> DataFrame:
    """Return the delivery time, late flag and average score of each reviewed, delivered order with timestamps."""
    reviewed_orders = scope.orders.where(is_delivered_with_timestamps()).join(
        _get_order_scores(scope), "order_id"
    )
    return reviewed_orders.select(
        "order_id", "delivery_days", "delivery_late", "avg_review_score"
    )


def delivery_review_grid(scope: Scope) -> DataFrame:
    """Count :func:`delivery_reviews` rows by whole delivery days, rounded score and late flag.

    Binning keeps the result small enough to plot at any data volume. Orders whose reviews have no score are counted
    under a null score.
    """
    return summarize(
        delivery_reviews(scope),
        F.floor("delivery_days").cast("int").alias("delivery_day"),
        F.round("avg_review_score").cast("int").alias("score"),
        "delivery_late",
        orders=F.count("*"),
    )


def category_experience(scope: Scope) -> DataFrame:
    """Return average delivery time and average order review score by category, slowest first.

    Only delivered orders with timestamps are included.
    """
    deliveries = lookup(
        scope.orders.where(is_delivered_with_timestamps()),
        _get_order_scores(scope),
        "order_id",
    )
    totals = summarize(
        scope.item_totals("category_english").join(deliveries, "order_id"),
        "category_english",
        avg_delivery_days=F.avg("delivery_days"),
        orders=F.count("*"),
        avg_review_score=F.avg("avg_review_score"),
        reviewed_orders=F.count("review_records"),
    )
    return sort_by_rank(totals, "avg_delivery_days", "category_english")


def category_reviews(scope: Scope) -> DataFrame:
    """Return average review score and reviewed order count by category, lowest score first.

    Only delivered orders with timestamps are included.
    """
    reviewed_categories = category_experience(scope).where("reviewed_orders > 0")
    scores = reviewed_categories.selectExpr(
        "category_english", "avg_review_score", "reviewed_orders AS orders"
    )
    return scores.orderBy(F.asc_nulls_last("avg_review_score"), "category_english")


def review_scores(scope: Scope) -> DataFrame:
    """Count review records by score."""
    per_order = scope.record_totals(
        scope.model.fact_reviews, "review_score", records=F.count("*")
    )
    return summarize(
        per_order, F.col("review_score").alias("score"), reviews=F.sum("records")
    ).orderBy("score")


def payments(scope: Scope) -> DataFrame:
    """Aggregate payments by method. A payment counts in full even if a category filter matches only part of its order."""
    per_order = scope.record_totals(
        scope.model.fact_payments,
        "payment_type",
        value=F.sum("payment_value"),
        records=F.count("*"),
        installments=F.sum("payment_installments"),
        plans=F.count("payment_installments"),
    )
    return summarize(
        per_order,
        "payment_type",
        recorded_value=coalesce_zero(sum_money("value")),
        payment_records=F.sum("records"),
        avg_installments=safe_divide(F.sum("installments"), F.sum("plans")),
    )


def _get_order_scores(scope: Scope) -> DataFrame:
    return fact_reviews_by_order(scope.narrow(scope.model.fact_reviews))


def _total_revenue() -> Column:
    return coalesce_zero(sum_money("revenue"))


def _order_metrics() -> dict[str, Column]:
    return {
        "revenue": _total_revenue(),
        "orders": F.count("*"),
        "customers": F.count_distinct("customer_unique_id"),
    }
