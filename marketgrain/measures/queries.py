"""Predefined measure queries that run directly on a folder of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.measures import pages
from marketgrain.measures.conditions import Between
from marketgrain.measures.evaluation import evaluate
from marketgrain.model.star import Model


def measures_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate all sixteen measures over the whole model."""
    return evaluate(Model.from_folder(spark, source_dir))


def measures_by_month_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate order, item, payment and review measures by purchase month and customer state."""
    measures = [
        "orders",
        "customers",
        "product_revenue",
        "freight_value",
        "payment_value",
        "average_order_value",
        "average_order_review",
        "late_delivery_rate",
    ]
    return evaluate(
        Model.from_folder(spark, source_dir), measures, ["year_month", "customer_state"]
    )


def measures_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate measures by category. The category filters item measures, but not order or payment measures."""
    measures = [
        "product_revenue",
        "orders_with_selected_items",
        "selected_category_aov",
        "category_review_score",
        "category_delivery_days",
        "orders",
        "payment_value",
        "average_order_value",
    ]
    result = evaluate(
        Model.from_folder(spark, source_dir), measures, ["category_english"]
    )
    return result.where("category_english IS NOT NULL")


def measures_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate measures by order status. Delivered-order measures override the status, so they repeat on every row."""
    measures = [
        "orders",
        "product_revenue",
        "average_delivery_days",
        "delivered_orders",
        "dated_delivered_orders",
        "late_delivered_orders",
        "late_delivery_rate",
        "category_delivery_days",
    ]
    return evaluate(
        Model.from_folder(spark, source_dir), measures, ["order_status"]
    ).where("order_status IS NOT NULL")


def measures_one_way_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quarterly sales for one seller state alongside all voucher payments and all orders."""
    measures = [
        "product_revenue",
        "orders_with_selected_items",
        "payment_value",
        "orders",
        "average_order_value",
        "selected_category_aov",
    ]
    filters = {"seller_state": ["KV"], "payment_type": ["voucher"], "date": Between()}
    return evaluate(
        Model.from_folder(spark, source_dir), measures, ["year", "quarter"], filters
    )


def measures_by_year_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate all measures by year and category for the largest states, with payments filtered to cards."""
    filters = {
        "customer_state": ["KV", "ZR", "TL"],
        "payment_type": ["credit_card", "debit_card"],
    }
    return evaluate(
        Model.from_folder(spark, source_dir),
        by=["year", "category_english"],
        filters=filters,
    )


def executive_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the executive page for one financial year's delivered and shipped orders in the largest states."""
    filters = {
        "purchase_date": Between("2023-07-01", "2024-06-30"),
        "order_status": ["delivered", "shipped"],
        "customer_state": ["KV", "ZR", "TL"],
    }
    return pages.executive_overview(Model.from_folder(spark, source_dir), filters)


def sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales page for two categories and the uncategorised products."""
    filters = {"category_english": ["Camping Gear", "Desk Lamps", "Unknown"]}
    return pages.sales_overview(Model.from_folder(spark, source_dir), filters)


def customer_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer page without filters."""
    return pages.customer_geography(Model.from_folder(spark, source_dir))


def experience_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the experience page, filtering the score card to scores up to 3 and the category card to two categories."""
    filters = {
        "avg_review_score": Between(high=3),
        "category_english": ["Camping Gear", "Board Games"],
    }
    return pages.experience_overview(Model.from_folder(spark, source_dir), filters)
