"""Dashboard panel queries with preset filters, computed directly from a folder of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.dashboard import panels, scope
from marketgrain.dashboard.scope import Filters, Scope
from marketgrain.functions.numbers import coalesce_zero
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_with_label

LARGEST_STATES = Filters(
    "2023-03",
    "2024-06",
    ("delivered", "shipped", "canceled"),
    states=("KV", "ZR", "TL"),
)
LEISURE_SALES = Filters(
    "2023-03",
    "2024-06",
    ("delivered", "shipped"),
    categories=("Camping Gear", "Board Games", "3D Print-Parts"),
)
COMPARED_SCOPES = {
    "states": LARGEST_STATES,
    "categories": Filters(
        statuses=("delivered",), categories=("Camping Gear", "Board Games")
    ),
    "no_status": Filters(statuses=()),
}


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the available and default values for each filter."""
    return scope.filter_options(Model.from_folder(spark, source_dir))


def scope_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders in each of ``COMPARED_SCOPES``, with their line item count and revenue after filtering."""
    model = Model.from_folder(spark, source_dir)
    totals = {
        name: Scope(model, filters).order_totals
        for name, filters in COMPARED_SCOPES.items()
    }
    revenue = coalesce_zero("revenue").cast("double").alias("revenue")
    return union_with_label(totals, "scope").select(
        "scope", "order_id", "item_lines", revenue
    )


def scoped_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, order count, distinct customers and average order value for the leisure categories."""
    return panels.kpis(Scope(Model.from_folder(spark, source_dir), LEISURE_SALES))


def scoped_state_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, order count and distinct customers by state for the leisure categories."""
    return panels.state_sales(
        Scope(Model.from_folder(spark, source_dir), LEISURE_SALES)
    )


def scoped_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payments by method for orders with an item in a leisure category."""
    return panels.payments(Scope(Model.from_folder(spark, source_dir), LEISURE_SALES))


def scoped_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue and order count for the largest states."""
    return panels.monthly_trend(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_experience_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average review score, average delivery time and late delivery rate for the largest states."""
    return panels.experience_kpis(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and order count by category for the largest states."""
    return panels.category_sales(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 15 products by revenue for the largest states."""
    return panels.top_products(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_delivery_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivery time and review score of each reviewed delivery in the largest states."""
    return panels.delivery_reviews(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_category_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average delivery time and average order review score by category for the largest states."""
    return panels.category_experience(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count review records by score for the largest states."""
    return panels.review_scores(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_category_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average review score by category for the largest states, lowest score first."""
    return panels.category_reviews(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )


def scoped_delivery_review_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reviewed deliveries in the largest states by whole delivery days, rounded score and late flag."""
    return panels.delivery_review_grid(
        Scope(Model.from_folder(spark, source_dir), LARGEST_STATES)
    )
