"""Predefined reports, each computed directly from a folder of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.model.star import Model
from marketgrain.reports import (
    baskets,
    buyers,
    cube,
    delivery,
    headlines,
    orders,
    payments,
    reviews,
    sales,
    sellers,
)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered revenue and order count by purchase month."""
    return sales.monthly_sales(Model.from_folder(spark, source_dir))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered revenue, order count and line item count by category."""
    return sales.category_sales(Model.from_folder(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 15 categories by delivered revenue."""
    return sales.top_categories(Model.from_folder(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 products by delivered revenue."""
    return sales.top_products(Model.from_folder(spark, source_dir))


def state_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered revenue, order count and buyer count by customer state."""
    return sales.state_sales(Model.from_folder(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered sales for every combination of month, state and category, with subtotals."""
    return cube.sales_cube(Model.from_folder(spark, source_dir))


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each buyer's order count, delivered revenue and repeat status."""
    return buyers.customer_metrics(Model.from_folder(spark, source_dir))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the identified buyers who ordered more than once."""
    return buyers.repeat_buyers(Model.from_folder(spark, source_dir))


def buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return repeat purchases over time, with buyers grouped into cohorts by first-order month."""
    return buyers.buyer_cohorts(Model.from_folder(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item, payment and review totals for each order."""
    return orders.order_totals(Model.from_folder(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's revenue, delivery time, late delivery rate and review score."""
    return sellers.seller_scorecard(Model.from_folder(spark, source_dir))


def payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return usage, value and average installments by payment method."""
    return payments.payment_methods(Model.from_folder(spark, source_dir))


def installment_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment record count and value by number of installments."""
    return payments.installment_patterns(Model.from_folder(spark, source_dir))


def delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average delivery time and the percentage of late deliveries."""
    return delivery.delivery_kpis(Model.from_folder(spark, source_dir))


def delivery_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average delivery time for late and on-time deliveries."""
    return delivery.delivery_by_lateness(Model.from_folder(spark, source_dir))


def delivery_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approval, handling and transit days for late and on-time deliveries, by month."""
    return delivery.delivery_stages(Model.from_folder(spark, source_dir))


def delivery_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return review scores for late, on-time and undelivered orders."""
    return delivery.delivery_review(Model.from_folder(spark, source_dir))


def category_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivery time and review score by category."""
    return delivery.category_delivery(Model.from_folder(spark, source_dir))


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivery time and lateness by distance between seller and customer."""
    return delivery.delivery_by_distance(Model.from_folder(spark, source_dir))


def review_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by their average review score."""
    return reviews.review_distribution(Model.from_folder(spark, source_dir))


def review_linked_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of orders that share review IDs."""
    return reviews.review_linked_orders(Model.from_folder(spark, source_dir))


def headline_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the headline metrics for the whole snapshot."""
    return headlines.headline_summary(Model.from_folder(spark, source_dir))


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the eight KPIs shown on the offline dashboard."""
    return headlines.dashboard_kpis(Model.from_folder(spark, source_dir))


def dashboard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the single-row metrics table for the published dashboard."""
    return headlines.dashboard_metrics(Model.from_folder(spark, source_dir))


def buyer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and delivered revenue (RFM)."""
    return buyers.buyer_value_scores(Model.from_folder(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that are repeatedly bought in the same order, with their lift."""
    return baskets.products_bought_together(Model.from_folder(spark, source_dir))
