"""Standalone queries that each build one model table from a folder of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.model import dimensions
from marketgrain.model.star import Model
from marketgrain.sources.inputs import Sources


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the median coordinates of each zip prefix."""
    return dimensions.dim_geolocation(
        Sources.from_folder(spark, source_dir).geolocation
    )


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer records with the coordinates of their zip prefix."""
    return Model.from_folder(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with their English category name and label. Fails on duplicate translation keys."""
    return Model.from_folder(spark, source_dir, checked=["translation"]).dim_products


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct product category labels."""
    return Model.from_folder(spark, source_dir).dim_category


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a daily calendar covering the purchase date range."""
    return Model.from_folder(spark, source_dir).dim_date


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with ``customer_unique_id`` and the timing columns. Fails on duplicate customer keys."""
    return Model.from_folder(spark, source_dir, checked=["customers"]).fact_orders


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return items with category, revenue and total. Fails on duplicate product or translation keys."""
    return Model.from_folder(
        spark, source_dir, checked=["products", "translation"]
    ).fact_order_items


def fact_reviews_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean score and review count of each reviewed order."""
    return Model.from_folder(spark, source_dir).fact_reviews_by_order


def fact_order_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order and category. Fails on duplicate order, product or translation keys."""
    return Model.from_folder(
        spark, source_dir, checked=["orders", "products", "translation"]
    ).fact_order_category
