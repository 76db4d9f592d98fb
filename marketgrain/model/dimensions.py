"""Dimension table builders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.text import display_label
from marketgrain.functions.times import calendar_parts, to_calendar_date
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup
from marketgrain.operators.medians import exact_medians

ZIP_PREFIX_COLUMN = "geolocation_zip_code_prefix"
COORDINATE_SOURCE_COLUMNS = {
    "latitude": "geolocation_lat",
    "longitude": "geolocation_lng",
}
UNKNOWN_CATEGORY = "Unknown"


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return median coordinates per zip prefix. Medians are robust to outliers such as flipped signs or (0, 0)."""
    return exact_medians(geolocation, ZIP_PREFIX_COLUMN, COORDINATE_SOURCE_COLUMNS)


def with_coordinates(
    df: DataFrame, coordinates: DataFrame, prefix_column: str
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` by zip prefix. Both are null for unmatched prefixes."""
    return lookup(df, coordinates, prefix_column, ZIP_PREFIX_COLUMN)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add each product's English category name and label. The label falls back to the source name, then 'Unknown'."""
    category_labels = translation.withColumn(
        "category_english", display_label("product_category_name_english")
    )
    label = F.coalesce(
        "category_english",
        display_label("product_category_name"),
        F.lit(UNKNOWN_CATEGORY),
    )
    return lookup(products, category_labels, "product_category_name").withColumn(
        "category_english", label
    )


def dim_category(labelled_products: DataFrame) -> DataFrame:
    """Return the distinct category labels. Items get their label from products, so this covers items too."""
    return (
        labelled_products.select("category_english")
        .distinct()
        .orderBy("category_english")
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first purchase to the last."""
    ts_column = "order_purchase_timestamp"
    dates = summarize(
        orders,
        days=F.sequence(
            to_calendar_date(F.min(ts_column)), to_calendar_date(F.max(ts_column))
        ),
    )
    return dates.select(F.explode("days").alias("date")).withColumns(
        calendar_parts("date")
    )
