"""ML queries over a directory of Parquet sources. Predictions are returned alongside actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.learning import categories, comments, delivery, forecast, zones
from marketgrain.model.star import Model
from marketgrain.sources.inputs import Sources

TRAINING_CUTOFF = "2024-05-01"
FORECAST_MONTH = "2024-09"


def customer_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customer postal prefixes into twelve geographic zones."""
    return zones.customer_zones(Model.from_folder(spark, source_dir))


def predict_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the late-delivery probability of each order since the training cutoff."""
    return delivery.predict_late_delivery(
        Model.from_folder(spark, source_dir), TRAINING_CUTOFF
    )


def predict_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the delivery duration of each order since the training cutoff."""
    return delivery.predict_delivery_days(
        Model.from_folder(spark, source_dir), TRAINING_CUTOFF
    )


def classify_review_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the complaint probability of each comment since the training cutoff."""
    return comments.classify_review_comments(
        Sources.from_folder(spark, source_dir).reviews, TRAINING_CUTOFF
    )


def suggest_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each product's category from its weight and dimensions."""
    return categories.suggest_product_category(
        Sources.from_folder(spark, source_dir).products
    )


def forecast_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each state's forecast and actual revenue for the forecast month."""
    return forecast.forecast_state_revenue(
        Model.from_folder(spark, source_dir), FORECAST_MONTH
    )
