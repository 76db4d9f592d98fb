"""Load raw CSV records from a folder into scratch tables. Single-source loaders return one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.sources.csv_records import load_records
from marketgrain.sources.deliveries import ingest_delivery
from marketgrain.sources.inputs import Sources
from marketgrain.sources.schemas import RECORD_FEEDS
from marketgrain.sources.scratch import scratch_folder


def load_orders_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load order records, converting invalid timestamps to null."""
    return _load_source(spark, source_dir, "orders")


def load_items_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load item records with exact decimal amounts, converting unparseable numbers to null."""
    return _load_source(spark, source_dir, "items")


def load_reviews_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load review records, preserving quoted and multi-line comments."""
    return _load_source(spark, source_dir, "reviews")


def load_customers_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customer records, keeping IDs and zip code prefixes as strings."""
    return _load_source(spark, source_dir, "customers")


def load_payments_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load payment records with exact decimal amounts, converting unparseable numbers to null."""
    return _load_source(spark, source_dir, "payments")


def ingest_csv_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all nine sources and report per-column counts of loaded, missing and lost values."""
    return ingest_delivery(
        Sources.from_folder(spark, source_dir), scratch_folder(spark, "delivery")
    )


def _load_source(spark: SparkSession, source_dir: str, source_name: str) -> DataFrame:
    records = Sources.from_folder(spark, source_dir)[RECORD_FEEDS[source_name]]
    return load_records(
        records, source_name, scratch_folder(spark, "records")
    ).outcome()
