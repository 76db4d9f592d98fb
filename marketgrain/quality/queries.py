"""Data quality queries over a directory of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrain.model.star import Model
from marketgrain.quality import anomalies, findings, grain, relationships
from marketgrain.sources.inputs import Sources
from marketgrain.sources.scratch import scratch_folder


def data_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's size, duplicate and missing value counts, and date ranges, as written to CSV."""
    return findings.write_audit(
        Sources.from_folder(spark, source_dir), scratch_folder(spark, "audit")
    )


def relationship_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts of orphan rows, duplicate keys and lookup gaps, as written to CSV."""
    return findings.write_checks(
        Sources.from_folder(spark, source_dir), scratch_folder(spark, "checks")
    )


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return foreign key values that have no parent row."""
    return relationships.orphan_keys(Sources.from_folder(spark, source_dir))


def lookup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return zip prefixes and categories that are missing from the lookup tables."""
    return relationships.lookup_gaps(Sources.from_folder(spark, source_dir))


def key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null, distinct and duplicate counts for each candidate key."""
    return grain.key_profile(Sources.from_folder(spark, source_dir))


def join_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each join against its declared cardinality and report any fan-out."""
    return grain.join_cardinality_check(Sources.from_folder(spark, source_dir))


def shipping_limit_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order items whose shipping limit is after the latest purchase in the dataset."""
    return anomalies.shipping_limit_flags(Sources.from_folder(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose payments differ from the amount charged."""
    return anomalies.payment_reconciliation(Sources.from_folder(spark, source_dir))


def order_timeline_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose timestamps are missing, out of sequence or inconsistent with their status."""
    return anomalies.order_timeline_flags(Sources.from_folder(spark, source_dir))


def geolocation_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return zip prefixes with observations more than 100 km from their median point."""
    sources = Sources.from_folder(spark, source_dir)
    return anomalies.geolocation_outliers(
        Model.derive(sources).dim_geolocation, sources.geolocation
    )
