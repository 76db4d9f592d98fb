"""Anomaly detection for inconsistent source rows. Rows are reported, never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.geo import great_circle_km
from marketgrain.functions.numbers import coalesce_zero
from marketgrain.functions.times import elapsed_days
from marketgrain.model.dimensions import ZIP_PREFIX_COLUMN, with_coordinates
from marketgrain.model.facts import DELIVERED
from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.operators.joins import aggregate_and_join
from marketgrain.sources.inputs import Sources

TIMELINE_RULES = {
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "handed_over_before_purchase": "order_delivered_carrier_date < order_purchase_timestamp",
    "handed_over_before_approval": "order_delivered_carrier_date < order_approved_at",
    "arrived_before_approval": "order_delivered_customer_date < order_approved_at",
    "arrived_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "arrived_before_handover": "order_delivered_customer_date < order_delivered_carrier_date",
    "arrived_but_not_delivered": f"order_delivered_customer_date IS NOT NULL AND NOT order_status <=> '{DELIVERED}'",
    "delivered_without_approval": f"order_status = '{DELIVERED}' AND order_approved_at IS NULL",
    "delivered_without_handover": f"order_status = '{DELIVERED}' AND order_delivered_carrier_date IS NULL",
    "delivered_without_arrival": f"order_status = '{DELIVERED}' AND order_delivered_customer_date IS NULL",
    "delivered_without_estimate": f"order_status = '{DELIVERED}' AND order_estimated_delivery_date IS NULL",
    "no_purchase_time": "order_purchase_timestamp IS NULL",
}


def order_timeline_flags(sources: Sources) -> DataFrame:
    """Return one row per order and violated timeline rule. These orders distort or are excluded from delivery metrics."""
    violations = F.array(
        *[F.when(F.expr(rule), name) for name, rule in TIMELINE_RULES.items()]
    )
    invalid_orders = sources.orders.where(
        " OR ".join(f"({rule})" for rule in TIMELINE_RULES.values())
    )
    return invalid_orders.select(
        "order_id", "order_status", F.explode(violations).alias("finding")
    ).dropna(subset="finding")


def geolocation_outliers(
    median_points: DataFrame, geolocation: DataFrame, threshold_km: float = 100
) -> DataFrame:
    """Return outlier counts for zip prefixes with observations far from their median point (e.g. flipped signs)."""
    observations = with_coordinates(geolocation, median_points, ZIP_PREFIX_COLUMN)
    distance = great_circle_km(
        "geolocation_lat", "geolocation_lng", "latitude", "longitude"
    )
    prefix_stats = summarize(
        observations.select(ZIP_PREFIX_COLUMN, distance.alias("km")),
        ZIP_PREFIX_COLUMN,
        located_observations=F.count("km"),
        outliers=F.count_if(F.col("km") > threshold_km),
        farthest_km=F.floor(F.max("km")),
    )
    return prefix_stats.where("outliers > 0")


def shipping_limit_flags(sources: Sources) -> DataFrame:
    """Return order items whose shipping limit is after the latest purchase in the dataset, with the gap in days."""
    last_purchase = sources.orders.agg(F.max("order_purchase_timestamp")).scalar()
    return sources.items.where(F.col("shipping_limit_date") > last_purchase).select(
        "order_id",
        "order_item_id",
        "shipping_limit_date",
        elapsed_days(last_purchase, "shipping_limit_date").alias("days_beyond"),
    )


def payment_reconciliation(sources: Sources) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight by a cent or more, with the mismatch type."""
    entries = union_all(
        [
            sources.items.selectExpr(
                "order_id", "price", "freight_value", "true AS is_item"
            ),
            sources.payments.selectExpr(
                "order_id", "payment_value", "false AS is_item"
            ),
        ]
    )
    balances = aggregate_and_join(
        sources.orders.select("order_id"),
        entries,
        "order_id",
        how="inner",
        charged=coalesce_zero(F.sum("price")) + coalesce_zero(F.sum("freight_value")),
        paid=coalesce_zero(F.sum("payment_value")),
        has_items=F.bool_or("is_item"),
        only_items=F.bool_and("is_item"),
    ).withColumn("difference", F.col("paid") - F.col("charged"))
    mismatch_type = (
        F.when(~F.col("has_items"), "no_items")
        .when(F.col("only_items"), "no_payment")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    amounts = [F.col(name).cast("double") for name in ("charged", "paid", "difference")]
    return balances.where("difference <> 0").select(
        "order_id", *amounts, mismatch_type.alias("finding")
    )
