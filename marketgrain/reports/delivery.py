"""Reports on delivery time, late deliveries and their effect on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.geo import great_circle_km
from marketgrain.functions.numbers import round_half_away, true_fraction
from marketgrain.functions.times import elapsed_days
from marketgrain.model.dimensions import with_coordinates
from marketgrain.model.facts import is_delivered_with_timestamps
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup
from marketgrain.operators.ranking import sort_by_rank

# Published labels for an order's three possible delivery results.
LATE = "Late"
ON_TIME = "On time or early"
UNKNOWN_OUTCOME = "Unknown / not delivered"


def delivery_aggregates() -> dict[str, Column]:
    """Return unrounded aggregate expressions for delivered orders with timestamps."""
    return {
        "avg_delivery_days": F.avg("delivery_days"),
        "late_rate": true_fraction("delivery_late"),
    }


def delivery_kpis(model: Model) -> DataFrame:
    """Return one row with the average delivery time and late percentage of delivered orders with timestamps."""
    return summarize(
        model.orders.where(is_delivered_with_timestamps()),
        avg_delivery_days=round_half_away(F.avg("delivery_days")),
        late_orders=F.count_if("delivery_late"),
        delivered_orders_with_dates=F.count("*"),
        late_pct=round_half_away(100 * true_fraction("delivery_late")),
    )


def delivery_by_lateness(model: Model) -> DataFrame:
    """Return the average delivery time for late and on-time deliveries."""
    deliveries = model.orders.where(is_delivered_with_timestamps())
    return summarize(
        deliveries,
        "delivery_late",
        avg_delivery_days=F.avg("delivery_days"),
        orders=F.count("*"),
    )


def delivery_stages(model: Model) -> DataFrame:
    """Return average approval, seller handling and carrier transit days by purchase month and lateness.

    Only deliveries with all four timestamps are included, so the three stages sum to the total delivery time.
    """
    approval_column = "order_approved_at"
    handover_column = "order_delivered_carrier_date"
    stages = summarize(
        model.orders.where(is_delivered_with_timestamps()).dropna(
            subset=[approval_column, handover_column]
        ),
        F.col("purchase_month").alias("month"),
        "delivery_late",
        orders=F.count("*"),
        avg_approval_days=F.avg(
            elapsed_days("order_purchase_timestamp", approval_column)
        ),
        avg_handling_days=F.avg(elapsed_days(approval_column, handover_column)),
        avg_transit_days=F.avg(
            elapsed_days(handover_column, "order_delivered_customer_date")
        ),
        avg_delivery_days=F.avg("delivery_days"),
    )
    return stages.orderBy("month", "delivery_late")


def delivery_review(model: Model) -> DataFrame:
    """Count all orders by delivery result, with the average score of the reviewed orders."""
    is_late = F.col("delivery_late")
    results = summarize(
        model.grains.scores,
        F.when(is_late, LATE)
        .when(~is_late, ON_TIME)
        .otherwise(UNKNOWN_OUTCOME)
        .alias("delivery_result"),
        avg_review_score=round_half_away(F.avg("avg_review_score")),
        orders=F.count("*"),
    )
    return results.orderBy("delivery_result")


def category_delivery(model: Model) -> DataFrame:
    """Return the average delivery time and review score by category, slowest first.

    An order counts once in each of its categories.
    """
    category_metrics = summarize(
        model.grains.category_scores.where(is_delivered_with_timestamps()),
        F.col("category_english").alias("category"),
        avg_delivery_days=round_half_away(F.avg("delivery_days")),
        avg_review_score=round_half_away(F.avg("avg_review_score")),
        orders=F.count("*"),
    )
    return sort_by_rank(category_metrics, "avg_delivery_days", "category")


def delivery_by_distance(model: Model, band_km: int = 250) -> DataFrame:
    """Return the average delivery time and late rate of shipments by seller-to-customer distance band.

    A shipment is a distinct pair of delivered order and seller.
    """
    deliveries = lookup(
        model.orders.where(is_delivered_with_timestamps()),
        model.dim_customers,
        "customer_id",
    )
    order_sellers = model.items.select("order_id", "seller_id").dropna().distinct()
    shipments = lookup(
        order_sellers, sellers_with_coordinates(model), "seller_id"
    ).join(deliveries, "order_id")
    distance = great_circle_km(
        "seller_latitude", "seller_longitude", "latitude", "longitude"
    )
    band = (F.floor(distance / band_km) * band_km).cast("int").alias("band_start_km")
    return summarize(
        shipments, band, shipments=F.count("*"), **delivery_aggregates()
    ).orderBy("band_start_km")


def sellers_with_coordinates(model: Model) -> DataFrame:
    """Return each seller with the coordinates of its zip prefix."""
    geocoded_sellers = with_coordinates(
        model.dim_sellers, model.dim_geolocation, "seller_zip_code_prefix"
    )
    return geocoded_sellers.selectExpr(
        "seller_id", "latitude AS seller_latitude", "longitude AS seller_longitude"
    )
