"""Reports on review records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.components import connected_components
from marketgrain.operators.keys import count_rows_per_key
from marketgrain.sources.scratch import materialize


def review_distribution(model: Model) -> DataFrame:
    """Count reviewed orders by average score. Scores are not rounded, so 1.5 is a separate bucket."""
    score = F.col("avg_review_score").alias("review_score")
    return summarize(model.fact_reviews_by_order, score, orders=F.count("*")).orderBy(
        "review_score"
    )


def review_linked_orders(model: Model) -> DataFrame:
    """Group orders linked directly or transitively by review ID, to show where one review counts for several orders."""
    reviews = model.fact_reviews.select("order_id", "review_id")
    # Duplicate review IDs are rare, so filtering on them keeps nearly all rows out of the graph.
    duplicate_ids = materialize(
        count_rows_per_key(reviews.select("review_id")).where("rows > 1"),
        "repeated-reviews",
    )
    linked_orders = connected_components(
        reviews.join(duplicate_ids, "review_id", "left_semi"), "order_id", "review_id"
    )
    linked_orders = materialize(linked_orders, "linked-orders")
    group_stats = summarize(
        reviews.join(linked_orders, "order_id"),
        "component",
        group_id=F.min("order_id"),
        group_orders=F.count_distinct("order_id"),
        group_reviews=F.count_distinct("review_id"),
    )
    return linked_orders.join(
        materialize(group_stats, "linked-groups"), "component"
    ).drop("component")
