"""Reports with one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_all
from marketgrain.operators.joins import aggregate_and_join


def order_totals(model: Model) -> DataFrame:
    """Return item, payment and review totals for each order.

    The three tables are unioned rather than joined, which avoids join fan-out and aggregates them in a single shuffle.
    """
    records = union_all(
        [
            model.items.selectExpr("order_id", "1 AS item", "price", "freight_value"),
            model.fact_payments.selectExpr("order_id", "1 AS payment", "payment_value"),
            model.fact_reviews.selectExpr("order_id", "1 AS review", "review_score"),
        ]
    )
    totals = {
        "item_lines": F.count("item"),
        "product_revenue": sum_money("price"),
        "freight_value": sum_money("freight_value"),
        "payment_records": F.count("payment"),
        "payment_value": sum_money("payment_value"),
        "review_records": F.count("review"),
    }
    orders = model.orders.select("order_id", "order_status")
    joined = aggregate_and_join(
        orders, records, "order_id", **totals, avg_review_score=F.avg("review_score")
    )
    return joined.fillna(0, subset=list(totals))
