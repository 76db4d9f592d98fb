"""Delivered sales for all eight grouping sets of month, state and category, with exact distinct counts in each.

A cube with distinct counts would shuffle every sale once per grouping set and distinct aggregate. Instead, each order
and buyer is flagged at its first occurrence in a group. The flags are additive, so the cube runs only on rows
pre-aggregated to the finest grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import grouping_set_name, alias_columns, summarize
from marketgrain.operators.joins import lookup
from marketgrain.reports.sales import delivered_sales

DIMENSIONS = ("month", "state", "category")


def sales_cube(model: Model) -> DataFrame:
    """Return one row per ``grain`` and group.

    Dimensions outside the grain are null. For dimensions in the grain, null is a regular grouping value.
    """
    flags = _first_occurrence_flags()
    purchases = _aggregate_purchases(model).withColumns(
        {f"first in {grain}": flag for grain, flag in flags.items()}
    )
    additive_measures = {
        name: F.sum(name)
        for name in ("revenue", "lines", "category_orders", "whole_orders")
    }
    buyer_counts = {
        f"buyers in {grain}": F.count_if(f"first in {grain}") for grain in flags
    }
    preaggregated = summarize(
        purchases, *DIMENSIONS, **additive_measures, **buyer_counts
    )

    grain = grouping_set_name(DIMENSIONS)
    measures = {
        "product_revenue": sum_money("revenue"),
        "item_lines": F.sum("lines"),
        "orders": F.when(
            F.grouping("category") == 0, F.sum("category_orders")
        ).otherwise(F.sum("whole_orders")),
        "buyers": F.coalesce(
            *[F.when(grain == name, F.sum(f"buyers in {name}")) for name in flags]
        ),
    }
    return (
        preaggregated.cube(*DIMENSIONS)
        .agg(grain.alias("grain"), *alias_columns(measures))
        .select("grain", *DIMENSIONS, *measures)
    )


def _aggregate_purchases(model: Model) -> DataFrame:
    """Aggregate delivered sales to one row per buyer, month, state and category.

    An order has a single month and state, so ``whole_orders`` counts it once, in its first category. Every window in
    this module runs after an aggregation, so a partition holds at most an order's categories or a buyer's cube cells.
    """
    orders = lookup(model.orders, model.customers, "customer_id")
    sales = delivered_sales(
        orders, model.fact_order_items, "category_english"
    ).withColumnsRenamed(
        {
            "purchase_month": "month",
            "customer_state": "state",
            "category_english": "category",
        }
    )
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    return summarize(
        sales.withColumn("is_first_category", is_first_category),
        "customer_unique_id",
        *DIMENSIONS,
        revenue=F.sum("revenue"),
        lines=F.sum("lines"),
        category_orders=F.count("*"),
        whole_orders=F.count_if("is_first_category"),
    )


def _first_occurrence_flags() -> dict[str, Column]:
    """Return, per grain, a flag for each non-null buyer's first :func:`_aggregate_purchases` row in a group.

    Every subset of the three dimensions is a prefix of one of their three rotations, so three sorts cover all grains.
    """
    has_buyer_id = F.col("customer_unique_id").isNotNull()
    flags: dict[str, Column] = {}
    for start in range(len(DIMENSIONS)):
        rotation = DIMENSIONS[start:] + DIMENSIONS[:start]
        buyer_window = Window.partitionBy("customer_unique_id").orderBy(*rotation)
        is_first = F.row_number().over(buyer_window) == 1
        flags.setdefault("total", has_buyer_id & is_first)
        for prefix_length, dimension in enumerate(rotation, start=1):
            is_first |= (
                ~F.lag(dimension).over(buyer_window).eqNullSafe(F.col(dimension))
            )
            flags.setdefault(
                "+".join(
                    name for name in DIMENSIONS if name in rotation[:prefix_length]
                ),
                has_buyer_id & is_first,
            )
    return flags
