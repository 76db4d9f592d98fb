"""Input rows for measure aggregation: filtered facts joined to their inherited attributes."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.times import calendar_parts
from marketgrain.measures.conditions import Condition, apply_filters
from marketgrain.measures.definitions import (
    CALENDAR_ATTRIBUTES,
    CHILD_FACTS,
    CUSTOMER_ATTRIBUTES,
    LOCATION_ATTRIBUTES,
    ORDER_ATTRIBUTES,
    ORDER_FACT,
    PLAIN_ITEM_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SELLER_ATTRIBUTES,
)
from marketgrain.model.dimensions import ZIP_PREFIX_COLUMN
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.operators.joins import lookup


def build_measure_rows(
    model: Model,
    facts: Mapping[str, Collection[str]],
    attributes: Collection[str],
    filters: Mapping[str, Condition],
    per_order: bool,
) -> DataFrame:
    """Return the amount columns requested in ``facts`` with ``attributes``, each of which must apply to every fact.

    If orders are needed or ``per_order`` is set, the unioned child facts are pre-aggregated by order and child-level
    attributes. Adding the orders then takes a single join with no fan-out.
    """
    child_attributes = [name for name in attributes if name not in ORDER_ATTRIBUTES]
    order_filters = {
        name: condition
        for name, condition in filters.items()
        if name in ORDER_ATTRIBUTES
    }
    order_attributes = {*attributes, *order_filters} - set(child_attributes)
    child_facts = [fact for fact in CHILD_FACTS if fact in facts]
    if not child_facts:
        return _build_order_rows(model, order_attributes, order_filters)

    needs_orders = ORDER_FACT in facts or bool(order_attributes)
    df = union_all(
        _build_child_rows(model, fact, facts[fact], child_attributes, filters)
        for fact in child_facts
    )
    if needs_orders or per_order:
        aggregates = {name: F.sum(name) for fact in child_facts for name in facts[fact]}
        df = (
            summarize(df, "order_id", *child_attributes, **aggregates)
            if aggregates
            else df.distinct()
        )
    if not needs_orders:
        return df

    # Orphan rows get null order attributes. A null-rejecting filter lets Spark convert this to an inner join.
    join_type = "full" if ORDER_FACT in facts else "left"
    orders = _build_order_rows(model, order_attributes, {}).withColumnRenamed(
        "order_id", "_order_id"
    )
    joined = df.join(orders, F.col("order_id") == F.col("_order_id"), join_type)
    return apply_filters(
        joined.withColumn("order_id", F.coalesce("order_id", "_order_id")),
        order_filters,
    )


def _build_order_rows(
    model: Model, attributes: set[str], filters: Mapping[str, Condition]
) -> DataFrame:
    orders = model.orders.withColumn("_order", F.lit(1))
    if attributes & CUSTOMER_ATTRIBUTES:
        customers = model.customers.withColumn(
            "known_customer", F.col("customer_id").isNotNull()
        )
        orders = lookup(orders, customers, "customer_id").fillna(
            False, subset=["known_customer"]
        )
    if attributes & LOCATION_ATTRIBUTES:
        coordinates = model.dim_geolocation.withColumn(
            "customer_zip_code_prefix", F.col(ZIP_PREFIX_COLUMN)
        )
        orders = lookup(orders, coordinates, "customer_zip_code_prefix")
    if attributes & CALENDAR_ATTRIBUTES:
        orders = orders.withColumns(
            {"date": F.col("purchase_date"), **calendar_parts("purchase_date")}
        )
    return apply_filters(orders, filters)


def _build_child_rows(
    model: Model,
    fact: str,
    amounts: Collection[str],
    child_attributes: list[str],
    filters: Mapping[str, Condition],
) -> DataFrame:
    definition = CHILD_FACTS[fact]
    child_filters = {
        name: condition
        for name, condition in filters.items()
        if name in definition.own_attributes
    }
    if fact == "fact_order_items":
        df = _build_item_rows(model, {*child_attributes, *child_filters})
    elif fact == "fact_order_category" and "_category_score" not in amounts:
        df = model.order_categories
    else:
        df = model[fact]
    amount_exprs = [f"{definition.amounts[name]} AS {name}" for name in amounts]
    return apply_filters(df, child_filters).selectExpr(
        "order_id", *child_attributes, *amount_exprs
    )


def _build_item_rows(model: Model, attributes: set[str]) -> DataFrame:
    items = (
        model.items if attributes <= PLAIN_ITEM_ATTRIBUTES else model.fact_order_items
    )
    if attributes & PRODUCT_ATTRIBUTES:
        items = lookup(items, model.dim_products.drop("category_english"), "product_id")
    if attributes & SELLER_ATTRIBUTES:
        items = lookup(items, model.dim_sellers, "seller_id")
    return items
