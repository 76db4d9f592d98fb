"""Delivered product revenue by month, category, product and state.

Items are pre-aggregated per order before the join to orders. This avoids join skew from very large orders and
replaces a distinct count of orders with a plain row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money
from marketgrain.model.facts import is_delivered
from marketgrain.model.grains import item_totals
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.ranking import sort_by_rank

TOP_PRODUCTS_LIMIT = 20


def is_sale() -> Column:
    """Return a predicate for delivered orders that have items. Applies to orders joined with their item totals."""
    return is_delivered() & F.col("lines").isNotNull()


def delivered_sales(
    orders: DataFrame, items: DataFrame, *item_columns: str
) -> DataFrame:
    """Aggregate ``revenue`` and ``lines`` by delivered order and ``item_columns``."""
    return summarize(items, "order_id", *item_columns, **item_totals()).join(
        orders.where(is_delivered()), "order_id"
    )


def sales_aggregates() -> dict[str, Column]:
    """Return the revenue and order count aggregates for delivered orders with item totals."""
    return {"product_revenue": sum_money("revenue"), "orders": F.count("*")}


def monthly_sales(model: Model) -> DataFrame:
    """Return revenue and order count by purchase month. Months without sales are omitted."""
    return sales_by_month(model.grains.sales.where(is_sale())).orderBy("month")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate the given delivered sales as in :func:`monthly_sales`, without sorting."""
    return summarize(
        sales, F.col("purchase_month").alias("month"), **sales_aggregates()
    )


def category_sales(model: Model) -> DataFrame:
    """Return revenue, order count and line item count by category, highest revenue first.

    An order counts once in each of its categories.
    """
    sales = model.grains.category_sales.where(is_delivered())
    category = F.col("category_english").alias("category")
    totals = summarize(sales, category, **sales_aggregates(), item_lines=F.sum("lines"))
    return sort_by_rank(totals, "product_revenue", "category")


def top_categories(model: Model, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` categories by revenue."""
    return category_sales(model).limit(limit).drop("item_lines")


def product_sales(model: Model) -> DataFrame:
    """Return revenue, order count and line item count for products in ``dim_products``, highest revenue first.

    Categories are joined after aggregation, once per product rather than once per item.
    """
    sales = delivered_sales(model.orders, model.items, "product_id")
    totals = summarize(
        sales, "product_id", **sales_aggregates(), item_lines=F.sum("lines")
    )
    products = model.dim_products.selectExpr(
        "product_id", "category_english AS category"
    )
    return sort_by_rank(
        products.join(totals, "product_id"), "product_revenue", "product_id"
    )


def top_products(model: Model, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top ``limit`` products in ``dim_products`` by revenue."""
    return product_sales(model).limit(limit)


def state_sales(model: Model) -> DataFrame:
    """Return revenue, order count and distinct buyer count by customer state, highest revenue first."""
    sales = (
        model.grains.sales.where(is_sale())
        .select("customer_id", "revenue")
        .join(model.customers, "customer_id")
    )
    state = F.col("customer_state").alias("state")
    totals = summarize(
        sales,
        state,
        **sales_aggregates(),
        customers=F.count_distinct("customer_unique_id"),
    )
    return sort_by_rank(totals, "product_revenue", "state")
