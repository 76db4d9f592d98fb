"""The standard set of published reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import (
    create_label_rows,
    union_all,
    union_with_label,
    summarize,
)
from marketgrain.reports import buyers, delivery, headlines, payments, reviews, sales
from marketgrain.sources.schemas import Schema


@dataclass(frozen=True)
class Report:
    """A report's compute function, published schema, and the control total column used to reconcile copies of it."""

    compute: Callable[[Model], DataFrame]
    schema: Schema
    control_column: str


_SALES_SCHEMA = {"product_revenue": "double", "orders": "bigint"}

REPORTS = {
    "monthly_sales": Report(
        sales.monthly_sales, {"month": "string", **_SALES_SCHEMA}, "product_revenue"
    ),
    "category_sales": Report(
        sales.category_sales,
        {"category": "string", **_SALES_SCHEMA, "item_lines": "bigint"},
        "product_revenue",
    ),
    "top_products": Report(
        sales.top_products,
        {
            "product_id": "string",
            "category": "string",
            **_SALES_SCHEMA,
            "item_lines": "bigint",
        },
        "product_revenue",
    ),
    "state_sales": Report(
        sales.state_sales,
        {"state": "string", **_SALES_SCHEMA, "customers": "bigint"},
        "product_revenue",
    ),
    "payment_methods": Report(
        payments.payment_methods,
        {
            "payment_type": "string",
            "payment_records": "bigint",
            "orders_using_method": "bigint",
            "recorded_payment_value": "double",
            "avg_installments": "double",
        },
        "recorded_payment_value",
    ),
    "review_distribution": Report(
        reviews.review_distribution,
        {"review_score": "double", "orders": "bigint"},
        "orders",
    ),
    "delivery_review": Report(
        delivery.delivery_review,
        {"delivery_result": "string", "avg_review_score": "double", "orders": "bigint"},
        "orders",
    ),
    "category_delivery": Report(
        delivery.category_delivery,
        {
            "category": "string",
            "avg_delivery_days": "double",
            "avg_review_score": "double",
            "orders": "bigint",
        },
        "orders",
    ),
    "customer_metrics": Report(
        buyers.customer_metrics,
        {
            "customer_unique_id": "string",
            "orders": "bigint",
            "delivered_orders": "bigint",
            "delivered_product_revenue": "double",
            "customer_type": "string",
        },
        "delivered_product_revenue",
    ),
    "dashboard_metrics": Report(
        headlines.dashboard_metrics,
        {
            "product_revenue": "double",
            "delivered_orders": "bigint",
            "average_order_value": "double",
            "average_delivery_days": "double",
            "late_delivery_rate": "double",
            "average_order_review": "double",
        },
        "product_revenue",
    ),
}

REPORT_ALIASES = {"region_sales": "state_sales"}
"""Reports that are also published under a second name."""

PUBLISHED_REPORTS = {
    **REPORTS,
    **{alias: REPORTS[original] for alias, original in REPORT_ALIASES.items()},
}

PUBLISHABLE_REPORTS = {
    **PUBLISHED_REPORTS,
    "product_sales": replace(REPORTS["top_products"], compute=sales.product_sales),
}
"""The standard reports plus those published only on request."""

REPORT_TABLES = (
    "dim_customers",
    "dim_products",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews_by_order",
)
"""The model tables that the standard reports read."""


def control_totals(results: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` (column sum) of each named single-column DataFrame."""
    amounts = {
        name: result.toDF("amount").selectExpr(
            "CAST(amount AS decimal(28,2)) AS amount", "1 AS row"
        )
        for name, result in results.items()
    }
    combined = union_with_label(amounts, label_column)
    combined = union_all(
        [combined, create_label_rows(combined.sparkSession, results, label_column)]
    )
    return summarize(
        combined,
        label_column,
        row_count=F.count("row"),
        control_total=sum_money("amount"),
    )
