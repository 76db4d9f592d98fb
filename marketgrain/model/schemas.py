"""Schema definitions for the model tables."""

from __future__ import annotations

from marketgrain.sources.schemas import (
    CUSTOMERS_SCHEMA,
    ITEMS_SCHEMA,
    MONEY_TYPE,
    ORDERS_SCHEMA,
    PAYMENTS_SCHEMA,
    PRODUCTS_SCHEMA,
    REVIEWS_SCHEMA,
    SELLERS_SCHEMA,
    Schema,
)

COORDINATE_SCHEMA = {"latitude": "double", "longitude": "double"}

MODEL_SCHEMAS: dict[str, Schema] = {
    "dim_date": {
        "date": "date",
        "year": "int",
        "quarter": "string",
        "month_number": "int",
        "month_name": "string",
        "year_month": "string",
        "year_month_sort": "int",
    },
    "dim_geolocation": {"geolocation_zip_code_prefix": "string", **COORDINATE_SCHEMA},
    "dim_customers": {**CUSTOMERS_SCHEMA, **COORDINATE_SCHEMA},
    "dim_products": {
        **PRODUCTS_SCHEMA,
        "product_category_name_english": "string",
        "category_english": "string",
    },
    "dim_category": {"category_english": "string"},
    "dim_sellers": SELLERS_SCHEMA,
    "fact_orders": {
        **ORDERS_SCHEMA,
        "customer_unique_id": "string",
        "purchase_date": "date",
        "purchase_month": "string",
        "delivery_days": "double",
        "delivery_late": "boolean",
    },
    "fact_order_items": {
        **ITEMS_SCHEMA,
        "category_english": "string",
        "item_revenue": MONEY_TYPE,
        "item_total_with_freight": "decimal(19,2)",
    },
    "fact_payments": PAYMENTS_SCHEMA,
    "fact_reviews": REVIEWS_SCHEMA,
    "fact_reviews_by_order": {
        "order_id": "string",
        "avg_review_score": "double",
        "review_records": "bigint",
    },
    "fact_order_category": {
        "order_id": "string",
        "category_english": "string",
        "category_product_revenue": "double",
        "category_freight": "double",
        "item_lines": "bigint",
        "order_status": "string",
        "delivery_days": "double",
        "delivery_late": "boolean",
        "avg_review_score": "double",
    },
}
