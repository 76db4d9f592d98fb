"""Explicit input schemas. Schema inference is avoided because it reads the zip code prefix ``00409`` as 409."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
"""Mapping of column names to SQL types, in column order."""

MONEY_TYPE = "decimal(18,2)"

CUSTOMERS_SCHEMA = {
    "customer_id": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "string",
    "customer_city": "string",
    "customer_state": "string",
}
GEOLOCATION_SCHEMA = {
    "geolocation_zip_code_prefix": "string",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
    "geolocation_city": "string",
    "geolocation_state": "string",
}
ITEMS_SCHEMA = {
    "order_id": "string",
    "order_item_id": "int",
    "product_id": "string",
    "seller_id": "string",
    "shipping_limit_date": "timestamp_ntz",
    "price": MONEY_TYPE,
    "freight_value": MONEY_TYPE,
}
PAYMENTS_SCHEMA = {
    "order_id": "string",
    "payment_sequential": "int",
    "payment_type": "string",
    "payment_installments": "int",
    "payment_value": MONEY_TYPE,
}
REVIEWS_SCHEMA = {
    "review_id": "string",
    "order_id": "string",
    "review_score": "int",
    "review_comment_title": "string",
    "review_comment_message": "string",
    "review_creation_date": "timestamp_ntz",
    "review_answer_timestamp": "timestamp_ntz",
}
ORDERS_SCHEMA = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_approved_at": "timestamp_ntz",
    "order_delivered_carrier_date": "timestamp_ntz",
    "order_delivered_customer_date": "timestamp_ntz",
    "order_estimated_delivery_date": "timestamp_ntz",
}
# The "lenght" misspelling matches the marketplace's export.
PRODUCTS_SCHEMA = {
    "product_id": "string",
    "product_category_name": "string",
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "int",
    "product_length_cm": "int",
    "product_height_cm": "int",
    "product_width_cm": "int",
}
SELLERS_SCHEMA = {
    "seller_id": "string",
    "seller_zip_code_prefix": "string",
    "seller_city": "string",
    "seller_state": "string",
}
TRANSLATION_SCHEMA = {
    "product_category_name": "string",
    "product_category_name_english": "string",
}

ORDER_UPDATES_SCHEMA = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    **ORDERS_SCHEMA,
}
CSV_RECORDS_SCHEMA = {
    "record_id": "bigint",
    "source_name": "string",
    "record_text": "string",
}

SOURCE_SCHEMAS: dict[str, Schema] = {
    "customers": CUSTOMERS_SCHEMA,
    "geolocation": GEOLOCATION_SCHEMA,
    "items": ITEMS_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "sellers": SELLERS_SCHEMA,
    "translation": TRANSLATION_SCHEMA,
}
"""Schemas of the nine source tables used to build the model."""

INPUT_SCHEMAS: dict[str, Schema] = {
    **SOURCE_SCHEMAS,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "csv_records": CSV_RECORDS_SCHEMA,
    "csv_extra_records": CSV_RECORDS_SCHEMA,
}
"""Schemas of the source tables and the optional feeds."""

RECORD_FEEDS = {
    **dict.fromkeys(("orders", "customers", "items", "reviews"), "csv_records"),
    **dict.fromkeys(
        ("payments", "products", "sellers", "geolocation", "translation"),
        "csv_extra_records",
    ),
}
"""Mapping of each source to the feed that contains its raw CSV records."""

FILE_STEMS = {
    "customers": "market_customers",
    "geolocation": "geolocation",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "orders": "market_orders",
    "products": "products",
    "sellers": "sellers",
    "translation": "category_translation",
    "order_updates": "order_updates",
    "csv_records": "csv_records",
    "csv_extra_records": "csv_extra_records",
}
"""Default input file names, without extensions."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema. ``limit(0)`` lets the optimizer prune it from query plans."""
    return (
        spark.range(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
        )
        .limit(0)
    )
