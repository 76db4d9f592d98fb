"""Tests for data quality checks, using sources with deliberately invalid data."""

import math

from marketgrain.quality.anomalies import payment_reconciliation, shipping_limit_flags
from marketgrain.quality.audit import audit
from marketgrain.quality.findings import audit_sources
from marketgrain.quality.relationships import (
    lookup_gaps,
    orphan_keys,
    relationship_checks,
)
from tests.builders import (
    make_customer,
    item,
    order,
    payment,
    make_geolocation,
    product,
    review,
    make_seller,
    make_sources,
    translation,
)
from tests.compare import assert_rows_equal

INVALID_ROWS = {
    "orders": [
        order("o1"),
        order("o1"),
        order("o2", customer="gone"),
        order("o3", customer=None),
    ],
    "customers": [make_customer()] * 3
    + [make_customer(None, prefix="11111"), make_customer("c2", prefix="99999")],
    "items": [item("o1", product=None)]
    + [item("gone", product="gone", seller="gone")] * 3,
    "payments": [payment("gone")] * 5,
    "reviews": [review("o1"), review("gone")],
    "products": [product("p1", "new")] * 4 + [product("p2"), product("p3", "blank")],
    "sellers": [make_seller(prefix="11111")] * 6 + [make_seller("s2", prefix=None)],
    "geolocation": [make_geolocation("00409", 1.0)] * 8
    + [make_geolocation("11111", math.nan, 1.0), make_geolocation(None, 1.0, 1.0)],
    "translation": [translation("blank", None)],
}


def test_audit_reports_duplicates_missing_values_and_date_ranges(spark):
    df = spark.sql("""
        VALUES ('', double('NaN'), TIMESTAMP_NTZ '2024-01-01 10:00:00.75', CAST(NULL AS timestamp_ntz)),
               (NULL, 1d, TIMESTAMP_NTZ '2023-05-06 00:00:00', NULL),
               (NULL, 1d, TIMESTAMP_NTZ '2023-05-06 00:00:00', NULL) AS rows(text, number, seen, never)
        """)
    date_ranges = "seen: 2023-05-06 00:00:00 to 2024-01-01 10:00:00; never: NaT to NaT"
    assert_rows_equal(
        audit({"full": df, "empty": df.select("text").limit(0)}),
        [
            ("full", 3, 4, 1, 6, "text=2; number=1; never=3", date_ranges),
            ("empty", 0, 1, 0, 0, "", ""),
        ],
    )


def test_relationship_checks_count_violations_in_invalid_sources(spark):
    expected = {
        "orders_without_customer": 2,
        "items_without_order": 3,
        "items_without_product": 4,
        "items_without_seller": 3,
        "payments_without_order": 5,
        "reviews_without_order": 1,
        "duplicate_order_primary_keys": 1,
        "duplicate_customer_primary_keys": 2,
        "duplicate_product_primary_keys": 3,
        "duplicate_seller_primary_keys": 5,
        "duplicate_item_composite_keys": 2,
        "duplicate_payment_composite_keys": 4,
        "repeated_review_id_rows": 1,
        "geolocation_exact_duplicate_rows": 7,
        "seller_zip_without_geo": 1,
        "customer_zip_without_geo": 2,
        "product_categories_without_translation": 4,
    }
    sources = make_sources(spark, **INVALID_ROWS)
    assert_rows_equal(relationship_checks(sources), expected.items())
    assert_rows_equal(
        relationship_checks(sources, audit_sources(sources)), expected.items()
    )


def test_orphan_keys_and_lookup_gaps_list_unmatched_keys(spark):
    sources = make_sources(spark, **INVALID_ROWS)
    missing_products_df = (
        orphan_keys(sources)
        .where("check_name = 'items_without_product'")
        .drop("check_name")
    )
    assert_rows_equal(missing_products_df, [(None, 1), ("gone", 3)])
    assert_rows_equal(
        lookup_gaps(sources),
        [("customer_prefix", "99999", 1), ("product_category", "new", 4)],
    )


def test_flags_only_shipping_limits_strictly_after_last_purchase(spark):
    limit_dates = ["2024-01-10", "2024-01-11 12:00", None]
    items = [
        item("any", line=n) | {"shipping_limit_date": limit_date}
        for n, limit_date in enumerate(limit_dates)
    ]
    flags_df = shipping_limit_flags(
        make_sources(spark, orders=[order("o1", "canceled")], items=items)
    )
    assert_rows_equal(flags_df.select("order_item_id", "days_beyond"), [(1, 1.5)])


def test_payments_are_reconciled_to_the_cent(spark):
    sources = make_sources(
        spark,
        orders=[
            order(order_id)
            for order_id in ("even", "over", "under", "unpaid", "empty", "untouched")
        ],
        items=[
            item("even", 0.1, freight=0.2),
            item("over", 5),
            item("under", None, freight=5),
            item("unpaid", 5),
        ],
        payments=[
            payment("even", 0.3),
            payment("over", 5.01),
            payment("under"),
            payment("empty", 2),
            payment("x", 9),
        ],
    )
    assert_rows_equal(
        payment_reconciliation(sources),
        [
            ("over", 5.0, 5.01, 0.01, "overpaid"),
            ("under", 5.0, 0.0, -5.0, "underpaid"),
            ("unpaid", 5.0, 0.0, -5.0, "no_payment"),
            ("empty", 0.0, 2.0, 2.0, "no_items"),
        ],
    )
