"""Test panels, pages and reports against hand-calculated results for a small marketplace dataset."""

import pytest

from marketgrain import Between, Scope, Slicers, publish_pages
from marketgrain.dashboard import panels
from marketgrain.dashboard.interactive import build_experience_panels
from marketgrain.measures import pages
from marketgrain.quality import anomalies
from marketgrain.quality.audit import audit
from marketgrain.reports import baskets, buyers, delivery, sales
from tests.builders import (
    make_customer,
    item,
    make_model,
    order,
    make_geolocation,
    product,
    review,
    make_sources,
)
from tests.compare import assert_rows_equal


def with_fulfillment_timestamps(row, approved_at, shipped_at):
    return row | {
        "order_approved_at": approved_at,
        "order_delivered_carrier_date": shipped_at,
    }


@pytest.fixture(scope="module")
def shop(spark):
    """Build a model in which categories A and B tie at a delivered revenue of 12.

    Order "mixed" spans both categories and has two reviews. Order "unscored" has a review with a null score.
    """
    return make_model(
        spark,
        orders=[
            with_fulfillment_timestamps(
                order("mixed", arrived="2024-01-14 12:00", promised="2024-01-12"),
                "2024-01-11",
                "2024-01-13",
            ),
            with_fulfillment_timestamps(
                order("quick", arrived="2024-01-12", promised="2024-01-20"),
                "2024-01-10",
                "2024-01-10 12:00",
            ),
            order("unscored", bought="2024-02-01", arrived="2024-02-07", customer="c2"),
            order("void", "canceled", "2024-02-01", customer="c3"),
        ],
        customers=[
            make_customer("c1"),
            make_customer("c2", "b2", None, "77777"),
            make_customer("c3", None),
        ],
        geolocation=[make_geolocation("00409", 1.0, 2.0)],
        products=[product("p1", "a"), product("p2", "b")],
        items=[
            *[item("mixed", 5, freight=1)] * 2,
            item("mixed", 12, "p2"),
            item("quick", 2),
            item("unscored", None, "p2"),
            item("unscored", 3, "gone"),
            item("void", 40, "p2"),
        ],
        reviews=[
            review("mixed", 1),
            review("mixed", 2),
            review("unscored"),
            review("void", 5),
        ],
    )


def test_top_categories_breaks_ties_by_label_and_keeps_null_category(shop):
    assert sales.top_categories(shop).collect() == [
        ("A", 12.0, 2),
        ("B", 12.0, 2),
        (None, 3.0, 1),
    ]
    assert sales.top_categories(shop, limit=1).collect() == [("A", 12.0, 2)]


def test_delivery_by_lateness(shop):
    assert_rows_equal(
        delivery.delivery_by_lateness(shop), [(True, 4.5, 1), (False, 4.0, 2)]
    )


def test_delivery_stages_sum_to_total_and_require_all_four_timestamps(shop):
    expected = [
        ("2024-01", False, 1, 0.0, 0.5, 1.5, 2.0),
        ("2024-01", True, 1, 1.0, 2.0, 1.5, 4.5),
    ]
    assert delivery.delivery_stages(shop).collect() == expected


def test_repeat_buyers_excludes_orders_with_null_buyer(shop):
    assert_rows_equal(buyers.repeat_buyers(shop), [(1, 2, 0.5)])


def test_top_products_includes_unmatched_product_ids(shop):
    assert panels.top_products(Scope(shop)).collect() == [
        ("p1", 12.0, 3),
        ("p2", 12.0, 2),
        ("gone", 3.0, 1),
    ]


def test_delivery_reviews_counts_orders_once_and_keeps_null_scores(shop):
    assert_rows_equal(
        panels.delivery_reviews(Scope(shop)),
        [("mixed", 4.5, True, 1.5), ("unscored", 6.0, False, None)],
    )
    assert_rows_equal(
        panels.delivery_review_grid(Scope(shop)), [(4, 2, True, 1), (6, None, False, 1)]
    )


def test_category_panels_count_orders_once_per_category(shop):
    assert panels.category_experience(Scope(shop)).collect() == [
        ("B", 5.25, 2, 1.5, 2),
        ("A", 3.25, 2, 1.5, 1),
    ]
    assert panels.category_reviews(Scope(shop)).collect() == [
        ("A", 1.5, 1),
        ("B", 1.5, 2),
    ]


def test_experience_panels_leave_unused_columns_null(shop):
    assert_rows_equal(
        build_experience_panels(Scope(shop), top_products=1),
        [
            ("kpi", "all", None, None, None, None, 12.5 / 3, 1 / 3, 1.5),
            ("top_products", "p1", 12.0, 3, None, None, None, None, None),
            ("categories", "A", None, None, 2, 1, 3.25, None, 1.5),
            ("categories", "B", None, None, 2, 2, 5.25, None, 1.5),
            ("deliveries", "mixed", None, None, None, None, 4.5, 1.0, 1.5),
            ("deliveries", "unscored", None, None, None, None, 6.0, 0.0, None),
        ],
    )


def test_executive_overview(shop):
    categories = [
        ("category", label, revenue, *[None] * 6)
        for label, revenue in (("A", 12), ("B", 52), (None, 3))
    ]
    assert_rows_equal(
        pages.executive_overview(shop),
        [
            ("total", "all", 67, 4, 3, 2, 16.75, 3.25, 12.5 / 3),
            ("month", "2024-01", 24, 2, 2, 1, 12, 1.5, 3.25),
            ("month", "2024-02", 43, 2, 1, 1, 21.5, 5, 6),
            ("state", "KV", 64, 3, 2, 1, 64 / 3, 3.25, 3.25),
            ("state", None, 3, 1, 1, 1, 3, None, 6),
            *categories,
        ],
    )


def test_sales_overview_counts_orders_once_per_label(shop):
    assert_rows_equal(
        pages.sales_overview(shop, {"category_english": ["A", "B"]}, top_products=1),
        [
            ("category", "A", 12, 2, 2, 6),
            ("category", "B", 52, None, 3, 52 / 3),
            ("product", "p2", 52, None, 3, 52 / 3),
            ("month", "2024-01", 24, 2, 2, 12),
            ("month", "2024-02", 40, None, 2, 20),
            ("state", "KV", 64, 2, 3, 64 / 3),
            ("state", None, None, None, 1, None),
        ],
    )


def test_customer_geography_has_coordinates_only_for_known_zip_prefixes(shop):
    states = [
        ("state", "KV", 1, 3, 64, None, None),
        ("state", None, 1, 1, 3, None, None),
    ]
    prefixes = [
        ("prefix", "00409", 1, 3, 64, 1.0, 2.0),
        ("prefix", "77777", 1, 1, 3, None, None),
    ]
    assert_rows_equal(pages.customer_geography(shop), states + prefixes)


def test_experience_overview_applies_each_filter_to_one_measure(shop):
    filters = {"avg_review_score": Between(high=3), "category_english": ["B"]}
    assert_rows_equal(
        pages.experience_overview(shop, filters), [(12.5 / 3, 1 / 3, 1.5, 5.25)]
    )


def test_slicers_apply_only_to_their_pages(shop, tmp_path):
    published = publish_pages(
        shop,
        str(tmp_path),
        Slicers(last_day="2024-01-10", categories=["B"], lowest_score=2),
    )
    assert_rows_equal(
        published["executive_overview"].where("label = 'all'"),
        [("total", "all", 24, 2, 2, 1, 12, 1.5, 3.25)],
    )
    assert {row.product_revenue for row in published["sales_overview"].collect()} == {
        12
    }
    assert {
        row.product_revenue for row in published["customer_geography"].collect()
    } == {24}
    assert_rows_equal(published["experience_overview"], [(3.25, 0.5, None, 4.5)])


def test_flags_missing_and_out_of_order_timestamps(spark):
    def make_order(
        order_id,
        approved,
        shipped,
        delivered,
        status="delivered",
        purchased="2024-01-10",
        estimated="2024-01-30",
    ):
        approved, shipped, delivered = (
            day and f"2024-01-{day:02}" for day in (approved, shipped, delivered)
        )
        return with_fulfillment_timestamps(
            order(order_id, status, purchased, delivered, estimated), approved, shipped
        )

    cases = [
        (make_order("sound", 10, 11, 12), ""),
        (make_order("open", None, None, None, "created"), ""),
        (make_order("unapproved", None, 11, 12), "delivered_without_approval"),
        (make_order("unsent", 11, None, 12), "delivered_without_handover"),
        (
            make_order("approved last", 20, 11, 12),
            "handed_over_before_approval arrived_before_approval",
        ),
        (
            make_order("early", 7, 8, 9),
            "approved_before_purchase handed_over_before_purchase arrived_before_purchase",
        ),
        (
            make_order("swapped", 11, 14, 13, None),
            "arrived_before_handover arrived_but_not_delivered",
        ),
        (
            make_order("lost", 11, 12, None, estimated=None),
            "delivered_without_arrival delivered_without_estimate",
        ),
        (make_order("undated", 11, 12, 13, purchased=None), "no_purchase_time"),
    ]
    flags_df = anomalies.order_timeline_flags(
        make_sources(spark, orders=[row for row, _ in cases])
    ).drop("order_status")
    assert_rows_equal(
        flags_df,
        [
            (row["order_id"], flag)
            for row, expected_flags in cases
            for flag in expected_flags.split()
        ],
    )


def test_geolocation_outliers_detects_flipped_latitude_sign(spark):
    points = [
        *[make_geolocation("00409", 1.0, 0.0)] * 3,
        make_geolocation("00409", -1.0, 0.0),
        make_geolocation("00409", 1.0),
        make_geolocation("11111", 5.0, 5.0),
    ]
    medians_df = make_model(spark, geolocation=points).dim_geolocation
    outliers_df = anomalies.geolocation_outliers(
        medians_df, make_sources(spark, geolocation=points).geolocation
    )
    assert_rows_equal(outliers_df, [("00409", 4, 1, 222)])


def test_audit_does_not_count_hash_collisions_as_duplicates(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("y", "y"), ("y", "y"), ("z", "z")],
        "a string, b string",
    )
    assert_rows_equal(audit({"table": df}), [("table", 5, 2, 1, 2, "a=1; b=1", "")])


def test_buyer_value_scores_are_equal_for_tied_metrics(spark):
    purchases = {
        "b0": (1, None),
        "b1": (1, 7),
        "b2": (5, 7),
        "b3": (5, 7),
        "b4": (9, "7.01"),
    }
    model = make_model(
        spark,
        customers=[make_customer(buyer_id, buyer_id) for buyer_id in purchases],
        orders=[
            order(buyer_id, bought=f"2024-01-0{day} 23:00", customer=buyer_id)
            for buyer_id, (day, _) in purchases.items()
        ]
        + [order(f"again{n}", bought="2023-01-01", customer="b4") for n in range(6)]
        + [
            order("void", "canceled", "2024-06-01", customer="b0"),
            order("stranger", bought="2024-06-01"),
        ],
        items=[item(buyer_id, price) for buyer_id, (_, price) in purchases.items()],
    )
    expected_scores = [
        ("b0", 8, 1, 0, 1, 1, 1),
        ("b1", 8, 1, 7, 1, 1, 2),
        ("b2", 4, 1, 7, 3, 1, 2),
        ("b3", 4, 1, 7, 3, 1, 2),
    ]
    assert_rows_equal(
        buyers.buyer_value_scores(model),
        [*expected_scores, ("b4", 0, 7, 7.01, 5, 5, 5)],
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    ids_df = spark.range(60_000)
    large_basket_df = ids_df.selectExpr(
        "'huge' AS order_id", "string(id) AS product_id"
    )
    small_baskets_df = ids_df.selectExpr(
        "string(greatest(id, 1)) AS order_id", "string(id) AS product_id"
    )
    items_df = large_basket_df.union(small_baskets_df)
    orders_df = items_df.selectExpr(
        "order_id", "'delivered' AS order_status"
    ).distinct()
    pairs_df = baskets.products_bought_together(
        make_model(spark).replacing(items=items_df, orders=orders_df)
    )
    assert_rows_equal(pairs_df, [("0", "1", 2, 2, 2, 1.0, 1.0, 30_000.0)])
