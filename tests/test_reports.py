"""Tests for the predefined reports against manually calculated results."""

import pytest

from marketgrain import Model, Sources
from marketgrain.reports import (
    buyers,
    cube,
    delivery,
    headlines,
    orders,
    payments,
    reviews,
    sales,
    sellers,
)
from marketgrain.reports.catalog import REPORTS
from tests.builders import (
    generate_dirty_marketplace,
    make_customer,
    make_df,
    item,
    make_model,
    order,
    payment,
    make_geolocation,
    product,
    review,
    make_seller,
)
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def shop(spark):
    """Build a model with one buyer's complete and canceled orders, plus a delivered order with no items or customer."""
    return make_model(
        spark,
        orders=[
            order(
                "full", bought="2024-01-31", arrived="2024-02-04", promised="2024-02-03"
            ),
            order(
                "canceled",
                "canceled",
                "2024-03-01",
                arrived="2024-03-30",
                customer="c2",
            ),
            order("bare", bought="2024-03-05", arrived="2024-03-07", customer="gone"),
        ],
        customers=[make_customer("c1"), make_customer("c2", state="ZR")],
        products=[product("p1", "a"), product("p2", "b")],
        sellers=[make_seller("s1", prefix="far"), make_seller("idle")],
        geolocation=[
            make_geolocation("00409", 0.0, 0.0),
            make_geolocation("far", 0.0, 5.0),
        ],
        items=[
            item("full", 10, freight=1),
            item("full", 15),
            item("full", 5, "p2", "gone"),
            item("canceled", 99),
        ],
        payments=[payment("full", 20), payment("full", 11, "voucher")],
        reviews=[
            review("full", 1),
            review("full", 2),
            review("bare", 5),
            review("orphan", None),
        ],
    )


def test_reports_match_published_schemas(shop):
    for report in REPORTS.values():
        assert report.compute(shop).dtypes == list(report.schema.items())


def test_payments_and_reviews_do_not_fan_out_revenue(shop):
    assert_rows_equal(sales.monthly_sales(shop), [("2024-01", 30.0, 1)])
    assert_rows_equal(sales.state_sales(shop), [("KV", 30.0, 1, 1)])
    totals_df = orders.order_totals(shop).where("order_id = 'full'")
    assert_rows_equal(totals_df, [("full", "delivered", 3, 30.0, 1.0, 2, 31.0, 2, 1.5)])


def test_order_is_counted_once_per_category_and_once_in_grand_total(shop):
    assert sales.category_sales(shop).collect() == [("A", 25.0, 1, 2), ("B", 5.0, 1, 1)]
    assert_rows_equal(
        delivery.category_delivery(shop), [("A", 4.0, 1.5, 1), ("B", 4.0, 1.5, 1)]
    )
    assert_rows_equal(
        cube.sales_cube(shop).where("grain = 'total'"),
        [("total", None, None, None, 30.0, 3, 1, 1)],
    )


def test_summary_and_dashboard_use_different_denominators(shop):
    summary = headlines.headline_summary(shop).first()
    kpis = headlines.dashboard_kpis(shop).first()
    assert (summary.average_order_value, kpis.aov) == (15.0, 30.0)
    assert (summary.repeat_share, kpis.repeat) == (1.0, 0.5)
    assert (summary.avg_review_score, kpis.review) == (6.5 / 3, 3.25)


def test_only_delivered_orders_have_a_delivery_result(shop):
    assert_rows_equal(delivery.delivery_kpis(shop), [(3.0, 1, 2, 50.0)])
    expected = [
        ("Late", 1.5, 1),
        ("On time or early", 5.0, 1),
        ("Unknown / not delivered", None, 1),
    ]
    assert delivery.delivery_review(shop).collect() == expected


def test_review_distribution_groups_by_mean_score(shop):
    assert reviews.review_distribution(shop).collect() == [
        (None, 1),
        (1.5, 1),
        (5.0, 1),
    ]


def test_buyer_metrics_aggregate_across_customer_records(shop):
    assert buyers.customer_metrics(shop).collect() == [
        ("b1", 2, 1, 30.0, "Repeat"),
        (None, 1, 1, 0.0, "One-time"),
    ]
    assert_rows_equal(
        buyers.buyer_cohorts(shop),
        [("2024-01", 0, 1, 1, 1.0, 30.0), ("2024-01", 2, 1, 1, 1.0, 0.0)],
    )


def test_order_counts_as_one_shipment_per_seller(shop):
    expected_scorecard = [
        ("s1", "KV", 25.0, 1.0, 1, 4.0, 1.0, 1.5),
        ("idle", "KV", 0.0, 0.0, 0, None, None, None),
    ]
    assert_rows_equal(sellers.seller_scorecard(shop), expected_scorecard)
    assert_rows_equal(
        delivery.delivery_by_distance(shop), [(500, 1, 4.0, 1.0), (None, 1, 4.0, 1.0)]
    )


def test_sales_reconcile_and_are_independent_of_partitioning_payments_and_reviews(
    spark,
):
    rows = generate_dirty_marketplace()
    model = make_model(spark, **rows)
    duplicated_rows = rows | {
        "payments": rows["payments"] * 2,
        "reviews": rows["reviews"] * 3,
    }
    repartitioned_model = Model.derive(
        Sources(
            spark,
            lambda name: make_df(spark, name, duplicated_rows[name][::-1]).repartition(
                5
            ),
        )
    )
    for report in (
        sales.monthly_sales,
        sales.category_sales,
        sales.state_sales,
        delivery.category_delivery,
    ):
        assert report(repartitioned_model).collect() == report(model).collect()

    revenue = sum(
        row.product_revenue or 0 for row in sales.monthly_sales(model).collect()
    )
    revenue_by_grain = (
        cube.sales_cube(model).groupBy("grain").sum("product_revenue").collect()
    )
    assert [total for _, total in revenue_by_grain] == pytest.approx(
        [revenue] * 8, abs=0.001
    )


def test_top_products_breaks_ties_by_lowest_product_id(spark):
    prices = {"b": 10, "a": 10, "unpriced": None, "unknown": 50}
    model = make_model(
        spark,
        orders=[order("o1")],
        products=[
            product(product_id) for product_id in prices if product_id != "unknown"
        ],
        items=[item("o1", price, product_id) for product_id, price in prices.items()],
    )
    assert [row.product_id for row in sales.top_products(model, 1).collect()] == ["a"]
    assert [row.product_id for row in sales.top_products(model).collect()] == [
        "a",
        "b",
        "unpriced",
    ]


def test_published_values_round_half_away_from_zero(spark):
    rows = [payment("o1", installments=1)] * 199 + [payment("o2", installments=2)]
    assert_rows_equal(
        payments.payment_methods(make_model(spark, payments=rows)),
        [("credit_card", 200, 2, None, 1.01)],
    )


def test_linked_orders_count_all_their_reviews(spark):
    pairs = [
        ("c", "r1"),
        ("b", "r1"),
        ("b", "r2"),
        ("a", "r2"),
        ("a", "own"),
        ("x", "copy"),
        ("x", "copy"),
    ]
    model = make_model(
        spark, reviews=[review(order_id, 5, review_id) for order_id, review_id in pairs]
    )
    assert_rows_equal(
        reviews.review_linked_orders(model),
        [(order_id, "a", 3, 3) for order_id in "abc"],
    )
