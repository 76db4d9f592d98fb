"""Tests for dashboard filters, scopes and panels."""

import pytest

from marketgrain import Filters, Scope
from marketgrain.dashboard import panels
from marketgrain.dashboard.interactive import build_filtered_panels
from marketgrain.dashboard.scope import filter_options
from tests.builders import (
    make_customer,
    item,
    make_model,
    order,
    payment,
    product,
    review,
)
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def shop(spark):
    return make_model(
        spark,
        orders=[
            order("mixed", bought="2024-01-31 23:59:59.999999", arrived="2024-02-03"),
            order("plain", bought="2024-02-01", customer="c2"),
            order("itemless", bought="2024-03-01"),
            order("shipped", "shipped"),
            order("undated", bought=None),
            order("stranger", customer="gone"),
        ],
        customers=[make_customer("c1"), make_customer("c2", state=None)],
        products=[product("p1", "a"), product("p2", "b"), product("unsold", "c")],
        items=[
            item("mixed", 10),
            item("mixed", 10),
            item("mixed", 5, "p2"),
            item("plain", None, "p2"),
        ],
        payments=[payment("mixed", 27), payment("plain", 4)],
        reviews=[
            review("mixed", 1),
            review("mixed", 2),
            review("plain", 5),
            review("shipped", 3),
        ],
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (Filters(), {"mixed", "plain", "itemless"}),
        (Filters(statuses=[]), set()),
        (Filters(statuses=["shipped", "Delivered"]), {"shipped"}),
        (Filters(last_month="2024-01"), {"mixed"}),
        (Filters("2024-02", "2024-02"), {"plain"}),
        (Filters(states=["KV"]), {"mixed", "itemless"}),
        (Filters(categories=["A"]), {"mixed"}),
    ],
)
def test_scope_filters_orders(shop, filters, expected):
    assert sorted(
        row.order_id for row in Scope(shop, filters).orders.collect()
    ) == sorted(expected)


def test_status_filter_defaults_to_all_when_no_orders_are_delivered(spark):
    model = make_model(
        spark,
        orders=[order("o1", "shipped"), order("o2", None)],
        customers=[make_customer()],
    )
    assert_rows_equal(Scope(model).orders.select("order_id"), [("o1",)])
    expected_options = [
        ("month", "2024-01", True),
        ("state", "KV", False),
        ("status", "shipped", True),
    ]
    assert_rows_equal(filter_options(model), expected_options)


def test_filters_reject_string_in_place_of_list():
    with pytest.raises(TypeError):
        Filters(states="KV")


def test_kpis_are_zero_for_empty_scope(shop):
    assert_rows_equal(
        panels.kpis(Scope(shop, Filters(statuses=[]))), [(0.0, 0, 0, 0.0)]
    )


def test_monthly_trend_distinguishes_null_prices_from_missing_items(shop):
    trend = panels.monthly_trend(Scope(shop)).collect()
    assert trend == [("2024-01", 25.0, 1), ("2024-02", 0.0, 1), ("2024-03", None, 1)]


def test_avg_review_score_weights_each_review_equally(shop):
    assert panels.experience_kpis(Scope(shop)).first().avg_review_score == 8 / 3


def test_category_filter_applies_to_items_and_orders_but_keeps_full_payments(shop):
    assert_rows_equal(
        build_filtered_panels(Scope(shop, Filters(categories=["A"]))),
        [
            ("kpi", "revenue", 20),
            ("kpi", "orders", 1),
            ("kpi", "customers", 1),
            ("kpi", "aov", 20),
            ("monthly_revenue", "2024-01", 20),
            ("monthly_orders", "2024-01", 1),
            ("category_revenue", "A", 20),
            ("state_revenue", "KV", 20),
            ("review_scores", "1", 1),
            ("review_scores", "2", 1),
            ("payments", "credit_card", 27),
        ],
    )
