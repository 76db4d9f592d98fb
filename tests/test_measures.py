"""Tests for measure evaluation and single-direction filter propagation."""

import re

import pytest

from marketgrain import Between, evaluate
from marketgrain.measures.definitions import AGGREGATES, ATTRIBUTES, MEASURES, RATIOS
from marketgrain.measures.evaluation import evaluate_sections
from marketgrain.model.schemas import MODEL_SCHEMAS
from tests.builders import (
    make_customer,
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
    return make_model(
        spark,
        orders=[
            order("done", arrived="2024-01-14", promised="2024-01-12"),
            order(
                "void", "canceled", "2023-06-01", arrived="2023-06-03", customer="c2"
            ),
        ],
        customers=[make_customer("c1"), make_customer("c2", None, "ZR", None)],
        geolocation=[make_geolocation("00409", 1.5, 2.5)],
        products=[product("p1", "a", (700, 1, 1, 1)), product("p2", "b")],
        sellers=[make_seller("s1"), make_seller("s2", "ZR")],
        items=[
            item("done", 10),
            item("done", 2, "p2", "s2"),
            item("void", 4, "p2"),
            item("orphan", 100, "gone"),
        ],
        payments=[
            payment("done", 12),
            payment("void", 4, "voucher"),
            payment("orphan", 50),
        ],
        reviews=[review("done", 1), review("done", 2), review("void", 5)],
    )


def test_all_sixteen_measures_are_defined():
    assert sorted(MEASURES) == sorted([*AGGREGATES, *RATIOS]) and len(MEASURES) == 16


def test_every_attribute_supports_grouping_and_filtering(shop):
    for attribute in sorted(ATTRIBUTES):
        measures = ["average_order_value", "customers"]
        assert evaluate(
            shop, measures, [attribute], {attribute: Between()}
        ).columns == [attribute, *measures]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (
            {},
            {
                "product_revenue": 116,
                "orders": 2,
                "customers": 1,
                "average_delivery_days": 3,
                "payment_value": 66,
            },
        ),
        (
            {"category_english": ["A"]},
            {
                "selected_category_aov": 10,
                "average_order_value": 5,
                "payment_value": 66,
            },
        ),
        (
            {"category_english": [None]},
            {"product_revenue": 100, "category_review_score": None},
        ),
        (
            {"order_status": ["canceled"]},
            {"orders": 1, "delivered_orders": 1, "category_delivery_days": None},
        ),
        (
            {"order_status": []},
            {"orders": 0, "average_order_value": None, "late_delivery_rate": 1},
        ),
        (
            {"delivery_late": [False]},
            {"delivered_orders": 0, "late_delivered_orders": 1},
        ),
        (
            {"customer_state": ["ZR"]},
            {"product_revenue": 4, "delivered_orders": 0, "late_delivery_rate": None},
        ),
        ({"customer_state": [None]}, {"product_revenue": 100, "orders": 0}),
        (
            {"latitude": Between(1, 2)},
            {"product_revenue": 12, "average_order_review": 1.5},
        ),
        (
            {"date": Between("2024-01-10", "2024-01-10")},
            {"orders": 1, "payment_value": 12},
        ),
        (
            {"geolocation_zip_code_prefix": ["00409"]},
            {"orders": 1, "payment_value": 12},
        ),
        (
            {"category_product_revenue": Between(4)},
            {"category_review_score": 3.25, "product_revenue": 116},
        ),
        (
            {"seller_state": ["ZR"]},
            {"product_revenue": 2, "payment_value": 66, "orders": 2},
        ),
        (
            {"seller_state": ["ZR"], "payment_type": ["voucher"]},
            {"product_revenue": 2, "payment_value": 4},
        ),
        (
            {"product_weight_g": Between(699.5)},
            {"product_revenue": 10, "category_review_score": 8 / 3},
        ),
        (
            {"avg_review_score": Between(high=3)},
            {"average_order_review": 1.5, "category_review_score": 8 / 3},
        ),
    ],
)
def test_filters_propagate_only_to_applicable_measures(shop, filters, expected):
    assert_rows_equal(
        evaluate(shop, list(expected), filters=filters), [tuple(expected.values())]
    )


def test_measure_repeats_across_unrelated_attribute(shop):
    assert_rows_equal(
        evaluate(
            shop,
            ["product_revenue", "orders", "payment_value"],
            ["year", "category_english"],
        ),
        [
            (2024, "A", 10, 1, 12),
            (2024, "B", 2, 1, 12),
            (2023, "B", 4, 1, 4),
            (None, None, 100, 0, 50),
        ],
    )
    assert_rows_equal(
        evaluate(shop, ["orders"], ["payment_type"]),
        [("credit_card", 2), ("voucher", 2)],
    )


def test_every_model_column_is_an_attribute():
    assert {
        column for schema in MODEL_SCHEMAS.values() for column in schema
    } <= ATTRIBUTES


def test_attributes_from_different_facts_are_joined_by_order(shop):
    result = evaluate(
        shop,
        ["product_revenue", "payment_value", "orders"],
        ["category_english", "payment_type"],
    )
    card_rows = [
        ("A", "credit_card", 10, 62, 2),
        ("B", "credit_card", 6, 62, 2),
        (None, "credit_card", 100, 62, 2),
    ]
    assert_rows_equal(result, [*card_rows, ("B", "voucher", 6, 4, 2)])
    assert not re.search(
        "Cartesian|NestedLoop", result._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(
        evaluate(
            shop,
            ["product_revenue"],
            ["year", "seller_state", "review_score"],
            {"year": [2024]},
        ),
        [
            (2024, state, score, revenue)
            for state, revenue in (("KV", 10), ("ZR", 2))
            for score in (1, 2)
        ],
    )


def test_retains_orders_with_no_items_or_unknown_customer(spark):
    model = make_model(
        spark,
        orders=[order("sold"), order("bare", bought="2021-01-01", customer="gone")],
        customers=[make_customer()],
        products=[product("p1", "a")],
        items=[item("sold", 3)],
        payments=[payment("bare", 9)],
    )
    result = evaluate(
        model,
        ["product_revenue", "orders", "payment_value"],
        ["year", "category_english"],
    )
    assert_rows_equal(result, [(2024, "A", 3, 1, None), (2021, None, None, 1, 9)])
    assert_rows_equal(
        evaluate(
            model, ["orders", "payment_value"], filters={"known_customer": [False]}
        ),
        [(1, 9)],
    )


def test_orphan_rows_can_be_grouped_by_order_id(shop):
    result = evaluate(shop, ["product_revenue", "orders"], ["order_id"])
    assert_rows_equal(result, [("done", 12, 1), ("void", 4, 1), ("orphan", 100, 0)])


def test_sections_match_separate_evaluations(shop):
    sections = evaluate_sections(
        shop, MEASURES, {"total": None, "state": "customer_state"}
    ).collect()
    assert_rows_equal(
        [row[2:] for row in sections if row.section == "total"], evaluate(shop)
    )
    assert_rows_equal(
        [row[1:] for row in sections if row.section == "state"],
        evaluate(shop, by=["customer_state"]),
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"measures": ["profit"]}, "Unknown measures: profit"),
        ({"measures": []}, "at least one"),
        ({"filters": {"colour": ["red"]}}, "Unknown attributes: colour"),
        ({"by": ["payment_value"]}, "a measure and a grouping"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(shop, arguments, message):
    with pytest.raises(ValueError, match=message):
        evaluate(shop, **arguments)
