"""Compare measures under random groupings and filters against a row-by-row Python reference implementation."""

import random
import statistics

import pytest

from marketgrain import Between, Model, evaluate
from marketgrain.measures.definitions import MEASURES
from tests.compare import assert_rows_equal

ORDER_FILTERS = {
    "year": Between(2024),
    "customer_state": ["KV", "ZR", None],
    "order_status": ["shipped", "canceled"],
    "delivery_late": [True],
}
FACT_SPECIFIC_FILTERS = {
    "category_english": ["Camping Gear", "Unknown"],
    "seller_state": ["KV", None],
    "payment_type": ["voucher"],
    "avg_review_score": Between(2, 3.5),
}
FACT_SPECIFIC_ATTRIBUTES = {
    "orders": [],
    "items": ["category_english", "seller_state"],
    "categories": ["category_english"],
    "payments": ["payment_type"],
    "scores": ["avg_review_score"],
}


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return Model.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def facts(model):
    """Return each fact table's rows as dictionaries, denormalized with their inherited attributes."""
    customer_states = dict(
        model.customers.select("customer_id", "customer_state").collect()
    )
    seller_states = dict(
        model.dim_sellers.select("seller_id", "seller_state").collect()
    )
    orders = {
        row.order_id: row.asDict()
        | {
            "year": row.purchase_date and row.purchase_date.year,
            "customer_state": customer_states.get(row.customer_id),
        }
        for row in model.fact_orders.collect()
    }

    def join_order_attributes(fact_df):
        return [
            orders.get(row.order_id, {}) | row.asDict() for row in fact_df.collect()
        ]

    items = join_order_attributes(model.fact_order_items)
    return {
        "orders": list(orders.values()),
        "items": [
            row | {"seller_state": seller_states.get(row["seller_id"])} for row in items
        ],
        "categories": join_order_attributes(model.fact_order_category),
        "payments": join_order_attributes(model.fact_payments),
        "scores": join_order_attributes(model.fact_reviews_by_order),
    }


def matches_condition(value, condition):
    if isinstance(condition, Between):
        return (
            value is not None
            and condition.low <= value
            and (condition.high is None or value <= condition.high)
        )
    return value in condition


def select(facts, fact, conditions, ignored=()):
    applicable = {*ORDER_FILTERS, *FACT_SPECIFIC_ATTRIBUTES[fact]} - set(ignored)
    return [
        row
        for row in facts[fact]
        if all(
            matches_condition(row.get(name), c)
            for name, c in conditions
            if name in applicable
        )
    ]


def compute_all_measures(facts, conditions):
    def get_non_null(rows, column):
        return [row[column] for row in rows if row[column] is not None]

    def total(rows, column):
        return float(sum(values)) if (values := get_non_null(rows, column)) else None

    def mean(rows, column):
        return (
            statistics.fmean(values) if (values := get_non_null(rows, column)) else None
        )

    orders, items, categories, payments, scores = (
        select(facts, fact, conditions) for fact in FACT_SPECIFIC_ATTRIBUTES
    )
    orders_any_status = select(facts, "orders", conditions, ["order_status"])
    orders_any_outcome = select(
        facts, "orders", conditions, ["order_status", "delivery_late"]
    )
    revenue = total(items, "price")
    selected_order_count = len(set(get_non_null(items, "order_id")))
    return {
        "product_revenue": revenue,
        "freight_value": total(items, "freight_value"),
        "orders": len(orders),
        "delivered_orders": get_non_null(orders_any_status, "order_status").count(
            "delivered"
        ),
        "orders_with_selected_items": selected_order_count,
        "customers": len(set(get_non_null(orders, "customer_unique_id"))),
        "average_order_value": (
            revenue / len(orders) if revenue is not None and orders else None
        ),
        "selected_category_aov": (
            None if revenue is None else revenue / selected_order_count
        ),
        "average_delivery_days": mean(orders, "delivery_days"),
        "late_delivered_orders": sum(get_non_null(orders_any_outcome, "delivery_late")),
        "dated_delivered_orders": len(
            get_non_null(orders_any_outcome, "delivery_late")
        ),
        "late_delivery_rate": mean(orders_any_outcome, "delivery_late"),
        "average_order_review": mean(scores, "avg_review_score"),
        "category_delivery_days": mean(
            [r for r in categories if r["order_status"] == "delivered"], "delivery_days"
        ),
        "category_review_score": mean(categories, "avg_review_score"),
        "payment_value": total(payments, "payment_value"),
    }


@pytest.mark.parametrize("seed", range(10))
def test_random_groupings_and_filters_match_reference(model, facts, seed):
    rng = random.Random(seed)
    fact_attrs = list(FACT_SPECIFIC_ATTRIBUTES.values())[
        seed % len(FACT_SPECIFIC_ATTRIBUTES)
    ]
    by = rng.sample(list(ORDER_FILTERS), rng.randrange(not fact_attrs, 3)) + fact_attrs
    filters = dict(
        rng.sample(
            [*ORDER_FILTERS.items(), *FACT_SPECIFIC_FILTERS.items()], rng.randrange(4)
        )
    )

    def get_group_keys(views, attributes):
        row_sets = [
            select(facts, fact, filters.items(), ignored)
            for fact, ignored in views
            if not set(ignored) & set(by)
        ]
        return {
            tuple(row.get(name) for name in attributes)
            for rows in row_sets
            for row in rows
        }

    # A group key is expected if it appears on a row that any measure aggregates. Attributes that don't apply to that
    # measure are null, and such a partial key is included only if no finer-grained key covers it.
    group_keys = set()
    for depth in range(len(fact_attrs), -1, -1):
        prefix_len = len(by) - len(fact_attrs) + depth
        views = [
            (fact, [])
            for fact in facts
            if set(fact_attrs) & set(FACT_SPECIFIC_ATTRIBUTES[fact])
            == set(fact_attrs[:depth])
        ]
        views += [
            ("orders", ignored)
            for ignored in (["order_status"], ["order_status", "delivery_late"])
            if not depth
        ]
        uncovered_keys = (
            get_group_keys(views, by[:prefix_len])
            - {key[:prefix_len] for key in group_keys}
            - {()}
        )
        group_keys |= {
            (*key, *[None] * (len(by) - prefix_len)) for key in uncovered_keys
        }

    expected = []
    for key in group_keys:
        measures = compute_all_measures(
            facts,
            [*filters.items(), *((name, [value]) for name, value in zip(by, key))],
        )
        expected.append((*key, *(measures[name] for name in MEASURES)))
    assert_rows_equal(evaluate(model, MEASURES, by, filters), expected)
