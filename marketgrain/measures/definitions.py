"""Measure definitions and the attributes that apply to each measure.

Filters and groupings propagate in one direction, from the "one" side of a relationship to the "many" side::

    calendar ---------------+
    location -> customers --+-> orders -> items, order categories, payments, reviews, order reviews
    category -> items, order categories
    products, sellers -> items

For example, a category filters revenue but not the order count, and a payment type filters only payments.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from marketgrain.model.facts import DELIVERED
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.sources.schemas import CUSTOMERS_SCHEMA, ITEMS_SCHEMA, SELLERS_SCHEMA

CALENDAR_ATTRIBUTES = frozenset(MODEL_SCHEMAS["dim_date"])
LOCATION_ATTRIBUTES = frozenset(MODEL_SCHEMAS["dim_geolocation"])
# ``known_customer`` indicates whether an order has a matching customer row.
CUSTOMER_ATTRIBUTES = frozenset(
    {*CUSTOMERS_SCHEMA, *LOCATION_ATTRIBUTES, "known_customer"}
) - {"customer_id"}
ORDER_ATTRIBUTES = (
    frozenset(MODEL_SCHEMAS["fact_orders"]) | CALENDAR_ATTRIBUTES | CUSTOMER_ATTRIBUTES
)
"""Attributes that apply to every fact table."""

PRODUCT_ATTRIBUTES = frozenset(MODEL_SCHEMAS["dim_products"]) - {
    "product_id",
    "category_english",
}
SELLER_ATTRIBUTES = frozenset(SELLERS_SCHEMA) - {"seller_id"}


@dataclass(frozen=True)
class Fact:
    """A child fact table of orders, with its fact-specific attributes and the amounts that roll up to each order."""

    own_attributes: frozenset[str]
    amounts: Mapping[str, str]


def _get_fact_columns(table_name: str) -> frozenset[str]:
    return frozenset(MODEL_SCHEMAS[table_name]) - {"order_id"}


ORDER_FACT = "fact_orders"
CHILD_FACTS = {
    "fact_order_items": Fact(
        _get_fact_columns("fact_order_items") | PRODUCT_ATTRIBUTES | SELLER_ATTRIBUTES,
        {"_price": "price", "_freight": "freight_value", "_lines": "1"},
    ),
    "fact_order_category": Fact(
        frozenset(
            {
                "category_english",
                "category_product_revenue",
                "category_freight",
                "item_lines",
            }
        ),
        {
            "_category_days": f"if(order_status = '{DELIVERED}', delivery_days, NULL)",
            "_dated_categories": f"int(order_status = '{DELIVERED}' AND delivery_days IS NOT NULL)",
            "_category_score": "avg_review_score",
            "_scored_categories": "int(avg_review_score IS NOT NULL)",
        },
    ),
    "fact_payments": Fact(
        _get_fact_columns("fact_payments"), {"_paid": "payment_value"}
    ),
    "fact_reviews_by_order": Fact(
        _get_fact_columns("fact_reviews_by_order"), {"_order_score": "avg_review_score"}
    ),
    "fact_reviews": Fact(_get_fact_columns("fact_reviews"), {"_reviews": "1"}),
}
PLAIN_ITEM_ATTRIBUTES = frozenset(ITEMS_SCHEMA) | PRODUCT_ATTRIBUTES | SELLER_ATTRIBUTES
"""Item attributes that do not require a category lookup."""

ATTRIBUTES = ORDER_ATTRIBUTES.union(
    *(fact.own_attributes for fact in CHILD_FACTS.values())
)


@dataclass(frozen=True)
class Aggregate:
    """A measure defined as a SQL aggregate over orders or over the amount columns of one child fact.

    If ``counts`` is set, the measure is 0 instead of null for empty groups and requires its fact at order grain.
    ``fixes`` maps attributes to values that the measure selects itself, overriding any filter or grouping on them.
    """

    fact: str
    sql: str
    counts: bool = False
    fixes: Mapping[str, frozenset[object]] = field(default_factory=dict)

    @property
    def amounts(self) -> list[str]:
        """The fact's amount columns that this measure aggregates."""
        return (
            [name for name in CHILD_FACTS[self.fact].amounts if name in self.sql]
            if self.fact in CHILD_FACTS
            else []
        )

    def sees(self, attribute: str) -> bool:
        """Return whether a filter or grouping on ``attribute`` applies to this measure."""
        return attribute not in self.fixes and applies_to_fact(attribute, self.fact)


def applies_to_fact(attribute: str, fact: str) -> bool:
    """Return whether the fact table can be filtered or grouped by ``attribute``."""
    return attribute in ORDER_ATTRIBUTES or (
        fact in CHILD_FACTS and attribute in CHILD_FACTS[fact].own_attributes
    )


_DELIVERED = {"order_status": frozenset({DELIVERED})}
_DELIVERED_WITH_FLAG = {**_DELIVERED, "delivery_late": frozenset({True, False})}

AGGREGATES = {
    "product_revenue": Aggregate("fact_order_items", "double(sum(_price))"),
    "freight_value": Aggregate("fact_order_items", "double(sum(_freight))"),
    "orders_with_selected_items": Aggregate(
        "fact_order_items", "count(_lines)", counts=True
    ),
    "orders": Aggregate(ORDER_FACT, "count(_order)", counts=True),
    "customers": Aggregate(
        ORDER_FACT, "count(DISTINCT customer_unique_id)", counts=True
    ),
    "average_delivery_days": Aggregate(ORDER_FACT, "avg(delivery_days)"),
    "delivered_orders": Aggregate(
        ORDER_FACT, f"count_if(order_status = '{DELIVERED}')", True, _DELIVERED
    ),
    "late_delivered_orders": Aggregate(
        ORDER_FACT, "count_if(delivery_late)", True, _DELIVERED_WITH_FLAG
    ),
    "dated_delivered_orders": Aggregate(
        ORDER_FACT, "count(delivery_late)", True, _DELIVERED_WITH_FLAG
    ),
    "average_order_review": Aggregate("fact_reviews_by_order", "avg(_order_score)"),
    "category_delivery_days": Aggregate(
        "fact_order_category", "try_divide(sum(_category_days), sum(_dated_categories))"
    ),
    "category_review_score": Aggregate(
        "fact_order_category",
        "try_divide(sum(_category_score), sum(_scored_categories))",
    ),
    "payment_value": Aggregate("fact_payments", "double(sum(_paid))"),
}

RATIOS = {
    "average_order_value": ("product_revenue", "orders"),
    "selected_category_aov": ("product_revenue", "orders_with_selected_items"),
    "late_delivery_rate": ("late_delivered_orders", "dated_delivered_orders"),
}
"""Ratio measures as (numerator, denominator) aggregates. A ratio is null when its denominator is 0."""

MEASURES = (
    "product_revenue",
    "freight_value",
    "orders",
    "delivered_orders",
    "orders_with_selected_items",
    "customers",
    "average_order_value",
    "selected_category_aov",
    "average_delivery_days",
    "late_delivered_orders",
    "dated_delivered_orders",
    "late_delivery_rate",
    "average_order_review",
    "category_delivery_days",
    "category_review_score",
    "payment_value",
)
