"""Key and join cardinality profiling, used to verify each source's grain and which joins are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketgrain.operators.aggregates import union_with_label
from marketgrain.operators.joins import Cardinality, profile_join_cardinality
from marketgrain.operators.keys import profile_keys
from marketgrain.sources.inputs import Sources

CANDIDATE_KEYS = (
    "orders.order_id",
    "orders.customer_id",
    "customers.customer_id",
    "customers.customer_unique_id",
    "items.order_id",
    "items.order_id+order_item_id",
    "payments.order_id",
    "payments.order_id+payment_sequential",
    "reviews.review_id",
    "reviews.order_id",
    "products.product_id",
    "sellers.seller_id",
    "geolocation.geolocation_zip_code_prefix",
)

# The model deliberately avoids the last three joins; they are listed to show the fan-out they would cause.
DECLARED_JOINS = (
    ("orders.customer_id", "customers.customer_id", Cardinality.MANY_TO_ONE),
    ("items.product_id", "products.product_id", Cardinality.MANY_TO_ONE),
    (
        "products.product_category_name",
        "translation.product_category_name",
        Cardinality.MANY_TO_ONE,
    ),
    ("items.order_id", "orders.order_id", Cardinality.MANY_TO_ONE),
    ("items.order_id", "payments.order_id", Cardinality.MANY_TO_ONE),
    (
        "customers.customer_zip_code_prefix",
        "geolocation.geolocation_zip_code_prefix",
        Cardinality.MANY_TO_ONE,
    ),
    ("orders.order_id", "reviews.order_id", Cardinality.ONE_TO_ONE),
)


def key_profile(sources: Sources) -> DataFrame:
    """Return null, distinct and duplicate counts for each candidate key."""
    return profile_keys(
        {name: _select_key_columns(sources, name) for name in CANDIDATE_KEYS}
    )


def join_cardinality_check(sources: Sources) -> DataFrame:
    """Check each join against its declared cardinality and report the row count it would produce."""
    join_profiles = {
        f"{_get_source_name(left)}_{_get_source_name(right)}": profile_join_cardinality(
            _select_key_columns(sources, left),
            _select_key_columns(sources, right),
            cardinality,
        )
        for left, right, cardinality in DECLARED_JOINS
    }
    return union_with_label(join_profiles, "join_name")


def _get_source_name(key_name: str) -> str:
    return key_name.partition(".")[0]


def _select_key_columns(sources: Sources, key_name: str) -> DataFrame:
    source, _, columns = key_name.partition(".")
    return sources[source].select(columns.split("+"))
