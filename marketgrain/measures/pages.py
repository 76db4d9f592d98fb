"""The four management report pages, each defined by a set of measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.measures.conditions import Condition
from marketgrain.measures.evaluation import evaluate, evaluate_sections
from marketgrain.model.dimensions import with_coordinates
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_all
from marketgrain.operators.ranking import sort_by_rank
from marketgrain.sources.scratch import materialize

PageFilters = Mapping[str, Condition] | None

EXECUTIVE_MEASURES = (
    "product_revenue",
    "orders",
    "delivered_orders",
    "customers",
    "average_order_value",
    "average_order_review",
    "average_delivery_days",
)
SALES_MEASURES = (
    "product_revenue",
    "freight_value",
    "orders_with_selected_items",
    "selected_category_aov",
)
CUSTOMER_MEASURES = ("customers", "orders", "product_revenue")
EXPERIENCE_MEASURES = (
    "average_delivery_days",
    "late_delivery_rate",
    "average_order_review",
    "category_delivery_days",
)


def executive_overview(model: Model, filters: PageFilters = None) -> DataFrame:
    """Compute the headline measures overall, by month and by state, plus revenue by category."""
    sections = {"total": None, "month": "purchase_month", "state": "customer_state"}
    return union_all(
        [
            evaluate_sections(model, EXECUTIVE_MEASURES, sections, filters),
            _build_section(
                model, ["product_revenue"], "category", "category_english", filters
            ),
        ]
    )


def sales_overview(
    model: Model, filters: PageFilters = None, top_products: int = 15
) -> DataFrame:
    """Compute the item measures by category, month and state, and for the top products by revenue."""
    sections = {
        "category": "category_english",
        "product": "product_id",
        "month": "purchase_month",
        "state": "customer_state",
    }
    sales_df = materialize(
        evaluate_sections(model, SALES_MEASURES, sections, filters), "sales-page"
    )
    is_product = F.col("section") == "product"
    return union_all(
        [
            sales_df.where(~is_product),
            sort_by_rank(
                sales_df.where(is_product), "product_revenue", "label", top_products
            ),
        ]
    )


def customer_geography(model: Model, filters: PageFilters = None) -> DataFrame:
    """Compute customer count, orders and revenue for known customers by state, and by zip prefix with coordinates."""
    levels = {"state": "customer_state", "prefix": "customer_zip_code_prefix"}
    areas_df = evaluate_sections(
        model, CUSTOMER_MEASURES, levels, {**(filters or {}), "known_customer": [True]}
    )
    with_prefix_df = areas_df.withColumn(
        "prefix", F.when(F.col("section") == "prefix", F.col("label"))
    )
    geocoded_df = with_coordinates(
        with_prefix_df, model.dim_geolocation, "prefix"
    ).drop("prefix")
    return geocoded_df.withColumnsRenamed({"section": "level", "label": "area"})


def experience_overview(model: Model, filters: PageFilters = None) -> DataFrame:
    """Compute one row of delivery and review measures, each using only the filters that apply to it."""
    return evaluate(model, EXPERIENCE_MEASURES, filters=filters)


def _build_section(
    model: Model,
    measures: Sequence[str],
    section: str,
    attribute: str,
    filters: PageFilters,
) -> DataFrame:
    measures_df = evaluate(model, measures, [attribute], filters)
    return measures_df.select(
        F.lit(section).alias("section"), F.col(attribute).alias("label"), *measures
    )
