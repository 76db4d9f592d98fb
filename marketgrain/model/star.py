"""The star schema interface used by reports, whether derived from sources or read from storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from marketgrain.model import dimensions, facts
from marketgrain.model.grains import OrderGrains
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.operators.keys import validate_unique_keys
from marketgrain.sources.inputs import SourceFolder, Sources, LazyTables
from marketgrain.sources.scratch import materialize

LOOKUP_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "translation": "product_category_name",
}
"""The join key of each source used as a lookup table. Duplicate keys would cause join fan-out."""

BASE_VIEWS = {
    "orders": ("fact_orders", ["customer_unique_id"]),
    "items": (
        "fact_order_items",
        ["category_english", "item_revenue", "item_total_with_freight"],
    ),
    "customers": ("dim_customers", ["latitude", "longitude"]),
    "products": ("dim_products", ["product_category_name_english", "category_english"]),
    "order_categories": ("fact_order_category", ["avg_review_score"]),
}
"""Maps each base view to its underlying table and the columns it excludes."""

MonthPredicate = Callable[[Column], Column]


class Model(LazyTables):
    """The twelve model tables and five base views, accessible by name.

    A base view is a table without the columns added by lookup joins. Spark cannot eliminate an unused join, so reports
    that don't need those columns use the view and read the sources directly, avoiding the cost of the join.
    """

    names = (*MODEL_SCHEMAS, *BASE_VIEWS)

    dim_date: DataFrame
    dim_geolocation: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_category: DataFrame
    dim_sellers: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    fact_payments: DataFrame
    fact_reviews: DataFrame
    fact_reviews_by_order: DataFrame
    fact_order_category: DataFrame
    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    products: DataFrame
    order_categories: DataFrame

    @cached_property
    def grains(self) -> OrderGrains:
        """Orders joined to their item and review aggregates."""
        return OrderGrains(self)

    def replacing(self, **tables: DataFrame) -> Model:
        """Return a model with the given tables overridden. Downstream tables are not recomputed."""
        return Model(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def for_months(self, predicate: MonthPredicate) -> Model:
        """Return a model for querying the matching purchase months. Fact rows from other months may be pruned."""
        return self

    def by_order(self) -> Model:
        """Return an equivalent model suited to joining or aggregating full fact tables by order."""
        return self

    @classmethod
    def derive(cls, sources: Sources) -> Model:
        """Build a lazy model from sources. Lookup keys are assumed unique; see :func:`validate_lookup_keys`."""
        model = cls(sources.spark, lambda name: _BUILDERS[name](sources, model))
        return model

    @classmethod
    def from_tables(
        cls, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> Model:
        """Create a model from its twelve existing tables."""
        return cls(spark, with_base_views(read_table))

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: SourceFolder | str,
        checked: Iterable[str] = (),
    ) -> Model:
        """Build a model from a source folder after validating the lookup keys of the ``checked`` sources."""
        sources = Sources.from_folder(spark, folder)
        validate_lookup_keys(sources, checked)
        return cls.derive(sources)


def with_base_views(
    read_table: Callable[[str], DataFrame],
) -> Callable[[str], DataFrame]:
    """Wrap a model table reader so it also resolves base views."""

    def read(name: str) -> DataFrame:
        table_name, excluded_columns = BASE_VIEWS.get(name, (name, []))
        return read_table(table_name).drop(*excluded_columns)

    return read


def validate_lookup_keys(sources: Sources, names: Iterable[str] = LOOKUP_KEYS) -> None:
    """Raise if any of the named sources has duplicate lookup keys, even if those keys are never referenced."""
    keys = {
        f"{name}.{LOOKUP_KEYS[name]}": sources[name].select(LOOKUP_KEYS[name])
        for name in names
    }
    if keys:
        validate_unique_keys(keys)


_BUILDERS: dict[str, Callable[[Sources, Model], DataFrame]] = {
    "orders": lambda raw, _: facts.with_timing_columns(raw.orders),
    "items": lambda raw, _: raw.items,
    "customers": lambda raw, _: raw.customers,
    "products": lambda raw, _: raw.products,
    "order_categories": lambda _, model: facts.order_categories(
        model.fact_order_items, model.orders
    ),
    "dim_date": lambda raw, _: dimensions.dim_date(raw.orders),
    # Materialize so joins are planned against a small table of known size, not an aggregate of the largest source.
    "dim_geolocation": lambda raw, _: materialize(
        dimensions.dim_geolocation(raw.geolocation), "prefix-points"
    ),
    "dim_customers": lambda raw, model: dimensions.with_coordinates(
        raw.customers, model.dim_geolocation, "customer_zip_code_prefix"
    ),
    "dim_products": lambda raw, _: dimensions.dim_products(
        raw.products, raw.translation
    ),
    "dim_category": lambda _, model: dimensions.dim_category(model.dim_products),
    "dim_sellers": lambda raw, _: raw.sellers,
    "fact_orders": lambda raw, _: facts.fact_orders(raw.orders, raw.customers),
    "fact_order_items": lambda raw, model: facts.fact_order_items(
        raw.items, model.dim_products
    ),
    "fact_payments": lambda raw, _: raw.payments,
    "fact_reviews": lambda raw, _: raw.reviews,
    "fact_reviews_by_order": lambda _, model: facts.fact_reviews_by_order(
        model.fact_reviews
    ),
    "fact_order_category": lambda _, model: facts.fact_order_category(
        model.fact_order_items, model.orders, model.fact_reviews_by_order
    ),
}
