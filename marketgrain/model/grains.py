"""Orders joined to their item and review aggregates, used as the input to most reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import aggregate_and_join, lookup
from marketgrain.sources.inputs import LazyTables
from marketgrain.sources.scratch import COMPACT_CODEC, materialize

_SHARED_COLUMNS = "customer_id customer_unique_id order_status purchase_month delivery_days delivery_late".split()


def item_totals() -> dict[str, Column]:
    """Return the aggregate expressions for item revenue and line count."""
    return {"revenue": F.sum("price"), "lines": F.count("*")}


class OrderGrains:
    """Lazy order views. Each reads only the tables it needs until :meth:`share` materializes one table for them all."""

    def __init__(self, model: LazyTables) -> None:
        self._model = model

    @cached_property
    def sales(self) -> DataFrame:
        """Every order with its ``revenue`` and ``lines``, both null if it has no items."""
        return aggregate_and_join(
            self._model.orders, self._model.items, "order_id", **item_totals()
        )

    @cached_property
    def buyer_sales(self) -> DataFrame:
        """:attr:`sales` with each order's ``customer_unique_id``."""
        return aggregate_and_join(
            self._model.fact_orders, self._model.items, "order_id", **item_totals()
        )

    @cached_property
    def scores(self) -> DataFrame:
        """Every order with its ``avg_review_score``."""
        return lookup(self._model.orders, self._model.fact_reviews_by_order, "order_id")

    @cached_property
    def category_sales(self) -> DataFrame:
        """One row per order and item category (including null), with ``revenue`` and ``lines``."""
        return self._category_totals.join(self._model.orders, "order_id")

    @cached_property
    def category_scores(self) -> DataFrame:
        """:attr:`category_sales` with each order's ``avg_review_score``."""
        return self._category_totals.join(self.scores, "order_id")

    def share(self) -> None:
        """Materialize one row per order with an array of category totals, so the shuffles run once for all reports."""
        orders = aggregate_and_join(
            lookup(
                self._model.fact_orders, self._model.fact_reviews_by_order, "order_id"
            ),
            self._category_totals,
            "order_id",
            revenue=F.sum("revenue"),
            lines=F.sum("lines"),
            categories=F.collect_list(F.struct("category_english", "revenue", "lines")),
        )
        order_totals = orders.select(
            *_SHARED_COLUMNS, "avg_review_score", "revenue", "lines", "categories"
        )
        self.sales = self.buyer_sales = self.scores = materialize(
            order_totals, "order-grain", COMPACT_CODEC
        )
        by_category = self.sales.select(
            *_SHARED_COLUMNS, "avg_review_score", F.inline("categories")
        )
        self.category_sales = self.category_scores = by_category

    @property
    def _category_totals(self) -> DataFrame:
        return summarize(
            self._model.fact_order_items,
            "order_id",
            "category_english",
            **item_totals(),
        )
