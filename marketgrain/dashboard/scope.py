"""Dashboard filters and the orders and items that match them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import coalesce_zero
from marketgrain.functions.times import get_month_bounds, timestamp_ntz_literal
from marketgrain.model.facts import DELIVERED, is_delivered
from marketgrain.model.grains import item_totals
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_with_label, summarize
from marketgrain.operators.joins import aggregate_and_join
from marketgrain.sources.scratch import materialize

_ORDER_COLUMNS = (
    "order_id",
    "order_status",
    "purchase_month",
    "delivery_days",
    "delivery_late",
    "customer_unique_id",
    "customer_state",
)


@dataclass(frozen=True)
class Filters:
    """A dashboard filter selection.

    ``first_month`` and ``last_month`` are inclusive ``YYYY-MM`` bounds; omit either for an open-ended range. Empty
    ``states`` or ``categories`` match everything, but empty ``statuses`` matches no orders. If omitted, ``statuses``
    defaults to 'delivered' when any order has that status, and to all statuses otherwise.
    """

    first_month: str | None = None
    last_month: str | None = None
    statuses: Sequence[str] | None = None
    states: Sequence[str] = ()
    categories: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(
            isinstance(values, str)
            for values in (self.statuses, self.states, self.categories)
        ):
            raise TypeError(
                "Statuses, states and categories are lists of values, not single texts"
            )


class Scope:
    """A filtered view of a model. Every order in scope has a purchase timestamp and a matching customer row.

    The category filter applies to both items and orders: it keeps matching item lines and the orders that contain them.

    Items, payments and reviews are semi-joined to the filtered orders before any other processing. Spark broadcasts
    a small scope, so out-of-scope rows are never shuffled, and splits skewed join partitions caused by huge orders.
    """

    def __init__(self, model: Model, filters: Filters = Filters()) -> None:
        self._whole_model = model
        self.filters = filters
        self.model = model.for_months(
            lambda month: month.between(
                filters.first_month or "", filters.last_month or "~"
            )
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The orders in scope, with their buyer and state."""
        return (
            self.order_totals.select(*_ORDER_COLUMNS)
            if self.filters.categories
            else self._candidates
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        """The orders in scope with their in-scope ``item_lines`` and ``revenue``. Revenue is null without items."""
        how = "inner" if self.filters.categories else "left"
        totals = {"item_lines": F.count("*"), "revenue": coalesce_zero(F.sum("price"))}
        joined = aggregate_and_join(
            self._candidates, self.lines(), "order_id", how, **totals
        )
        return joined.fillna(0, subset=["item_lines"])

    def lines(self, with_category: bool = False) -> DataFrame:
        """Return the item rows in scope."""
        items = (
            self.model.fact_order_items
            if with_category or self.filters.categories
            else self.model.items
        )
        if self.filters.categories:
            items = items.where(
                F.col("category_english").isin(*self.filters.categories)
            )
        return self.narrow(items)

    def narrow(self, records: DataFrame) -> DataFrame:
        """Return the fact rows whose order matches all filters except the category filter."""
        return records.join(self._candidates, "order_id", "left_semi")

    def item_totals(self, group_col: str) -> DataFrame:
        """Aggregate in-scope ``revenue`` and ``lines`` by order and item column ``group_col``, excluding its nulls."""
        lines = self.lines(with_category=group_col == "category_english").where(
            F.col(group_col).isNotNull()
        )
        return summarize(lines, "order_id", group_col, **item_totals())

    def record_totals(
        self, records: DataFrame, group_col: str, /, **totals: Column
    ) -> DataFrame:
        """Compute ``totals`` over in-scope payments or reviews, in one or more rows per non-null ``group_col``."""
        records = self.narrow(records.where(F.col(group_col).isNotNull()))
        if not self.filters.categories:
            return summarize(records, group_col, **totals)
        return summarize(records, "order_id", group_col, **totals).join(
            self.orders, "order_id", "left_semi"
        )

    def pinned(self) -> Scope:
        """Return a copy of this scope with its orders materialized, for reuse across several queries."""
        scope = Scope(self._whole_model, self.filters)
        scope.order_totals = materialize(self.order_totals, "scope")
        scope.orders = scope._candidates = scope.order_totals.select(*_ORDER_COLUMNS)
        return scope

    @cached_property
    def _candidates(self) -> DataFrame:
        """The filtered orders, materialized because Spark shuffles both join sides unless it knows one is small."""
        return materialize(self.filtered_orders(), "scope")

    def filtered_orders(self) -> DataFrame:
        """Return the orders that match all filters except the category filter."""
        customers = self.model.customers
        if self.filters.states:
            customers = customers.where(
                F.col("customer_state").isin(*self.filters.states)
            )
        orders = self.model.orders.where(self._in_months() & self._in_statuses())
        return orders.join(customers, "customer_id").select(*_ORDER_COLUMNS)

    def _in_months(self) -> Column:
        """Build the month filter on the timestamp rather than the month string, to allow predicate pushdown."""
        purchase_ts = F.col("order_purchase_timestamp")
        condition = purchase_ts.isNotNull()
        if self.filters.first_month:
            condition &= purchase_ts >= timestamp_ntz_literal(
                get_month_bounds(self.filters.first_month)[0]
            )
        if self.filters.last_month:
            condition &= purchase_ts < timestamp_ntz_literal(
                get_month_bounds(self.filters.last_month)[1]
            )
        return condition

    def _in_statuses(self) -> Column:
        if self.filters.statuses is not None:
            return F.col("order_status").isin(*self.filters.statuses)
        return (
            is_delivered()
            if _has_deliveries(self._whole_model)
            else F.col("order_status").isNotNull()
        )


def filter_options(model: Model) -> DataFrame:
    """Return the available values for each filter and whether each is selected by default."""
    sold_products = model.dim_products.join(
        model.items.select("product_id").distinct(), "product_id", "left_semi"
    )
    domains = {
        "month": model.orders.select("purchase_month"),
        "status": model.orders.select("order_status"),
        "state": model.customers.select("customer_state"),
        "category": sold_products.select("category_english"),
    }
    options = union_with_label(
        {name: domain.toDF("value") for name, domain in domains.items()}, "filter_name"
    )
    name = F.col("filter_name")
    default_status = (
        F.col("value") == DELIVERED if _has_deliveries(model) else F.lit(True)
    )
    is_default = (name == "month") | ((name == "status") & default_status)
    return (
        options.dropna()
        .distinct()
        .withColumn("is_default", is_default)
        .orderBy("filter_name", "value")
    )


def _has_deliveries(model: Model) -> bool:
    return not model.orders.where(is_delivered()).isEmpty()
