"""Incrementally refresh published sales reports from order updates.

Only groups that contain any version of an updated order are recomputed; all other published rows are carried over.
Groups are recomputed rather than adjusted by deltas, so a refresh is idempotent. ``updates`` is the full feed since the
model was built, and updates received before ``since`` are assumed to be reflected in the reports already.
A report that has never been published is computed in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.model.facts import is_delivered, with_timing_columns
from marketgrain.model.star import Model
from marketgrain.model.versions import latest_versions
from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.operators.joins import prefilter_lookup_table
from marketgrain.operators.ranking import sort_by_rank
from marketgrain.plans.order_updates import is_received_since, filter_received_since
from marketgrain.reports import sales
from marketgrain.reports.published import Publication, PublishedReports
from marketgrain.session import run_concurrently
from marketgrain.sources.scratch import materialize

MONTHLY_SALES = "monthly_sales"
SALES_REPORTS = ("category_sales", "state_sales", "product_sales", "top_products")

Since = str | dt.datetime | None


def refresh_monthly_sales(
    model: Model, updates: DataFrame, report_dir: str, since: Since = None
) -> DataFrame:
    """Refresh monthly sales. For a stored model, only order IDs and the affected month partitions are read."""
    publication = Publication(model.spark, report_dir)
    if MONTHLY_SALES not in publication.tables:
        report = sales.monthly_sales(_apply_updates(model, updates))
    else:
        affected_months, original_months = _get_affected_months(model, updates, since)
        if not affected_months:
            return publication.earlier(MONTHLY_SALES)
        orders = _apply_updates(
            model.for_months(_month_predicate(affected_months)), updates
        ).orders
        orders = orders.where(
            is_delivered() & _month_predicate(affected_months)(F.col("purchase_month"))
        )
        items = model.for_months(
            _month_predicate(affected_months | original_months)
        ).items.join(orders, "order_id", "left_semi")
        unchanged_df = publication.earlier(MONTHLY_SALES).where(
            ~_month_predicate(affected_months)(F.col("month"))
        )
        report = union_all(
            [unchanged_df, sales.sales_by_month(sales.delivered_sales(orders, items))]
        ).orderBy("month")
    publication.write(MONTHLY_SALES, report)
    return publication.commit()[MONTHLY_SALES]


def refresh_sales_reports(
    model: Model, updates: DataFrame, report_dir: str, since: Since = None
) -> PublishedReports:
    """Refresh sales by category, state and product, along with the top products and the regional copy."""
    publication = Publication(model.spark, report_dir)
    updated_model = _apply_updates(model, updates)
    changed_order_ids = materialize(
        filter_received_since(updates, since).select("order_id").distinct(),
        "changed-orders",
    )
    order_items = model.fact_order_items.join(
        changed_order_ids, "order_id", "left_semi"
    )
    products = materialize(
        order_items.select("product_id", "category_english").distinct(),
        "changed-products",
    )
    customer_ids = (
        union_all([model.orders, updates])
        .join(changed_order_ids, "order_id", "left_semi")
        .select("customer_id")
        .distinct()
    )

    def refresh_report(
        name: str,
        build_report: Callable[[Model], DataFrame],
        table: str,
        group_keys: DataFrame,
    ) -> DataFrame:
        """Refresh a report, recomputing only from the rows of ``table`` that match the single-column ``group_keys``."""
        if name not in publication.tables:
            return publication.write(name, build_report(updated_model))
        previous_df = publication.earlier(name)
        affected_keys = materialize(
            group_keys.toDF("touched").distinct(), "touched-groups"
        )
        label_col = previous_df.columns[0]
        affected_df = updated_model[table].join(
            affected_keys,
            F.col(group_keys.columns[0]).eqNullSafe(F.col("touched")),
            "left_semi",
        )
        unchanged_df = previous_df.join(
            affected_keys, F.col(label_col).eqNullSafe(F.col("touched")), "left_anti"
        )
        report = union_all(
            [
                unchanged_df,
                build_report(updated_model.replacing(**{table: affected_df})),
            ]
        )
        return publication.write(
            name, sort_by_rank(report, "product_revenue", label_col)
        )

    def refresh_products() -> None:
        report = refresh_report(
            "product_sales", sales.product_sales, "items", products.select("product_id")
        )
        publication.write(
            "top_products",
            sort_by_rank(
                report, "product_revenue", "product_id", sales.TOP_PRODUCTS_LIMIT
            ),
        )

    states = model.customers.join(customer_ids, "customer_id", "left_semi").select(
        "customer_state"
    )
    run_concurrently(
        model.spark,
        lambda: refresh_report(
            "category_sales",
            sales.category_sales,
            "fact_order_items",
            products.drop("product_id"),
        ),
        lambda: refresh_report("state_sales", sales.state_sales, "customers", states),
        refresh_products,
    )
    return publication.commit()


def _apply_updates(model: Model, updates: DataFrame) -> Model:
    columns = ("order_id", "customer_id", "order_status", "purchase_month")
    latest_updates = latest_versions(
        with_timing_columns(updates).select(*columns, "changed_at", "update_id")
    )
    unchanged_orders = model.orders.join(
        updates.select("order_id").distinct(), "order_id", "left_anti"
    )
    return model.replacing(
        orders=unchanged_orders.select(*columns).unionByName(
            latest_updates.select(*columns)
        )
    )


def _get_affected_months(
    model: Model, updates: DataFrame, since: Since
) -> tuple[set[str | None], set[str | None]]:
    """Return the months to recompute, and the original month partitions holding items of orders moved into them."""
    versions = with_timing_columns(updates).select(
        "order_id", "purchase_month", is_received_since(since).alias("is_new")
    )
    original_orders = prefilter_lookup_table(
        model.orders, updates, "order_id"
    ).withColumn("home", F.col("purchase_month"))
    order_months = summarize(
        union_all([versions, original_orders]),
        "order_id",
        months=F.collect_set(F.struct("purchase_month")),
        home=F.max("home"),
        is_new=F.bool_or("is_new"),
    )
    month_mappings = (
        order_months.select(F.inline("months"), "home", "is_new").distinct().collect()
    )
    affected_months = {row.purchase_month for row in month_mappings if row.is_new}
    return affected_months, {
        row.home for row in month_mappings if row.purchase_month in affected_months
    }


def _month_predicate(months: Collection[str | None]) -> Callable[[Column], Column]:
    return lambda month_col: F.coalesce(month_col, F.lit("")).isin(
        [month or "" for month in months]
    )
