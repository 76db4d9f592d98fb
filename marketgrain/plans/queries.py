"""End-to-end jobs that read a directory of Parquet sources, write to scratch storage and return their output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketgrain.dashboard import interactive, offline
from marketgrain.dashboard.scope import Filters, Scope
from marketgrain.measures.publishing import (
    PAGE_TABLES,
    Slicers,
    unpivot_pages,
    publish_pages,
)
from marketgrain.model.star import Model
from marketgrain.model.store import StoredModel, store_tables
from marketgrain.operators.aggregates import union_with_label
from marketgrain.plans import build, order_updates, report_updates
from marketgrain.plans.statements import ANALYSIS_TABLES, ModelSql, analysis_totals
from marketgrain.plans.status_history import StatusHistory
from marketgrain.reports import published
from marketgrain.reports.catalog import REPORT_TABLES
from marketgrain.sources.csv_files import write_csv
from marketgrain.sources.inputs import SourceFolder, Sources
from marketgrain.sources.scratch import scratch_folder

SALES_BY_STATUS_SQL = """
    SELECT
        double(sum(revenue)) AS product_revenue,
        count(*) AS orders,
        count(DISTINCT customer_unique_id) AS buyers
    FROM (SELECT order_id, sum(price) AS revenue FROM fact_order_items GROUP BY order_id)
    JOIN fact_orders USING (order_id)
    WHERE order_status = ?
"""
# The last value is a SQL injection payload: it would match every order if interpolated instead of bound.
REQUESTED_STATUSES = ("delivered", "canceled", "x' OR '1'='1")

EXPERIENCE_FILTERS = Filters(
    first_month="2023-01",
    last_month="2024-09",
    statuses=("delivered", "shipped"),
    states=("KV", "ZR", "TL", "VN"),
    categories=("Camping Gear", "Board Games", "Unknown"),
)
PAGE_SLICERS = Slicers(
    first_day="2024-01-01",
    last_day="2024-09-30",
    statuses=("delivered", "canceled"),
    states=("KV", "VN", "QD"),
    categories=("Board Games", "Desk Lamps"),
    highest_score=4,
)

UPDATE_BATCHES = 3


def build_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the model with its audit and checks, and return the row count of each stored table."""
    return build.row_counts(
        build.build_model(
            spark, SourceFolder(source_dir), scratch_folder(spark, "model")
        )
    )


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the standard reports from a stored model, and return control totals for the published files."""
    model = _store_model(spark, source_dir, REPORT_TABLES)
    return published.publish_reports(
        model, scratch_folder(spark, "reports")
    ).control_totals()


def published_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dashboard reports, and build the leaderboards using only the published files."""
    report_dir = scratch_folder(spark, "reports")
    published.publish_reports(
        Model.from_folder(spark, source_dir), report_dir, published.DASHBOARD_REPORTS
    )
    return published.leaderboards(spark, report_dir)


def export_dashboard_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the offline dashboard's JSON, and return per-field totals for the exported records."""
    model = _store_model(spark, source_dir, REPORT_TABLES)
    report_dir = scratch_folder(spark, "reports")
    json_dir = scratch_folder(spark, "dashboard")
    published.publish_reports(model, report_dir, published.CHART_REPORTS)
    offline.export_json(model, report_dir, json_dir)
    return offline.compute_field_totals(spark, json_dir)


def filtered_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the interactive dashboard panels from a stored model with the default filters."""
    model = _store_model(spark, source_dir, interactive.DASHBOARD_TABLES)
    return interactive.dashboard(spark, model.folder, scratch_folder(spark, "reports"))


def filtered_experience_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the delivery, review and top-product panels from a stored model with ``EXPERIENCE_FILTERS`` applied."""
    model = _store_model(spark, source_dir, interactive.EXPERIENCE_TABLES)
    return interactive.build_experience_panels(Scope(model, EXPERIENCE_FILTERS))


def published_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dashboard reports, and build every hosted dashboard panel using only the published files."""
    report_dir = scratch_folder(spark, "reports")
    published.publish_reports(
        Model.from_folder(spark, source_dir), report_dir, published.DASHBOARD_REPORTS
    )
    return interactive.published_dashboard(spark, report_dir)


def publish_report_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four report pages from a stored model with ``PAGE_SLICERS``, and return all metrics in long format."""
    model = _store_model(spark, source_dir, PAGE_TABLES)
    return unpivot_pages(
        publish_pages(model, scratch_folder(spark, "pages"), PAGE_SLICERS)
    )


def business_analysis_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the standard SQL analyses on a stored model, and return the row count and control total of each."""
    return analysis_totals(
        ModelSql(_store_model(spark, source_dir, ANALYSIS_TABLES)).standard_analyses()
    )


def model_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales for each requested status by running a parameterized SQL query on a stored model."""
    sql = ModelSql(_store_model(spark, source_dir, ["fact_orders", "fact_order_items"]))
    return union_with_label(
        {
            status: sql.query(SALES_BY_STATUS_SQL, [status])
            for status in REQUESTED_STATUSES
        },
        "status",
    )


def export_reviews_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip the review fact table through CSV, including its free-text columns."""
    return _export_and_reload(Model.from_folder(spark, source_dir), "fact_reviews")


def reload_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip the order fact table through CSV, and return its keys, dates, duration and nullable late flag."""
    return _export_and_reload(
        Model.from_folder(spark, source_dir), "fact_orders"
    ).select(
        "order_id",
        "customer_unique_id",
        "order_purchase_timestamp",
        "purchase_date",
        "purchase_month",
        "delivery_days",
        "delivery_late",
    )


def upsert_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact table, upsert the update feed in batches, and return the current orders."""
    sources = Sources.from_folder(spark, source_dir)
    orders = order_updates.CurrentOrders(spark, scratch_folder(spark, "current-orders"))
    orders.initialize(Model.derive(sources).fact_orders)
    for batch in order_updates.split_by_arrival_time(
        sources.order_updates, UPDATE_BATCHES
    ):
        orders.merge(batch, sources.customers)
    return orders.read().select(
        "order_id",
        "customer_unique_id",
        "order_status",
        "purchase_month",
        "delivery_days",
        "delivery_late",
        "last_update_id",
    )


def refresh_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish monthly sales, then refresh the months affected by the update feed."""
    sources = Sources.from_folder(spark, source_dir)
    model = Model.derive(sources)
    report_dir = scratch_folder(spark, "reports")
    published.publish_reports(model, report_dir, [report_updates.MONTHLY_SALES])
    return report_updates.refresh_monthly_sales(
        model, sources.order_updates, report_dir
    )


def refresh_sales_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish sales by category, state and product, then refresh the groups affected by the update feed."""
    sources = Sources.from_folder(spark, source_dir)
    model = Model.derive(sources)
    report_dir = scratch_folder(spark, "reports")
    published.publish_reports(model, report_dir, report_updates.SALES_REPORTS)
    reports = report_updates.refresh_sales_reports(
        model, sources.order_updates, report_dir
    )
    label_cols = {
        "category_sales": "category",
        "state_sales": "state",
        "product_sales": "product_id",
    }
    report_dfs = {
        name: reports[name].withColumnRenamed(label_col, "label")
        for name, label_col in label_cols.items()
    }
    metric_cols = ("product_revenue", "orders", "item_lines", "customers")
    return union_with_label(report_dfs, "report").select(
        "report", "label", *metric_cols
    )


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each order's initial status period, merge the update feed in batches, and return all periods."""
    sources = Sources.from_folder(spark, source_dir)
    history = StatusHistory(spark, scratch_folder(spark, "status-history"))
    history.initialize(sources.orders)
    for batch in order_updates.split_by_arrival_time(
        sources.order_updates, UPDATE_BATCHES
    ):
        history.merge(batch)
    return history.read()


def _store_model(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> StoredModel:
    sources = Sources.from_folder(spark, source_dir)
    return store_tables(sources, scratch_folder(spark, "model"), tables)


def _export_and_reload(model: Model, name: str) -> DataFrame:
    csv_dir = scratch_folder(model.spark, "export")
    write_csv(model[name], csv_dir, name)
    return build.reload_table(model.spark, csv_dir, name)
