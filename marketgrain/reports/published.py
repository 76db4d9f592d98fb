"""Publish the standard reports as CSV and query the published files without the source data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.functions.numbers import coalesce_zero
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_with_label
from marketgrain.operators.ranking import sort_by_rank, top_n_per_group
from marketgrain.reports.catalog import (
    REPORT_ALIASES,
    PUBLISHABLE_REPORTS,
    PUBLISHED_REPORTS,
    REPORTS,
    control_totals,
)
from marketgrain.session import map_concurrently
from marketgrain.sources.csv_files import read_exact_csv, write_csv
from marketgrain.sources.files import is_committed
from marketgrain.sources.inputs import LazyTables
from marketgrain.sources.scratch import scratch_space
from marketgrain.sources.table_sets import TableSet

CHART_REPORTS = (
    "monthly_sales",
    "category_sales",
    "top_products",
    "state_sales",
    "payment_methods",
    "review_distribution",
    "delivery_review",
    "category_delivery",
)
DASHBOARD_REPORTS = ("dashboard_metrics", *CHART_REPORTS)

LEADERBOARDS = {
    "categories": ("category_sales", "product_revenue"),
    "products": ("top_products", "product_revenue"),
    "states": ("state_sales", "product_revenue"),
    "payment_types": ("payment_methods", "recorded_payment_value"),
    "slowest_categories": ("category_delivery", "avg_delivery_days"),
}
LEADERBOARD_LIMITS = {
    "categories": 25,
    "products": 15,
    "states": 15,
    "payment_types": 10,
    "slowest_categories": 10,
}

RECONCILED_METRICS = {
    "revenue_by_month": ("monthly_sales", "product_revenue"),
    "revenue_by_category": ("category_sales", "product_revenue"),
    "revenue_by_state": ("state_sales", "product_revenue"),
    "orders_by_month": ("monthly_sales", "orders"),
    "orders_by_state": ("state_sales", "orders"),
    "orders_by_delivery_result": ("delivery_review", "orders"),
    "orders_by_review_score": ("review_distribution", "orders"),
    "records_by_payment_type": ("payment_methods", "payment_records"),
}


class PublishedReports(LazyTables):
    """The latest committed reports in a folder, read with their declared schemas."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Iterable[str] = PUBLISHED_REPORTS
    ) -> None:
        self.names = tuple(names)
        self.tables = tables = TableSet(spark, folder)
        missing = [
            name
            for name in self.names
            if name not in tables or not is_committed(spark, tables.path(name))
        ]
        if missing:
            raise MissingInputError(
                f"Reports are not published in {folder}: {', '.join(missing)}"
            )
        super().__init__(
            spark,
            lambda name: read_exact_csv(
                spark, tables.path(name), PUBLISHABLE_REPORTS[name].schema
            ),
        )

    def control_totals(self) -> DataFrame:
        """Return each report's row count and control total."""
        columns = {
            name: self[name].select(PUBLISHABLE_REPORTS[name].control_column)
            for name in self.names
        }
        return control_totals(columns, "report")

    def reconciliation(self) -> DataFrame:
        """Return the totals that must reconcile across reports and with the sources, as ``figure`` and ``value``."""
        columns = {
            metric: self[name].select(column)
            for metric, (name, column) in RECONCILED_METRICS.items()
        }
        return control_totals(columns, "figure").select(
            "figure", coalesce_zero("control_total").alias("value")
        )


class Publication:
    """Staged report versions in a folder, which become visible to readers atomically on :meth:`commit`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = TableSet(spark, folder)
        self._written: list[str] = []

    def earlier(self, name: str) -> DataFrame:
        """Read the currently published version of a report."""
        return read_exact_csv(
            self.spark, self.tables.path(name), PUBLISHABLE_REPORTS[name].schema
        )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage a report and its aliases as CSV with headers, in the order of ``rows``, and return the written data."""
        path = write_csv(rows, self.tables.next_folder, name)
        self._written.append(name)
        written = read_exact_csv(self.spark, path, PUBLISHABLE_REPORTS[name].schema)
        for alias in (
            alias for alias, original in REPORT_ALIASES.items() if original == name
        ):
            self.write(
                alias,
                sort_by_rank(
                    written,
                    PUBLISHABLE_REPORTS[name].control_column,
                    written.columns[0],
                ),
            )
        return written

    def commit(self) -> PublishedReports:
        """Commit the staged reports, replacing their previous versions."""
        self.tables.commit(self._written)
        return PublishedReports(self.spark, self.tables.folder, sorted(self._written))


def publish_reports(
    model: Model, folder: str, names: Iterable[str] | None = None
) -> PublishedReports:
    """Compute reports concurrently and publish them atomically, replacing their previous versions.

    ``names`` defaults to the standard reports plus any others already published in the folder, so that none goes stale.
    If all chart reports are included, the reports share one table of order totals.
    """
    publication = Publication(model.spark, folder)
    extra_names = [
        name
        for name in PUBLISHABLE_REPORTS
        if name not in PUBLISHED_REPORTS and name in publication.tables
    ]
    names = [*REPORTS, *extra_names] if names is None else list(names)
    with scratch_space(model.spark):
        model = model.by_order().replacing()
        if set(CHART_REPORTS) <= set(names):
            model.grains.share()
        map_concurrently(
            model.spark,
            lambda name: publication.write(
                name, PUBLISHABLE_REPORTS[name].compute(model)
            ),
            names,
        )
    return publication.commit()


def leaderboards(
    spark: SparkSession, folder: str, limits: Mapping[str, int] = LEADERBOARD_LIMITS
) -> DataFrame:
    """Build the dashboard's top-N rankings from the reports published in a folder, without loading a model."""
    reports = PublishedReports(spark, folder, DASHBOARD_REPORTS)
    entries = {}
    for board, limit in limits.items():
        name, value_col = LEADERBOARDS[board]
        label_col = reports[name].columns[0]
        entries[board] = (
            reports[name]
            .select(label_col, value_col, F.lit(limit))
            .toDF("label", "value", "length")
        )
    ranked = top_n_per_group(
        union_with_label(entries, "board"),
        "board",
        "value",
        "label",
        max(limits.values()),
    )
    return ranked.where("place <= length").select("board", "place", "label", "value")
