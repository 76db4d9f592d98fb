"""Build each dashboard as a single DataFrame with one row per ``panel`` and ``label``."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.dashboard import panels
from marketgrain.dashboard.scope import Filters, Scope
from marketgrain.functions.numbers import round_half_away
from marketgrain.model.store import StoredModel
from marketgrain.operators.aggregates import (
    unpivot_values,
    union_all,
    union_with_label,
    summarize,
)
from marketgrain.operators.ranking import sort_by_rank
from marketgrain.reports.published import DASHBOARD_REPORTS, PublishedReports

EXPERIENCE_TABLES = ("dim_customers", "fact_orders", "fact_order_items", "fact_reviews")
DASHBOARD_TABLES = (*EXPERIENCE_TABLES, "fact_payments")
"""The model tables that the dashboard reads."""

_EXPERIENCE_METRICS = "revenue lines orders reviewed_orders avg_delivery_days late_rate avg_review_score".split()

logger = logging.getLogger(__name__)


def dashboard(
    spark: SparkSession, model_dir: str, report_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Build the panels for ``filters``, falling back to the unfiltered published reports if no model is stored."""
    if StoredModel.exists(spark, model_dir):
        return build_filtered_panels(Scope(StoredModel(spark, model_dir), filters))
    logger.warning(
        "No model is stored in %s; showing the published reports, to which no filter applies",
        model_dir,
    )
    return build_published_panels(
        PublishedReports(spark, report_dir, DASHBOARD_REPORTS)
    )


def build_filtered_panels(scope: Scope) -> DataFrame:
    """Build all panels for a scope, materializing the scope once so they can share it."""
    scope = scope.pinned()
    kpi_columns = {
        "revenue": "revenue",
        "orders": "orders",
        "customers": "customers",
        "aov": "average_order_value",
    }
    return union_all(
        [
            _build_kpi_cards(panels.kpis(scope), kpi_columns),
            _build_series_panels(
                panels.monthly_trend(scope),
                "order_month",
                monthly_revenue="revenue",
                monthly_orders="orders",
            ),
            _build_series_panels(
                panels.category_sales(scope),
                "category_english",
                category_revenue="revenue",
            ),
            _build_series_panels(
                panels.state_sales(scope), "customer_state", state_revenue="revenue"
            ),
            _build_series_panels(
                panels.review_scores(scope), "score", review_scores="reviews"
            ),
            _build_series_panels(
                panels.payments(scope), "payment_type", payments="recorded_value"
            ),
        ]
    )


def build_experience_panels(scope: Scope, top_products: int = 15) -> DataFrame:
    """Build the delivery, review and top-product panels for a scope. Columns that a panel does not use are null."""
    scope = scope.pinned()
    deliveries = panels.delivery_reviews(scope).selectExpr(
        "order_id AS label",
        "delivery_days AS avg_delivery_days",
        "double(delivery_late) AS late_rate",
        "avg_review_score",
    )
    panel_dfs = {
        "kpi": panels.experience_kpis(scope).withColumn("label", F.lit("all")),
        "top_products": panels.top_products(scope, top_products).withColumnRenamed(
            "product_id", "label"
        ),
        "categories": panels.category_experience(scope).withColumnRenamed(
            "category_english", "label"
        ),
        "deliveries": deliveries,
    }
    return union_with_label(panel_dfs, "panel").select(
        "panel", "label", *_EXPERIENCE_METRICS
    )


def build_published_panels(reports: PublishedReports) -> DataFrame:
    """Build the same panels as :func:`build_filtered_panels` from published reports, plus two delivery panels.

    The reports have no total customer count, so that KPI card is null. Review scores are counted per order.
    """
    kpi_columns = {
        "revenue": "product_revenue",
        "orders": "delivered_orders",
        "customers": "customers",
        "aov": "average_order_value",
        "review": "average_order_review",
        "delivery_days": "average_delivery_days",
        "late_rate": "late_delivery_rate",
    }
    metrics = reports.dashboard_metrics.fillna(
        0, subset=["product_revenue", "average_order_value"]
    )
    charts = (
        _build_published_charts(reports)
        .where("panel <> 'top_products'")
        .drop("orders")
        .dropna()
    )
    return union_all(
        [
            _build_kpi_cards(metrics.withColumn("customers", F.lit(None)), kpi_columns),
            charts,
        ]
    )


def published_dashboard(
    spark: SparkSession, report_dir: str, ranking_limit: int = 15
) -> DataFrame:
    """Build all hosted dashboard panels from the published reports only. Rows with null labels or values are kept."""
    reports = PublishedReports(spark, report_dir, DASHBOARD_REPORTS)
    cards = _build_kpi_cards(
        reports.dashboard_metrics,
        {name: name for name in reports.dashboard_metrics.columns},
    )
    return union_all([cards, _build_published_charts(reports, ranking_limit)])


def _build_published_charts(
    reports: PublishedReports, ranking_limit: int | None = None
) -> DataFrame:
    def build_chart(
        report: DataFrame, value_column: str, *extra_columns: str
    ) -> DataFrame:
        return report.select(
            F.col(report.columns[0]).alias("label"),
            F.col(value_column).cast("double").alias("value"),
            *extra_columns,
        )

    score_label = F.regexp_replace(
        round_half_away("review_score").cast("string"), r"\.0$", ""
    )
    score_counts = summarize(
        reports.review_distribution, score_label.alias("score"), orders=F.sum("orders")
    )
    charts = {
        "monthly_revenue": build_chart(reports.monthly_sales, "product_revenue"),
        "monthly_orders": build_chart(reports.monthly_sales, "orders"),
        "category_revenue": build_chart(
            reports.category_sales, "product_revenue", "orders"
        ),
        "state_revenue": build_chart(reports.state_sales, "product_revenue"),
        "top_products": build_chart(reports.top_products, "product_revenue", "orders"),
        "payments": build_chart(reports.payment_methods, "recorded_payment_value"),
        "review_scores": build_chart(score_counts, "orders"),
        "delivery_review": build_chart(
            reports.delivery_review, "avg_review_score", "orders"
        ),
        "category_delivery": build_chart(
            reports.category_delivery, "avg_delivery_days", "orders"
        ),
    }
    for panel in ("state_revenue", "top_products"):
        charts[panel] = sort_by_rank(charts[panel], "value", "label", ranking_limit)
    return union_with_label(charts, "panel")


def _build_kpi_cards(metrics: DataFrame, kpi_columns: Mapping[str, str]) -> DataFrame:
    values = {
        label: F.col(column).cast("double") for label, column in kpi_columns.items()
    }
    return metrics.select(
        F.lit("kpi").alias("panel"), unpivot_values(values, "label", "value")
    )


def _build_series_panels(
    df: DataFrame, label_column: str, /, **value_columns: str
) -> DataFrame:
    """Unpivot ``df`` into panels labelled by ``label_column``. Each keyword maps a panel name to its value column."""
    values = {
        panel: F.col(column).cast("double") for panel, column in value_columns.items()
    }
    points = df.select(
        F.col(label_column).cast("string").alias("label"),
        unpivot_values(values, "panel", "value"),
    )
    return points.dropna().select("panel", "label", "value")
