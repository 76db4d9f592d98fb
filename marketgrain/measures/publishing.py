"""Publish the four management report pages using a shared set of slicers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.times import to_year_month, timestamp_ntz_literal
from marketgrain.measures import pages
from marketgrain.measures.conditions import Between, Condition
from marketgrain.measures.evaluation import TOTAL_LABEL
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import unpivot_values, union_with_label
from marketgrain.session import map_concurrently
from marketgrain.sources.csv_files import read_exact_csv, write_csv
from marketgrain.sources.table_sets import TableSet

PAGE_TABLES = (
    "dim_geolocation",
    "dim_customers",
    "fact_orders",
    "fact_order_items",
    "fact_reviews_by_order",
    "fact_order_category",
)
"""Model tables read by the report pages."""

_COMMON_SLICERS = ("purchase_date", "order_status", "customer_state")
_PAGES = {
    "executive_overview": (pages.executive_overview, _COMMON_SLICERS),
    "sales_overview": (pages.sales_overview, (*_COMMON_SLICERS, "category_english")),
    "customer_geography": (pages.customer_geography, _COMMON_SLICERS),
    "experience_overview": (
        pages.experience_overview,
        (*_COMMON_SLICERS, "category_english", "avg_review_score"),
    ),
}


@dataclass(frozen=True)
class Slicers:
    """User-selected report filters. Ranges are inclusive, and an omitted or empty slicer applies no filter.

    Dates, statuses and states apply to every page. Categories apply to the sales and experience pages, and order
    review scores to the experience page. Each filters only the measures that it applies to.
    """

    first_day: str | dt.date | None = None
    last_day: str | dt.date | None = None
    statuses: Sequence[str] = ()
    states: Sequence[str] = ()
    categories: Sequence[str] = ()
    lowest_score: float | None = None
    highest_score: float | None = None

    def filters(self, attributes: Sequence[str]) -> dict[str, Condition]:
        """Return the active filter conditions for the given attributes."""
        conditions = {
            "purchase_date": Between(self.first_day, self.last_day),
            "order_status": self.statuses,
            "customer_state": self.states,
            "category_english": self.categories,
            "avg_review_score": Between(self.lowest_score, self.highest_score),
        }
        return {
            name: conditions[name]
            for name in attributes
            if conditions[name] and conditions[name] != Between()
        }

    def prune(self, model: Model) -> Model:
        """Return the model with month partitions outside the date range pruned."""
        if self.first_day is None and self.last_day is None:
            return model
        start = timestamp_ntz_literal(self.first_day or dt.date.min)
        end = timestamp_ntz_literal(self.last_day or dt.date.max)
        return model.for_months(
            lambda month: month.between(to_year_month(start), to_year_month(end))
        )


def publish_pages(
    model: Model, output_dir: str, slicers: Slicers = Slicers()
) -> dict[str, DataFrame]:
    """Write the pages as CSV with headers, replace the previous set in one commit, and return them as read back."""
    model, table_set = slicers.prune(model), TableSet(model.spark, output_dir)

    def write_page(name: str) -> DataFrame:
        build_page, attributes = _PAGES[name]
        page_df = build_page(model, slicers.filters(attributes))
        return read_exact_csv(
            model.spark,
            write_csv(page_df, table_set.next_folder, name),
            dict(page_df.dtypes),
        )

    page_dfs = map_concurrently(model.spark, write_page, _PAGES)
    table_set.commit(page_dfs)
    return page_dfs


def unpivot_pages(page_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot pages to one row per ``page``, ``section``, ``label`` and ``measure``.

    A page without label columns is treated as a single total.
    """

    def unpivot_page(page_df: DataFrame) -> DataFrame:
        label_cols = [
            F.col(name) for name, data_type in page_df.dtypes if data_type == "string"
        ]
        section, label = label_cols or (F.lit("total"), F.lit(TOTAL_LABEL))
        values = {
            name: F.col(name).cast("double")
            for name, data_type in page_df.dtypes
            if data_type != "string"
        }
        return page_df.select(
            section.alias("section"),
            label.alias("label"),
            unpivot_values(values, "measure", "value"),
        )

    return union_with_label(
        {name: unpivot_page(page_df) for name, page_df in page_dfs.items()}, "page"
    )
