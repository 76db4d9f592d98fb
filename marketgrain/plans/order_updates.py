"""Apply order updates incrementally to stored data, without a full rebuild."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.functions.times import timestamp_ntz_literal
from marketgrain.model.dimensions import dim_date
from marketgrain.model.facts import fact_order_category, fact_orders
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.star import Model
from marketgrain.model.versions import newer_versions
from marketgrain.operators.joins import prefilter_lookup_table
from marketgrain.sources.keyed_table import KeyedTable

_VERSION_COLUMNS = {"last_changed_at": "timestamp_ntz", "last_update_id": "bigint"}


class CurrentOrders:
    """Order fact table that supports upserts. Each row records its source version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            {**MODEL_SCHEMAS["fact_orders"], **_VERSION_COLUMNS},
            "order_id",
        )

    def initialize(self, order_facts: DataFrame) -> None:
        """Write the initial load of orders, unless the table already exists."""
        null_version_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _VERSION_COLUMNS.items()
        }
        self.table.replace(order_facts.withColumns(null_version_cols), batch=0)

    def merge(self, updates: DataFrame, customers: DataFrame) -> None:
        """Upsert a batch of updates, writing only the changed orders.

        Conflicts are resolved by version alone, so batches may overlap, arrive out of order, or be replayed on failure.
        """
        self._require_initialized()
        # Any update supersedes an original row, so only previously updated rows need a version comparison.
        stored_versions = self.table.read(near=updates.select("order_id")).where(
            "last_update_id IS NOT NULL"
        )
        stored_versions = stored_versions.selectExpr(
            "order_id", "last_changed_at AS changed_at", "last_update_id AS update_id"
        )
        changed_orders = fact_orders(
            newer_versions(updates, stored_versions),
            prefilter_lookup_table(customers, updates, "customer_id"),
        )
        upsert_df = changed_orders.withColumnsRenamed(
            {"changed_at": "last_changed_at", "update_id": "last_update_id"}
        )
        self.table.upsert(upsert_df, self.table.next_batch())

    def read(self) -> DataFrame:
        """Return the current version of every order."""
        return self.table.read()

    def applied_to(self, model: Model) -> Model:
        """Return a copy of ``model`` backed by these orders, so that any report can use the current versions."""
        self._require_initialized()
        orders = self.read().drop(*_VERSION_COLUMNS)
        overrides = {
            "fact_orders": lambda: orders,
            "dim_date": lambda: dim_date(orders),
            "fact_order_category": lambda: fact_order_category(
                model.fact_order_items, orders, model.fact_reviews_by_order
            ),
        }
        return Model.from_tables(
            model.spark,
            lambda name: overrides[name]() if name in overrides else model[name],
        )

    def _require_initialized(self) -> None:
        if not self.table.next_batch():
            raise MissingInputError(f"No orders are stored in {self.table.path}")


def is_received_since(since: str | dt.datetime | None) -> Column:
    """Return a predicate for updates received at or after ``since``. It is always true if ``since`` is None."""
    return (
        F.lit(True)
        if since is None
        else F.col("received_at") >= timestamp_ntz_literal(since)
    )


def filter_received_since(
    updates: DataFrame, since: str | dt.datetime | None
) -> DataFrame:
    """Return the updates received at or after ``since``, or all updates if it is None."""
    return updates.where(is_received_since(since))


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into batches covering equal ``received_at`` intervals, oldest first."""
    min_ts, max_ts = updates.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return []
    end_ts = max_ts + dt.timedelta(microseconds=1)
    boundaries = [
        timestamp_ntz_literal(min_ts + (end_ts - min_ts) * i / num_batches)
        for i in range(num_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        updates.where((received_at >= start) & (received_at < stop))
        for start, stop in pairwise(boundaries)
    ]
