"""Order status history (SCD Type 2), maintained incrementally from the update feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.functions.numbers import coalesce_zero
from marketgrain.functions.times import elapsed_days, timestamp_ntz_literal
from marketgrain.operators.aggregates import latest_per_key, union_all, summarize
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.schemas import empty_table
from marketgrain.sources.scratch import materialize

_VERSION_SCHEMA = {
    "order_id": "string",
    "changed_at": "timestamp_ntz",
    "update_id": "bigint",
    "order_status": "string",
}
_HISTORY_SCHEMA = {
    "version": "string",
    **_VERSION_SCHEMA,
    "period_number": "int",
    "valid_to": "timestamp_ntz",
}


class StatusHistory:
    """History table with one row per order and change timestamp.

    The first version of each status period holds ``period_number`` and ``valid_to``. Versions with an unchanged status
    are also stored, because a late-arriving update can fall between them and split the period.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _HISTORY_SCHEMA, "version")

    def initialize(self, orders: DataFrame) -> None:
        """Seed the history with an open-ended first period per order, unless the history already exists."""
        initial_versions = union_all(
            [
                empty_table(self.table.spark, _HISTORY_SCHEMA),
                orders.select("order_id", "order_status"),
            ]
        )
        self.table.replace(
            _with_version_keys(initial_versions).withColumn("period_number", F.lit(1)),
            batch=0,
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates, upserting only changed rows. Batches may overlap and arrive out of order."""
        if not self.table.next_batch():
            raise MissingInputError(f"No history is stored in {self.table.path}")
        existing = materialize(
            self.table.read(near=updates.select("order_id")), "known-versions"
        )
        versions = _with_version_keys(
            union_all(
                [existing.select(*_VERSION_SCHEMA), updates.select(*_VERSION_SCHEMA)]
            )
        )
        periods = _with_periods(latest_per_key(versions, "version", ["update_id"]))
        self.table.upsert(
            periods.select(*_HISTORY_SCHEMA).subtract(existing), self.table.next_batch()
        )

    def read(self) -> DataFrame:
        """Return one row per order and period.

        ``valid_from`` is null for a period from the initial load, and ``valid_to`` is null for the current period.
        """
        return (
            self.table.read()
            .where("period_number IS NOT NULL")
            .select(
                "order_id",
                "period_number",
                "order_status",
                F.col("changed_at").alias("valid_from"),
                "valid_to",
                F.isnull("valid_to").alias("is_current"),
                elapsed_days("changed_at", "valid_to").alias("days_in_status"),
            )
        )

    def as_of(self, timestamp: str | dt.datetime) -> DataFrame:
        """Return each order's period as of ``timestamp``. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
        has_started = F.isnull("valid_from") | (
            F.col("valid_from") <= timestamp_ntz_literal(timestamp)
        )
        return self.read().where(
            has_started
            & (
                F.col("is_current")
                | (F.col("valid_to") > timestamp_ntz_literal(timestamp))
            )
        )


def _with_version_keys(versions: DataFrame) -> DataFrame:
    changed_at_str = F.coalesce(F.col("changed_at").cast("string"), F.lit(""))
    return versions.withColumns(
        {
            "version": F.concat_ws("|", changed_at_str, "order_id"),
            "hour": F.left(changed_at_str, F.lit(13)),
        }
    )


def _with_periods(versions: DataFrame) -> DataFrame:
    """Add ``period_number`` and ``valid_to`` to the first version of each period.

    Versions are partitioned by order and hour to avoid skew from frequently updated orders.
    """
    status = F.struct("order_status")
    hour_window = Window.partitionBy("order_id", "hour").orderBy("changed_at")
    flagged = versions.withColumn("switches", status != F.lag(status).over(hour_window))
    transition_time = F.when(F.col("switches"), F.col("changed_at"))
    lookahead_window = _preceding_rows(
        Window.partitionBy("order_id", "hour").orderBy(F.desc("changed_at"))
    )
    flagged = flagged.withColumns(
        {
            "switches_so_far": F.count_if("switches").over(hour_window),
            "next_switch": F.min(transition_time).over(lookahead_window),
        }
    )

    hourly_summary = summarize(
        flagged,
        "order_id",
        "hour",
        first=F.min(F.struct("changed_at", status.alias("status"))),
        last=F.max(F.struct("changed_at", status.alias("status"))),
        inner_switches=F.count_if("switches"),
        first_switch=F.min(transition_time),
    )
    order_window = Window.partitionBy("order_id").orderBy("hour")
    hourly_summary = hourly_summary.withColumn(
        "opens",
        ~F.col("first.status").eqNullSafe(F.lag("last.status").over(order_window)),
    )
    new_period_flag = F.col("opens").cast("int")
    first_period_start = F.when(F.col("opens"), F.col("first.changed_at")).otherwise(
        F.col("first_switch")
    )
    hourly_summary = hourly_summary.select(
        "order_id",
        "hour",
        "opens",
        (
            coalesce_zero(
                F.sum(new_period_flag + F.col("inner_switches")).over(
                    _preceding_rows(order_window)
                )
            )
            + new_period_flag
        ).alias("first_period"),
        F.min(first_period_start)
        .over(_preceding_rows(Window.partitionBy("order_id").orderBy(F.desc("hour"))))
        .alias("next_start"),
    )

    starts_period = F.coalesce("switches", "opens")
    return flagged.join(hourly_summary, ["order_id", "hour"]).withColumns(
        {
            "period_number": F.when(
                starts_period, F.col("first_period") + F.col("switches_so_far")
            ).cast("int"),
            "valid_to": F.when(starts_period, F.coalesce("next_switch", "next_start")),
        }
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
