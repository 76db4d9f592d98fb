"""Streaming metrics computed from the order updates feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgrain.functions.numbers import coalesce_zero, safe_divide
from marketgrain.functions.times import (
    SECONDS_PER_DAY,
    to_calendar_date,
    elapsed_seconds,
)
from marketgrain.model.facts import with_timing_columns
from marketgrain.model.versions import newer_versions
from marketgrain.session import run_concurrently
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.schemas import ORDER_UPDATES_SCHEMA
from marketgrain.streaming.job import StreamJob, add_to_totals, deduplicate_stream

_VERSIONS_SCHEMA = {
    "order_id": "string",
    "changed_at": "timestamp_ntz",
    "update_id": "bigint",
    "order_status": "string",
    "delivery_late": "boolean",
    "delivery_seconds": "decimal(18,6)",
}
_STATUS_TOTALS_SCHEMA = {
    "order_status": "string",
    "orders": "bigint",
    "late_orders": "bigint",
    "timed_orders": "bigint",
    "delivery_seconds": "decimal(28,6)",
}
_DAILY_CHANGES_SCHEMA = {
    "change_date": "date",
    "order_status": "string",
    "changes": "bigint",
    "late_changes": "bigint",
}


class LiveOrderStatus(StreamJob):
    """Maintains order counts and delivery metrics by current status.

    Each newer version is added to the totals and the version it replaces is retracted. Durations are summed as
    decimals so that repeated updates do not accumulate floating-point error.
    """

    def start(self, updates: DataFrame) -> StreamingQuery:
        """Start processing a stream of order updates."""
        seconds = elapsed_seconds(
            "order_purchase_timestamp", "order_delivered_customer_date"
        )
        versions = (
            with_timing_columns(updates)
            .withColumn("delivery_seconds", seconds)
            .select(*_VERSIONS_SCHEMA)
        )
        return self._start(versions.writeStream.foreachBatch(self._apply))

    def read(self) -> DataFrame:
        """Return the metrics as of the last committed batch, omitting statuses with no remaining orders."""
        avg_days = safe_divide(
            "delivery_seconds", F.col("timed_orders") * SECONDS_PER_DAY
        ).alias("avg_delivery_days")
        return (
            self._totals.read()
            .where("orders > 0")
            .select("order_status", "orders", "late_orders", avg_days)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table("current_versions", _VERSIONS_SCHEMA)
        new_versions = newer_versions(
            batch_df, table.read(before=batch_id, near=batch_df.select("order_id"))
        ).persist()
        try:
            table.upsert(new_versions, batch_id)
            add_to_totals(
                self._totals,
                ["order_status"],
                _compute_status_deltas(new_versions),
                batch_id,
            )
        finally:
            new_versions.unpersist()

    @property
    def _totals(self) -> KeyedTable:
        return self._table("status_totals", _STATUS_TOTALS_SCHEMA)


def _compute_status_deltas(new_versions: DataFrame) -> DataFrame:
    """Return deltas for the status totals: positive for each new version, negative for the version it replaces."""
    added = F.struct(*[name for name in _VERSIONS_SCHEMA if name != "order_id"])
    changes = new_versions.select(
        F.explode(F.create_map(F.lit(1), added, F.lit(-1), "replaced")).alias(
            "sign", "version"
        )
    )
    sign = F.col("sign")
    seconds = F.col("version.delivery_seconds")
    return changes.where("version IS NOT NULL").select(
        "version.order_status",
        sign.alias("orders"),
        coalesce_zero(F.when(F.col("version.delivery_late"), sign)).alias(
            "late_orders"
        ),
        coalesce_zero(F.when(seconds.isNotNull(), sign)).alias("timed_orders"),
        (seconds * sign).alias("delivery_seconds"),
    )


@dataclass(frozen=True)
class DailyOrderChanges(StreamJob):
    """Maintains change counts by day and status, deduplicating redelivered updates.

    Updates delayed by more than ``late_after_days`` are counted separately and stored in a side table. Lateness is
    based on ``changed_at`` and ``received_at`` rather than a watermark, so it is independent of batch boundaries.
    """

    late_after_days: int = 7

    def start(self, updates: DataFrame) -> StreamingQuery:
        """Start processing a stream of order updates."""
        is_late = (
            elapsed_seconds("changed_at", "received_at")
            > self.late_after_days * SECONDS_PER_DAY
        )
        changes = updates.select(
            "update_id",
            to_calendar_date("changed_at").alias("change_date"),
            "order_status",
            F.when(is_late, F.struct(*ORDER_UPDATES_SCHEMA)).alias("late_update"),
        )
        return self._start_batches(deduplicate_stream(changes), self._apply)

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self._counts.read()

    def late_updates(self) -> DataFrame:
        """Return the deduplicated late-arriving updates."""
        return self._late_updates.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_updates = batch_df.where("late_update IS NOT NULL").select("late_update.*")
        counts = batch_df.selectExpr(
            "*",
            "int(late_update IS NULL) AS changes",
            "int(late_update IS NOT NULL) AS late_changes",
        )
        run_concurrently(
            self.spark,
            lambda: self._late_updates.upsert(late_updates, batch_id),
            lambda: add_to_totals(
                self._counts, ["change_date", "order_status"], counts, batch_id
            ),
        )

    @property
    def _counts(self) -> KeyedTable:
        return self._table("daily_changes", _DAILY_CHANGES_SCHEMA)

    @property
    def _late_updates(self) -> KeyedTable:
        return self._table("late_updates", ORDER_UPDATES_SCHEMA)
