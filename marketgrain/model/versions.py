"""Order versioning. Each update is a full snapshot of an order; the latest change wins regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import latest_per_key
from marketgrain.operators.joins import lookup

VERSION_ORDER = ("changed_at", "update_id")


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order."""
    return latest_per_key(updates, "order_id", VERSION_ORDER)


def newer_versions(updates: DataFrame, current: DataFrame) -> DataFrame:
    """Return each order's latest update if it is newer than ``current``, with the previous version in ``replaced``.

    ``replaced`` is null for orders with no current version. Duplicate and stale updates are dropped.
    """
    previous = current.select(
        "order_id", F.struct(*current.drop("order_id").columns).alias("replaced")
    )
    candidates = lookup(latest_versions(updates), previous, "order_id")
    is_newer = F.struct(*VERSION_ORDER) > F.struct(
        *[f"replaced.{name}" for name in VERSION_ORDER]
    )
    return candidates.where(F.col("replaced").isNull() | is_newer)
