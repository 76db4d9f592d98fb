"""A merge-on-read Parquet table whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import latest_per_key, union_all
from marketgrain.operators.joins import prefilter_lookup_table
from marketgrain.sources.files import (
    list_child_names,
    exists,
    is_committed,
    total_bytes,
)
from marketgrain.sources.schemas import Schema, to_ddl, empty_table

# Compaction rewrites the snapshot only once pending changes reach this fraction of its size.
REWRITE_THRESHOLD = 0.25

_BATCH_FOLDER_PATTERN = re.compile(r"\d{10}(-retry\d+)?-(changes|merged|snapshot)")


@dataclass(frozen=True)
class KeyedTable:
    """A table with a unique, non-null key, stored as a snapshot plus subsequent change batches.

    Each batch is written to its own numbered folder and becomes visible once Spark commits it. Committed folders
    are immutable, so readers never see partial batches, a failure loses no data, and a replayed batch ID is
    skipped. To bound read cost, more than ``max_pending`` batches are compacted into a single batch or a new
    snapshot. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: str
    max_pending: int = 16

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table's state prior to the batch ID ``before``.

        ``near`` is a single-column DataFrame of full or partial keys. If given, each folder is prefiltered on those
        values before merging, which limits the shuffle however large the pending changes are. The filter is
        approximate, so some non-matching rows may be returned.
        """
        folders = self._live_folders(before)
        if not folders:
            return empty_table(self.spark, self.schema)
        snapshot = self._read(folders[0], near)
        batches = folders[1:]
        if not batches:
            return snapshot
        unchanged = snapshot.join(
            union_all(self._read(name, near) for name in batches), self.key, "left_anti"
        )
        return unchanged.unionByName(self._merged(batches, near)).select(*self.schema)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        folders = self._live_folders()
        return _parse_batch_id(folders[-1]) + 1 if folders else 0

    def replace(self, df: DataFrame, batch: int) -> None:
        """Replace the table's contents with ``df``, unless the batch is already committed."""
        if batch >= self.next_batch():
            self._write(df, batch, "snapshot")

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df`` by key. It must contain at most one row per key."""
        folders = self._live_folders()
        if not folders:
            self._write(df, batch, "snapshot")
        elif batch > _parse_batch_id(folders[-1]):
            self._write(df, batch, "changes")
            if len(folders) > self.max_pending:
                self._fold(batch)

    def superseded_folders(self) -> list[str]:
        """List folders a retention policy can delete because neither readers nor a last-batch replay need them."""
        last_id = self.next_batch() - 1
        live = self._live_folders(before=last_id)
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if _parse_batch_id(name) < last_id and name not in live
        ]

    def _fold(self, batch: int) -> None:
        folders = self._live_folders()
        snapshot_size, *batch_sizes = [
            total_bytes(self.spark, f"{self.path}/{name}") for name in folders
        ]
        if sum(batch_sizes) < REWRITE_THRESHOLD * snapshot_size:
            self._write(self._merged(folders[1:]), batch, "merged")
        else:
            self._write(self.read(), batch, "snapshot")

    def _merged(self, batches: list[str], near: DataFrame | None = None) -> DataFrame:
        if len(batches) == 1:
            return self._read(batches[0], near)
        changes = union_all(
            self._read(name, near).withColumn("_batch", F.lit(_parse_batch_id(name)))
            for name in batches
        )
        return latest_per_key(changes, self.key, ["_batch"]).drop("_batch")

    def _read(self, folder: str, near: DataFrame | None) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(
            f"{self.path}/{folder}"
        )
        return df if near is None else prefilter_lookup_table(df, near, *near.columns)

    def _write(self, df: DataFrame, batch: int, folder_type: str) -> None:
        """Write a batch to a new folder. Uncommitted folders from earlier attempts remain; readers ignore them."""
        name, retries = f"{batch:010d}-{folder_type}", 0
        while exists(self.spark, f"{self.path}/{name}"):
            retries += 1
            name = f"{batch:010d}-retry{retries}-{folder_type}"
        df.select(*self.schema).write.parquet(f"{self.path}/{name}")

    def _folders(self) -> list[str]:
        names = filter(
            _BATCH_FOLDER_PATTERN.fullmatch, list_child_names(self.spark, self.path)
        )
        return sorted(
            names,
            key=lambda name: (_parse_batch_id(name), name.rpartition("-")[2], name),
        )

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the latest committed snapshot and later committed batches, excluding any superseded by compaction."""
        live: list[str] = []
        for name in reversed(self._folders()):
            is_too_new = before is not None and _parse_batch_id(name) >= before
            is_compacted = (
                bool(live)
                and live[0].endswith("merged")
                and not name.endswith("snapshot")
            )
            if (
                not is_too_new
                and not is_compacted
                and is_committed(self.spark, f"{self.path}/{name}")
            ):
                live.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return live


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
