"""Atomic multi-table commits within a folder, without deleting previous versions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from marketgrain.sources.files import list_child_names, read_manifest, update_manifest

# Exports have their own manifest group, so exporting to a model or report folder cannot replace its tables.
TABLES, EXPORTS = GROUPS = ("tables", "exports")

_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")


class TableSet:
    """The tables in ``folder`` as of the latest commit. Concurrent writers to a folder are not supported.

    A job writes to a new version folder, such as ``folder/v000002/<name>``, then records it in the manifest. A failure
    at any point leaves the previous tables intact, and in-progress reads of them can finish.
    """

    def __init__(self, spark: SparkSession, folder: str, group: str = TABLES) -> None:
        self.spark = spark
        self.folder = folder
        self.group = group
        self.entries: dict[str, dict[str, Any]] = read_manifest(spark, folder).get(
            group, {}
        )
        self._next_version = _next_version(spark, folder)

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def path(self, name: str) -> str:
        """Return the path of a table's current version."""
        return f"{self.folder}/{self.entries[name]['slot']}/{name}"

    @property
    def next_folder(self) -> str:
        """The output folder for the next commit. Write each table to a subfolder with its name."""
        return f"{self.folder}/{self._next_version}"

    def commit(
        self,
        names: Iterable[str],
        metadata: Mapping[str, Mapping[str, Any]] | None = None,
        keep_others: bool = True,
    ) -> None:
        """Commit the newly written tables as current, with optional per-table ``metadata`` for readers."""
        new_entries = {
            name: {**(metadata or {}).get(name, {}), "slot": self._next_version}
            for name in names
        }
        self.entries = self.entries | new_entries if keep_others else new_entries
        update_manifest(self.spark, self.folder, **{self.group: self.entries})
        self._next_version = _next_version(self.spark, self.folder)


@contextmanager
def new_export(spark: SparkSession, folder: str, names: Iterable[str]) -> Iterator[str]:
    """Yield a new version folder for the exports in ``names``, and commit them if the block succeeds."""
    exports = TableSet(spark, folder, EXPORTS)
    yield exports.next_folder
    exports.commit(names)


def export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of an export's current version, or ``folder/name`` if it is not in the manifest."""
    exports = TableSet(spark, folder, EXPORTS)
    return exports.path(name) if name in exports else f"{folder}/{name}"


def current_paths(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return the name and path of every current table and export in a folder."""
    table_sets = [TableSet(spark, folder, group) for group in GROUPS]
    return sorted(
        (name, table_set.path(name))
        for table_set in table_sets
        for name in table_set.entries
    )


def superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List superseded and orphaned table paths that a retention policy can delete, excluding in-progress writes."""
    active_paths = {path for _, path in current_paths(spark, folder)}
    active_versions = {path.split("/")[-2] for path in active_paths}
    versions = _list_versions(spark, folder)
    while versions and versions[-1] not in active_versions:
        versions.pop()
    parents = [f"{folder}/{version}" for version in versions]
    return sorted(
        {
            f"{parent}/{name}"
            for parent in parents
            for name in list_child_names(spark, parent)
        }
        - active_paths
    )


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        filter(_VERSION_PATTERN.fullmatch, list_child_names(spark, folder)),
        key=_parse_version_number,
    )


def _next_version(spark: SparkSession, folder: str) -> str:
    return f"v{1 + max(map(_parse_version_number, _list_versions(spark, folder)), default=0):06d}"


def _parse_version_number(version: str) -> int:
    return int(version[1:])
