"""Hadoop FileSystem utilities that handle local, ``hdfs://`` and object store paths uniformly."""

from __future__ import annotations

import json
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writes alternate between the two files, so an interrupted write leaves the previous manifest intact.
MANIFESTS = ("_manifest-0.json", "_manifest-1.json")

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without reading its content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .drop("content")
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def update_manifest(spark: SparkSession, folder: str, **entries: Any) -> None:
    """Atomically merge ``entries`` into a folder's manifest, preserving all other entries."""
    latest = _latest_manifest(spark, folder)
    manifest = {
        "version": latest["version"] + 1,
        "entries": latest["entries"] | entries,
    }
    write_bytes(
        spark,
        f"{folder}/{MANIFESTS[manifest['version'] % 2]}",
        json.dumps(manifest).encode(),
    )


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the entries of a folder's latest complete manifest, or an empty dict if there is none."""
    return _latest_manifest(spark, folder)["entries"]


def _latest_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    manifests = [{"version": -1, "entries": {}}]
    for name in MANIFESTS:
        fs, hadoop_path = locate(spark, f"{folder}/{name}")
        if fs.exists(hadoop_path):
            with closing(fs.open(hadoop_path)) as stream, suppress(
                json.JSONDecodeError
            ):
                manifests.append(json.loads(bytes(stream.readAllBytes())))
    return max(manifests, key=lambda manifest: manifest["version"])
