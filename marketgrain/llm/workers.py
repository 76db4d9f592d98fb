"""Utilities for code that runs in Spark's Python workers."""

from __future__ import annotations

import io
import re
import threading
import weakref
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketgrain.sources.files import write_bytes
from marketgrain.sources.scratch import create_app_temp_folder

CHUNK_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")
_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if only the submitting machine has the source."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = (
            f"{create_app_temp_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
        )
        sc.addPyFile(write_bytes(spark, zip_path, buffer.getvalue()))
        _shipped_to.add(sc)


def release_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise retain the peak allocation of each task type."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace, yielding about 1 MB of words at a time to limit memory use on large texts."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal values."""
    boundaries = np.flatnonzero(np.r_[True, values[1:] != values[:-1], len(values) > 0])
    return boundaries[:-1], boundaries[1:]
