"""Intermediate tables stored in the cluster's shared checkpoint folder.

A materialized table survives executor loss, is not recomputed on each read, and has size statistics that Spark
uses to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketgrain.errors import MissingInputError
from marketgrain.sources.files import locate

# Codec for large Parquet tables. Unlike the default, it compresses IDs and digits that have no repeated sequences.
COMPACT_CODEC = "zstd"

# Concurrent jobs inherit their caller's local properties, so they share its scratch space.
_SCRATCH_SPACE_PROPERTY = "marketgrain.scratch.space"

_checkpoint_root_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise MissingInputError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketgrain-"))
        return sc.getCheckpointDir()


def create_app_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{checkpoint_root(spark)}/marketgrain-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path scoped to the enclosing :func:`scratch_space`, or else to the application."""
    scratch_root = spark.sparkContext.getLocalProperty(_SCRATCH_SPACE_PROPERTY)
    return (
        f"{scratch_root}/{label}-{uuid.uuid4().hex}"
        if scratch_root
        else create_app_temp_folder(spark, label)
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Write or collect results before leaving the block.

    Long-running applications, such as dashboard servers, should use one per request. Other threads are unaffected.
    """
    sc = spark.sparkContext
    previous_root = sc.getLocalProperty(_SCRATCH_SPACE_PROPERTY)
    scratch_root = create_app_temp_folder(spark, "space")
    sc.setLocalProperty(_SCRATCH_SPACE_PROPERTY, scratch_root)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SPACE_PROPERTY, previous_root)
        fs, hadoop_path = locate(spark, scratch_root)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
