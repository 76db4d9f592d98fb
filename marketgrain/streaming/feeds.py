"""Streaming Parquet file sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from marketgrain.errors import MissingInputError
from marketgrain.sources.files import is_folder
from marketgrain.sources.inputs import SourceFolder
from marketgrain.sources.schemas import INPUT_SCHEMAS, to_ddl
from marketgrain.sources.scratch import scratch_folder


def read_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``folder`` using the declared schema of the input ``name``."""
    if not is_folder(spark, folder):
        raise MissingInputError(
            f"The feed of {name} must be a folder that files land in: {folder}"
        )
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def backfill_feed(
    spark: SparkSession, source: SourceFolder, name: str, batches: int
) -> DataFrame:
    """Stream a static table in roughly ``batches`` micro-batches to backfill a job from historical data.

    A Parquet table with enough files is streamed in place. Otherwise it is first copied into about ``batches`` files.
    """
    df = source.read(spark, name)
    folder = source.location(name)
    if source.format != "parquet" or len(df.inputFiles()) < max(batches, 2):
        folder = f"{scratch_folder(spark, 'backfill')}/{name}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    return read_feed(spark, folder, name, max(len(df.inputFiles()) // batches, 1))
