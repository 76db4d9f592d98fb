"""Parquet tables bucketed by order ID, so fact tables can be joined without a shuffle.

Spark only supports bucketing for catalog tables, so a folder is temporarily registered as an external table while it
is written or opened. Dropping that table affects neither the files nor any DataFrame already created from them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import union_all
from marketgrain.operators.keys import count_rows_per_key
from marketgrain.sources.files import qualify_path
from marketgrain.sources.schemas import Schema, to_ddl

BUCKET_KEY = "order_id"
MAX_BUCKET_SKEW = 2.0
MIN_BUCKET_ROWS = 125_000
MAX_BUCKET_ROWS = 2_000_000


def plan_buckets(tables: Iterable[DataFrame]) -> int | None:
    """Choose a shared bucket count: one per core if there are enough rows, and more for larger tables.

    Each bucket is read by a single task, so return ``None`` if there would be only one or the data is too skewed.
    """
    keys = union_all(df.select(BUCKET_KEY) for df in tables)
    row_count = keys.count()
    num_cores = keys.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        min(row_count // MIN_BUCKET_ROWS, num_cores),
        math.ceil(row_count / MAX_BUCKET_ROWS),
    )
    return (
        num_buckets
        if num_buckets > 1 and is_evenly_bucketable(keys, num_buckets)
        else None
    )


def is_evenly_bucketable(df: DataFrame, num_buckets: int) -> bool:
    """Return whether the largest bucket would be at most ``MAX_BUCKET_SKEW`` times the mean bucket size."""
    bucket_sizes = count_rows_per_key(
        df.select(F.pmod(F.hash(BUCKET_KEY), F.lit(num_buckets)).alias("bucket"))
    )
    max_rows, total_rows = bucket_sizes.agg(F.max("rows"), F.sum("rows")).first()
    return total_rows is None or max_rows <= MAX_BUCKET_SKEW * total_rows / num_buckets


def write_bucketed_table(
    spark: SparkSession, writer: DataFrameWriter, path: str, num_buckets: int
) -> None:
    """Write bucketed Parquet to a new folder using the given writer."""
    with _temporary_table(spark) as table:
        writer.bucketBy(num_buckets, BUCKET_KEY).saveAsTable(
            table, format="parquet", path=qualify_path(spark, path)
        )


def read_bucketed_table(
    spark: SparkSession, path: str, schema: Schema, num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed_table` as a single table without its partition columns."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({to_ddl(schema)}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.marketgrain_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
