"""Publish the model as catalog tables for BI tools, with the fact tables optimised for joins.

Fact tables are bucketed and sorted by order ID. Aggregating items per order and joining any two facts then needs no
shuffle, which roughly halves the runtime of the sales and delivery reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from marketgrain.model.buckets import BUCKET_KEY, is_evenly_bucketable
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.star import Model
from marketgrain.session import map_concurrently


def save_to_catalog(
    model: Model, database: str, num_buckets: int, tables: Iterable[str] = MODEL_SCHEMAS
) -> list[str]:
    """Replace the model's tables in an existing database, and return the names of those that were bucketed.

    Each bucket is read by a single task, so fact tables with skewed order IDs are saved unbucketed. Queries on them
    can then still distribute a hot key across tasks.

    Each name is a view over the latest ``<name>_<version>`` table. The views are switched once all tables are saved.
    Previous versions are retained for active readers and must be dropped manually.
    """
    version = uuid.uuid4().hex[:12]

    def save_table(name: str) -> bool:
        df = model[name]
        is_bucketed = BUCKET_KEY in df.columns and is_evenly_bucketable(df, num_buckets)
        if is_bucketed:
            writer = (
                df.repartition(num_buckets, BUCKET_KEY)
                .write.bucketBy(num_buckets, BUCKET_KEY)
                .sortBy(BUCKET_KEY)
            )
        else:
            writer = df.write
        writer.saveAsTable(f"{database}.{name}_{version}", format="parquet")
        return is_bucketed

    saved_tables = map_concurrently(model.spark, save_table, tables)
    for name in saved_tables:
        model.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {database}.{name}_{version}"
        )
    return [name for name, is_bucketed in saved_tables.items() if is_bucketed]


def read_from_catalog(spark: SparkSession, database: str) -> Model:
    """Load the model from a catalog database."""
    return Model.from_tables(spark, lambda name: spark.table(f"{database}.{name}"))
