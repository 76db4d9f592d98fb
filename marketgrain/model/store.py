"""Model storage: one Parquet table per model table, all committed together.

Fact tables are partitioned by the order's purchase month, so queries on specific months benefit from partition pruning.
The partition column is internal to storage: tables expose only their declared columns.

Large fact tables are also bucketed by order ID unless that key is skewed. Each is then shuffled by order ID only once,
and that partitioning is reused for the month lookup, the write, and later joins to other fact tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.model.buckets import (
    BUCKET_KEY,
    plan_buckets,
    read_bucketed_table,
    write_bucketed_table,
)
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.star import Model, MonthPredicate, with_base_views
from marketgrain.operators.joins import lookup
from marketgrain.session import map_concurrently
from marketgrain.sources.inputs import Sources
from marketgrain.sources.schemas import Schema, to_ddl
from marketgrain.sources.scratch import COMPACT_CODEC
from marketgrain.sources.table_sets import TableSet

MONTH_PARTITION_COLUMN = "order_month"

# Within a chain, tables depend on those from earlier steps. Chains run independently of each other.
_BUILD_CHAINS = (
    (("dim_geolocation",), ("dim_customers",)),
    (
        ("dim_products", "fact_orders"),
        ("dim_category", "fact_order_items", "fact_payments", "fact_reviews"),
        ("fact_reviews_by_order",),
        ("fact_order_category",),
    ),
)

# Maps each fact table with unbounded rows per order to a table or view that can be counted without a join.
_CHILD_TABLES = {
    "fact_order_items": "items",
    "fact_payments": "fact_payments",
    "fact_reviews": "fact_reviews",
}


class StoredModel(Model):
    """The last committed build in ``folder``. It stays readable while the next build runs, and if that build fails."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.tables = TableSet(spark, folder)
        self.schemas: dict[str, Schema] = {
            name: entry["schema"] for name, entry in self.tables.entries.items()
        }
        if not self.schemas:
            raise MissingInputError(f"No finished model is stored in {folder}")
        self.names = (*Model.names, *self.schemas)
        self._scans: dict[str, DataFrame] = {}
        super().__init__(
            spark,
            with_base_views(lambda name: self._scan(name).drop(MONTH_PARTITION_COLUMN)),
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a committed model."""
        return bool(TableSet(spark, folder).entries)

    def for_months(self, predicate: MonthPredicate) -> Model:
        """Return a model with fact tables pruned to the month partitions matching ``predicate``."""

        def read(name: str) -> DataFrame:
            df = self._scan(name)
            return (
                df.where(predicate(F.col(MONTH_PARTITION_COLUMN))).drop(
                    MONTH_PARTITION_COLUMN
                )
                if _is_fact(name)
                else df
            )

        return Model.from_tables(self.spark, read)

    def by_order(self) -> Model:
        """Return a model that uses bucketed scans for any fact tables written with bucketing."""

        def read(name: str) -> DataFrame:
            if num_buckets := self.tables.entries.get(name, {}).get("buckets"):
                return read_bucketed_table(
                    self.spark, self.tables.path(name), self.schemas[name], num_buckets
                )
            return self[name]

        return Model.from_tables(self.spark, cache(read))

    def register_views(self, spark: SparkSession) -> None:
        """Register each stored table as a temporary view in the given session."""
        for name, schema in self.schemas.items():
            _scan(spark, self.tables.path(name), name, schema).drop(
                MONTH_PARTITION_COLUMN
            ).createOrReplaceTempView(name)

    def _scan(self, name: str) -> DataFrame:
        if name not in self.schemas:
            raise MissingInputError(
                f"The model in {self.folder} was stored without {name}"
            )
        if name not in self._scans:
            self._scans[name] = _scan(
                self.spark, self.tables.path(name), name, self.schemas[name]
            )
        return self._scans[name]


class ModelWriter:
    """Writes the next build of the model in ``folder``. Readers see the previous build until :meth:`finish`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = TableSet(spark, folder)
        self.written: dict[str, DataFrame] = {}
        self._details: dict[str, dict[str, Any]] = {}

    def write(
        self, name: str, df: DataFrame, num_buckets: int | None = None
    ) -> DataFrame:
        """Write one table, optionally bucketed, and read it back. Fact tables must have the month partition column."""
        path = f"{self.tables.next_folder}/{name}"
        schema = dict(df.drop(MONTH_PARTITION_COLUMN).dtypes)
        if _is_fact(name) and not num_buckets:
            # Rebalance so each small month is written as one file and large months are split across tasks.
            df = df.hint("rebalance", MONTH_PARTITION_COLUMN)
        writer = df.write.option("compression", COMPACT_CODEC)
        if _is_fact(name):
            writer = writer.partitionBy(MONTH_PARTITION_COLUMN)
        if num_buckets:
            write_bucketed_table(self.spark, writer, path, num_buckets)
            self.written[name] = read_bucketed_table(
                self.spark, path, schema, num_buckets
            )
        else:
            writer.parquet(path)
            self.written[name] = _scan(self.spark, path, name, schema).drop(
                MONTH_PARTITION_COLUMN
            )
        self._details[name] = {"schema": schema, "buckets": num_buckets}
        return self.written[name]

    def write_model(
        self,
        model: Model,
        tables: Iterable[str] = MODEL_SCHEMAS,
        *,
        proven_keys: bool = False,
    ) -> None:
        """Write the given tables of a derived model, running independent writes concurrently.

        Each written table replaces its lazy plan in ``model``, so downstream tables read it from storage. With
        ``proven_keys``, lookups cannot have duplicated orders, so the stored ``fact_orders`` also backs ``orders``.
        """

        def write_table(name: str) -> None:
            if _is_fact(name):
                model[name] = self.write(
                    name, _with_partition_month(model, name, num_buckets), num_buckets
                )
            else:
                model[name] = self.write(name, model[name])
            if name == "fact_orders" and proven_keys:
                model["orders"] = with_base_views(self.written.get)("orders")

        def write_chain(steps: Iterable[Iterable[str]]) -> None:
            for step in steps:
                map_concurrently(
                    self.spark,
                    write_table,
                    [name for name in step if name in requested],
                )

        requested = list(tables)
        child_dfs = [
            model[source_name]
            for fact, source_name in _CHILD_TABLES.items()
            if fact in requested
        ]
        num_buckets = (
            plan_buckets([model.orders, *child_dfs])
            if any(map(_is_fact, requested))
            else None
        )
        chained = {name for chain in _BUILD_CHAINS for step in chain for name in step}
        map_concurrently(
            self.spark,
            write_chain,
            [
                *_BUILD_CHAINS,
                *[((name,),) for name in requested if name not in chained],
            ],
        )

    def finish(self) -> StoredModel:
        """Commit the written tables and return the new stored model."""
        self.tables.commit(sorted(self._details), self._details, keep_others=False)
        return StoredModel(self.spark, self.tables.folder)


def store_tables(sources: Sources, folder: str, tables: Iterable[str]) -> StoredModel:
    """Build and store only the requested model tables.

    Unless ``dim_geolocation`` is requested, the largest source is not read and customers have no coordinate columns.
    """
    model = Model.derive(sources)
    tables = list(tables)
    if "dim_customers" in tables and "dim_geolocation" not in tables:
        model["dim_customers"] = model.customers
    writer = ModelWriter(sources.spark, folder)
    writer.write_model(model, tables)
    return writer.finish()


def _is_fact(name: str) -> bool:
    return name.startswith("fact_")


def _with_partition_month(
    model: Model, fact: str, num_buckets: int | None
) -> DataFrame:
    """Add the partition month (null for unknown or undated orders). If bucketed, repartition to one task per bucket."""
    df = (
        model[fact].repartition(num_buckets, BUCKET_KEY) if num_buckets else model[fact]
    )
    if fact == "fact_orders":
        return df.withColumn(MONTH_PARTITION_COLUMN, F.col("purchase_month"))
    return lookup(
        df,
        model.orders.selectExpr(
            "order_id", f"purchase_month AS {MONTH_PARTITION_COLUMN}"
        ),
        "order_id",
    )


def _scan(spark: SparkSession, path: str, name: str, schema: Schema) -> DataFrame:
    return spark.read.schema(
        to_ddl(
            {**schema, MONTH_PARTITION_COLUMN: "string"} if _is_fact(name) else schema
        )
    ).parquet(path)
