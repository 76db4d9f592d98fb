"""Approximate distinct buyer counts using HyperLogLog sketches.

Distinct counts are not additive across states or months, but their sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.model.star import Model
from marketgrain.operators.aggregates import grouping_set_name, alias_columns, summarize
from marketgrain.sources.schemas import to_ddl
from marketgrain.sources.table_sets import export_path, new_export

SKETCHES = "buyer_sketches"
SKETCH_SCHEMA = {
    "state": "string",
    "month": "string",
    "orders": "bigint",
    "buyers": "binary",
}

# 2**14 registers take 8 KB at most and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def store_buyer_sketches(model: Model, folder: str) -> None:
    """Write the order count and an HLL sketch of identified buyers for each state and purchase month."""
    orders = model.orders.join(model.customers, "customer_id")
    orders = orders.selectExpr(
        "customer_state AS state", "purchase_month AS month", "customer_unique_id"
    ).dropna()
    # Hash the IDs first, because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_unique_id"), HLL_LG_CONFIG_K)
    sketches = summarize(
        orders, "state", "month", orders=F.count("*"), buyers=buyer_sketch
    )
    with new_export(model.spark, folder, [SKETCHES]) as version_dir:
        sketches.write.parquet(f"{version_dir}/{SKETCHES}")


def read_buyer_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored buyer sketches."""
    return spark.read.schema(to_ddl(SKETCH_SCHEMA)).parquet(
        export_path(spark, folder, SKETCHES)
    )


def approx_buyers(sketches: DataFrame) -> DataFrame:
    """Cube any subset of sketches by state and month, returning exact order counts and approximate buyer counts."""
    dimensions = ("state", "month")
    metrics = {
        "orders": F.sum("orders"),
        "approx_buyers": F.hll_sketch_estimate(F.hll_union_agg("buyers")),
    }
    cubed = sketches.cube(*dimensions).agg(
        grouping_set_name(dimensions).alias("grain"), *alias_columns(metrics)
    )
    return cubed.select("grain", *dimensions, *metrics)
