"""A lookup table optimized for repeated key lookups from small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.operators.joins import prefilter_lookup_table
from marketgrain.sources.scratch import scratch_folder

ROWS_PER_BUCKET = 2_000_000


class BucketedLookup:
    """A write-once scratch table partitioned by key hash, so each batch scans only the buckets for its keys."""

    def __init__(
        self, rows: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        self._key = key
        self._bucket = F.pmod(
            F.xxhash64(key), F.lit(1 + rows.count() // rows_per_bucket)
        )
        path = f"{scratch_folder(rows.sparkSession, 'lookup')}/rows"
        bucketed_df = rows.withColumn("_bucket", self._bucket)
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            path
        )
        self._rows = rows.sparkSession.read.schema(bucketed_df.schema).parquet(path)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows whose key appears in ``batch_df``, possibly with a few false positives."""
        buckets = [row[0] for row in batch_df.select(self._bucket).distinct().collect()]
        return prefilter_lookup_table(
            self._rows.where(F.col("_bucket").isin(buckets)).drop("_bucket"),
            batch_df,
            self._key,
        )
