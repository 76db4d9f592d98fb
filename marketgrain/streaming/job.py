"""Base class and exactly-once processing helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.session import temporary_options, unset_options
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.schemas import Schema

# State holds one row per order or update, so use RocksDB to keep it on executor disks instead of the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its tables and checkpoint in ``folder``, which must be on shared cluster storage.

    With a trigger ``interval`` such as ``"1 minute"`` the job keeps running; otherwise it processes the available
    data and stops. ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def _table(self, name: str, schema: Schema) -> KeyedTable:
        """Return one of the job's tables, keyed by its first column."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key=next(iter(schema))
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        options = unset_options(self.spark, STATE_OPTIONS)
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        triggered = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with temporary_options(self.spark, options):
            return triggered.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def _start_batches(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch of changed rows and its batch ID."""

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # State advances only on full evaluation, so force it even if ``process_batch`` skips a replayed batch.
            batch_df.persist()
            try:
                batch_df.write.format("noop").mode("append").save()
                process_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return self._start(
            changes.writeStream.outputMode("update").foreachBatch(
                materialize_and_process
            )
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation combines them map-side.
    A micro-batch's timestamp is fixed, even on replay, so a row is new if its min and max batch timestamps match.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    distinct_rows = summarize(
        timestamped,
        *stream.columns,
        _is_new=F.min("_batch_time") == F.max("_batch_time"),
    )
    return distinct_rows.where("_is_new").drop("_is_new")


def add_to_totals(
    table: KeyedTable, keys: Sequence[str], deltas: DataFrame, batch_id: int
) -> None:
    """Add a batch's ``deltas`` to a small table of running totals. Reading pre-batch totals makes this idempotent."""
    sums = {
        name: F.sum(name).cast(dtype)
        for name, dtype in table.schema.items()
        if name not in keys
    }
    table.replace(
        summarize(union_all([table.read(before=batch_id), deltas]), *keys, **sums),
        batch_id,
    )
