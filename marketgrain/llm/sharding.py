"""Shard assignment that preserves the corpus's source distribution, using proportional stratified interleaving.

Rows are ranked within each source in a seeded random order. Rank ``r`` of ``n`` maps to the fraction
``(r + phase) / n``, which spaces the source evenly between 0 and 1. Sorting all rows by that fraction interleaves the
sources proportionally, so any contiguous range has the same source mixture. The sorted rows are then split into
equal-sized shards. A random phase per source prevents small sources from clustering in the middle.

Both rankings are computed in bounded-size blocks and combined using cumulative block counts, so no single task has
to process an entire source or shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrain.llm.rows import nest_row, unnest_row, uniform
from marketgrain.session import configure_session
from marketgrain.sources.scratch import materialize

ROWS_PER_BLOCK = 50_000


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive 0-based index within the shard. Shard sizes differ by at most one row.

    The assignment depends on ``source``, ``key_cols`` and the seed, not on the input partitioning or the text. A null
    source is treated as a separate source. Rows with duplicate or null keys get distinct but adjacent positions within
    their source, so use ``("doc_id", "copy")`` as the key for a mixture. With fewer rows than shards, some shards are
    empty, and empty input gives empty output. Other columns pass through unless their names collide with an output
    column. They are shuffled twice, so select only the columns you need.
    """
    return unnest_row(
        _interleave(df, num_shards, seed, key_cols),
        shard=F.col("shard"),
        slot=F.col("slot"),
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned as ``shard=S/block=B``.

    Reading a shard's blocks in ascending numeric order returns its rows in slot order.
    """
    sharded_df = _interleave(df, num_shards, seed, key_cols)
    output_df = unnest_row(
        sharded_df, shard=F.col("shard"), block=F.col("block"), slot=F.col("slot")
    )
    output_df.sortWithinPartitions("shard", "block", "slot").write.partitionBy(
        "shard", "block"
    ).parquet(path)


def _interleave(
    df: DataFrame, num_shards: int, seed: int, key_cols: Sequence[str]
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = configure_session(df.sparkSession)
    num_rows = max(df.count(), 1)
    num_blocks = max(
        num_rows // ROWS_PER_BLOCK,
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    # JSON encoding makes a null source a regular join key, which avoids an extra shuffle.
    stratum = F.to_json(F.array("source"))
    randomized_df = nest_row(
        df, stratum=stratum, key=F.struct(*key_cols), at=uniform(F.lit(seed), *key_cols)
    )
    ranked_df = _rank_within_group(randomized_df, ["stratum"], "key", num_blocks)
    fraction = (F.col("rank") + uniform(F.lit(seed), "stratum")) / F.col("among")
    ordered_df = _rank_within_group(
        ranked_df.select("row", "stratum", fraction.alias("at")),
        [],
        "stratum",
        num_blocks,
    )

    shard = _integer_divide(F.col("rank") * num_shards, num_rows)
    slot = F.col("rank") - _integer_divide(
        shard * num_rows + (num_shards - 1), num_shards
    )
    return ordered_df.select(
        "row", "block", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def _rank_within_group(
    df: DataFrame, group_cols: list[str], tiebreaker: str, num_blocks: int
) -> DataFrame:
    """Add a 0-based ``rank`` per group and the group size ``among``, ordering by ``at`` (uniform between 0 and 1)."""
    blocked_df = df.withColumn("block", F.floor(F.col("at") * num_blocks))
    offset_window = Window.partitionBy(*group_cols).orderBy("block")
    offsets_df = (
        blocked_df.groupBy(*group_cols, "block")
        .count()
        .select(
            *group_cols,
            "block",
            (F.sum("count").over(offset_window) - F.col("count")).alias("before"),
            F.sum("count").over(Window.partitionBy(*group_cols)).alias("among"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "block").orderBy("at", tiebreaker)
    )
    numbered_df = blocked_df.withColumn("place", row_number).join(
        materialize(offsets_df, "block-offsets"), [*group_cols, "block"]
    )
    return numbered_df.withColumn("rank", F.col("before") + F.col("place") - 1)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
