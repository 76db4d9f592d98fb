"""Join utilities that guard against row fan-out."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from marketgrain.functions.numbers import coalesce_zero
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.keys import count_keys_by_side, validate_unique_keys


class Cardinality(Enum):
    """Expected left-to-right cardinality of a join."""

    MANY_TO_ONE = "many_to_one"
    ONE_TO_ONE = "one_to_one"


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_key: str | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, whose key must be unique. Lookup columns are null for unmatched rows.

    The join hint is deliberately omitted. Spark broadcasts the lookup table when its runtime size allows; otherwise
    it shuffles both sides and splits skewed partitions.
    """
    joined_df = df.join(
        lookup_df.withColumnRenamed(lookup_key or key, "_key"),
        F.col(key) == F.col("_key"),
        "left",
    )
    return joined_df.drop("_key")


def prefilter_lookup_table(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup table to approximately the rows needed for a :func:`lookup` from a small ``df``.

    An outer join cannot broadcast its outer side, but this semi join can, which avoids shuffling the large table.
    Joining on hashes shrinks the broadcast and leaves the lookup its own shuffle, where skewed partitions can be split.
    """
    key_hashes = df.select(F.xxhash64(key).alias("_hash")).distinct()
    return lookup_df.join(key_hashes, F.xxhash64(key) == F.col("_hash"), "left_semi")


def validated_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    cardinality: Cardinality | str = Cardinality.MANY_TO_ONE,
) -> DataFrame:
    """Validate the declared cardinality, then join. Raise ``RepeatedKeyError`` with the key and side on duplicates."""
    join_keys = [on] if isinstance(on, str) else list(on)
    unique_sides = {"right": right}
    if Cardinality(cardinality) is Cardinality.ONE_TO_ONE:
        unique_sides["left"] = left
    validate_unique_keys(
        {
            f"{'+'.join(join_keys)} on the {name}": df.select(join_keys)
            for name, df in unique_sides.items()
        }
    )
    return left.join(right, join_keys, how)


def profile_join_cardinality(
    left_key_df: DataFrame, right_key_df: DataFrame, cardinality: Cardinality | str
) -> DataFrame:
    """Return one row with the cardinality check result and the left join's row count, without running the join."""
    key_counts = count_keys_by_side({"on_left": left_key_df, "on_right": right_key_df})
    has_key = F.col("key").isNotNull()
    left_count = F.col("on_left")
    right_count = F.col("on_right")
    left_duplicates = F.count_if(has_key & (left_count > 1))
    right_duplicates = F.count_if(has_key & (right_count > 1))
    is_one_to_one = Cardinality(cardinality) is Cardinality.ONE_TO_ONE
    return summarize(
        key_counts,
        left_repeated_keys=left_duplicates,
        right_repeated_keys=right_duplicates,
        valid=(
            left_duplicates + right_duplicates if is_one_to_one else right_duplicates
        )
        == 0,
        left_rows=coalesce_zero(F.sum(left_count)),
        joined_rows=coalesce_zero(
            F.sum(
                left_count
                * F.when(has_key & (right_count > 0), right_count).otherwise(1)
            )
        ),
    )


def aggregate_and_join(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    /,
    how: str = "left",
    **totals: Column,
) -> DataFrame:
    """Aggregate ``child`` to one row of ``totals`` per key, then join it to ``parent``.

    Parent rows are never duplicated, and child rows with a skewed key are partially aggregated before the shuffle.
    """
    return parent.join(summarize(child, key, **totals), key, how)


def with_group_totals(
    df: DataFrame, group_col: str, salt_by: str, /, **totals: Column
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function but without sending a whole group to one task.

    Rows are salted by ``salt_by``, a column that varies within a group. A group's totals are replicated only for the
    salts it uses, so small groups add no overhead. Rows with a null group key are dropped.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    group_totals = summarize(
        salted_df, group_col, _salt=F.collect_set("_salt"), **totals
    )
    salted_totals = group_totals.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(salted_totals, [group_col, "_salt"]).select(
        *df.columns, *totals
    )


def cogroup_block_pairs(
    left: DataFrame,
    left_key: str,
    left_blocks: int,
    right: DataFrame,
    right_key: str,
    right_blocks: int,
) -> PandasCogroupedOps:
    """Hash-partition two tables into blocks by key, and cogroup every left block with every right block.

    Use this for all-pairs comparison with a table that may be too large to broadcast, keeping the top matches per task.
    """

    def assign_block_id(key: str, num_blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    block_cols = ("_left_block", "_right_block")
    left = left.withColumn(
        block_cols[0], assign_block_id(left_key, left_blocks)
    ).withColumn(block_cols[1], explode_block_ids(right_blocks))
    right = right.withColumn(
        block_cols[1], assign_block_id(right_key, right_blocks)
    ).withColumn(block_cols[0], explode_block_ids(left_blocks))
    # Block pairs are small but compute-intensive, so Spark must not coalesce their partitions.
    num_partitions = min(
        4 * left_blocks * right_blocks,
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        left.repartition(num_partitions, *block_cols)
        .groupBy(*block_cols)
        .cogroup(right.repartition(num_partitions, *block_cols).groupBy(*block_cols))
    )
