"""Row counts per key, used to find orphan keys, duplicate keys and join sizes without running a join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.errors import RepeatedKeyError
from marketgrain.functions.numbers import coalesce_zero
from marketgrain.operators.aggregates import (
    create_label_rows,
    union_all,
    union_with_label,
    summarize,
)


def count_rows_per_key(key_df: DataFrame) -> DataFrame:
    """Return each distinct row of ``key_df`` with its count in ``rows``. Nulls are treated as equal."""
    return summarize(key_df, *key_df.columns, rows=F.count("*"))


def count_keys_by_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``key``, including null, with its row count per side. Each side is a single-column DataFrame."""
    tagged_df = union_all(
        df.toDF("key").withColumn("side", F.lit(i))
        for i, df in enumerate(sides.values())
    )
    return summarize(
        tagged_df,
        "key",
        **{name: F.expr(f"count_if(side = {i})") for i, name in enumerate(sides)},
    )


def profile_keys(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the uniqueness and completeness of each candidate key, given as a DataFrame of its columns."""
    counts_by_name = {
        name: count_rows_per_key(df).select(
            "rows",
            F.expr(" OR ".join(f"`{c}` IS NULL" for c in df.columns)).alias("gap"),
        )
        for name, df in key_dfs.items()
    }
    counts_df = union_with_label(counts_by_name, "key_name")
    non_null_count = F.when(~F.col("gap"), F.col("rows"))
    return summarize(
        union_all(
            [counts_df, create_label_rows(counts_df.sparkSession, key_dfs, "key_name")]
        ),
        "key_name",
        null_rows=coalesce_zero(F.sum(F.when(F.col("gap"), F.col("rows")))),
        distinct_keys=F.count(non_null_count),
        repeat_rows=coalesce_zero(F.sum(non_null_count - 1)),
        keys_with_several_rows=F.count_if(non_null_count > 1),
        max_rows_per_key=coalesce_zero(F.max(non_null_count)),
    )


def validate_unique_keys(key_dfs: Mapping[str, DataFrame]) -> None:
    """Raise ``RepeatedKeyError`` listing every key with duplicates. Each key is given as a DataFrame of its columns.

    Keys containing a null are ignored, since they never match in a join. Only hashes are shuffled, unless one repeats.
    """
    key_hashes = union_all(
        df.dropna().select(F.xxhash64(F.lit(name), "*").alias("hash"))
        for name, df in key_dfs.items()
    )
    if count_rows_per_key(key_hashes).where("rows > 1").isEmpty():
        return
    duplicates = {
        name: count_rows_per_key(df.dropna())
        .where("rows > 1")
        .select(F.concat_ws(", ", *df.columns).alias("value"))
        for name, df in key_dfs.items()
    }
    summary_df = summarize(
        union_with_label(duplicates, "name"),
        "name",
        repeated=F.count("*"),
        example=F.min("value"),
    )
    violations = [
        f"{row.name} ({row.repeated} repeated, such as {row.example!r})"
        for row in summary_df.collect()
    ]
    if violations:
        raise RepeatedKeyError(
            f"Keys that must be unique repeat: {'; '.join(sorted(violations))}"
        )
