"""Helpers for aggregating DataFrames and combining the results without joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def summarize(df: DataFrame, /, *keys: Column | str, **aggregates: Column) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, aggregate over all rows."""
    return df.groupBy(*keys).agg(*alias_columns(aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames like :func:`union_all`, prepending a column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def align_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames that have one row per key (a single row if there are no keys) and disjoint non-key columns.

    This is equivalent to a null-safe full outer join, but needs only one small shuffle.
    """
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_all(dfs)
    return summarize(
        unioned,
        *keys,
        **{name: F.max(name) for name in unioned.columns if name not in keys},
    )


def unpivot_values(values: Mapping[str, Column], label: str, value: str) -> Column:
    """Return a generator expression that unpivots a row into one ``(label, value)`` row per entry of ``values``."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias(label), v.alias(value))
                for name, v in values.items()
            ]
        )
    )


def create_label_rows(
    spark: SparkSession, labels: Iterable[str], label_column: str
) -> DataFrame:
    """Create one row per label. Union these with results before grouping to preserve labels that have no rows."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_column)
    )


def grouping_set_name(dimensions: Sequence[str]) -> Column:
    """Return a cube row's grouping set name: its dimensions joined by ``+``, or ``total`` for the grand total."""
    set_name = F.concat_ws(
        "+", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    return F.when(set_name == "", "total").otherwise(set_name)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` values.

    Unlike a window, this allows partial aggregation: each task shuffles one row per key, however many versions it has.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    latest = summarize(df, key, _newest=F.max(F.struct(*order_by, *value_columns)))
    return latest.select(
        [name if name == key else f"_newest.{name}" for name in df.columns]
    )
