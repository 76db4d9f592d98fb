"""Table profiling: row and column counts, duplicate rows, missing values and date ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import union_with_label, summarize
from marketgrain.operators.keys import count_rows_per_key
from marketgrain.session import map_concurrently
from marketgrain.sources.scratch import materialize

AUDIT_SCHEMA = {
    "table_name": "string",
    "row_count": "bigint",
    "column_count": "int",
    "duplicate_full_rows": "bigint",
    "missing_cells": "bigint",
    "missing_by_column": "string",
    "date_ranges": "string",
}

MISSING_TIMESTAMP = "NaT"
HIGH_DUPLICATE_RATIO = 0.1


def audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of audit statistics per table.

    A single scan computes everything except the duplicate count, which is exact and compares full rows. When
    duplicates are rare, row hashes are shuffled first to select the candidates to compare. When they are common, this
    prefilter is skipped because it would only add overhead.
    """
    spark = next(iter(tables.values())).sparkSession
    return union_with_label(
        map_concurrently(spark, lambda name: _audit_table(tables[name]), tables),
        "table_name",
    )


def _audit_table(table: DataFrame) -> DataFrame:
    stats = _compute_table_stats(table).first().asDict()
    candidates = table.toDF(
        *[f"cell_{position}" for position in range(len(table.columns))]
    )
    if stats["estimated_copies"] < HIGH_DUPLICATE_RATIO * stats["row_count"]:
        candidates = _find_duplicate_candidates(candidates)
    duplicate_stats = summarize(
        count_rows_per_key(candidates),
        duplicate_full_rows=F.expr("coalesce(sum(rows - 1), 0)"),
    )
    audit_row = duplicate_stats.withColumns(
        {name: F.lit(value) for name, value in stats.items()}
    )
    return audit_row.select(
        [
            F.col(name).cast(data_type)
            for name, data_type in AUDIT_SCHEMA.items()
            if name != "table_name"
        ]
    )


def _find_duplicate_candidates(table: DataFrame) -> DataFrame:
    """Return rows with a non-unique hash, a superset of the duplicate rows."""
    hashed = table.withColumn("_hash", F.xxhash64(*table.columns))
    duplicate_hashes = materialize(
        count_rows_per_key(hashed.select("_hash")).where("rows > 1").drop("rows"),
        "repeated-hashes",
    )
    return (
        table.limit(0)
        if duplicate_hashes.isEmpty()
        else hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
    )


def _compute_table_stats(table: DataFrame) -> DataFrame:
    timestamp_columns = [
        name for name, data_type in table.dtypes if data_type.startswith("timestamp")
    ]
    missing_count_exprs = {
        name: f"count_if({_is_missing(name, data_type)})"
        for name, data_type in table.dtypes
    }
    return summarize(
        table,
        row_count=F.count("*"),
        column_count=F.lit(len(table.columns)),
        estimated_copies=F.count("*")
        - F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*table.columns))),
        missing_cells=F.expr(" + ".join(missing_count_exprs.values())),
        missing_by_column=_concat_entries(
            [
                f"'{name}=' || nullif({count}, 0)"
                for name, count in missing_count_exprs.items()
            ]
        ),
        date_ranges=_concat_entries(
            [
                f"'{name}: ' || {_timestamp_bound_sql('min', name)} || ' to ' || {_timestamp_bound_sql('max', name)}"
                for name in timestamp_columns
            ]
        ),
    )


def _is_missing(name: str, data_type: str) -> str:
    return (
        f"`{name}` IS NULL OR isnan(`{name}`)"
        if data_type in ("float", "double")
        else f"`{name}` IS NULL"
    )


def _timestamp_bound_sql(agg_func: str, name: str) -> str:
    return f"coalesce(substring_index(string({agg_func}(`{name}`)), '.', 1), '{MISSING_TIMESTAMP}')"


def _concat_entries(entries: list[str]) -> Column:
    return F.concat_ws("; ", *map(F.expr, entries))
