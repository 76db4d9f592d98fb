"""Helpers for transforming documents while preserving pass-through columns and avoiding name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import alias_columns


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def nest_row(df: DataFrame, /, **inputs: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``inputs`` as top-level columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(inputs))


def unnest_row(nested: DataFrame, /, **results: Column) -> DataFrame:
    """Reverse :func:`nest_row` and append ``results``, replacing any columns with the same names."""
    passthrough_cols = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Use two projections: in a single one, an unnested column would shadow a same-named input in a result's lambda.
    return nested.select("row", *alias_columns(results)).select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *results
    )


def doc_id_sort_fields() -> list[Column]:
    """Return struct fields that sort documents by ``doc_id``, nulls last."""
    return [F.col("doc_id").isNull().alias("has_no_id"), F.col("doc_id")]


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52
