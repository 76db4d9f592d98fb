"""Two-pass exact deduplication with a Bloom filter.

The first pass builds a filter of potentially duplicated hashes. The second shuffles only the flagged rows and compares
them by SHA-256; all other rows bypass the shuffle. False positives add a little shuffle volume but never change the
result, so the filter can be capped at ``max_filter_bytes`` for any corpus size.

Texts are duplicates when they are identical after removing ASCII whitespace, with null treated as empty. Each group
retains the text with the most code points, breaking ties by the smallest ``doc_id`` (nulls last). Exactly one copy of
fully identical rows is retained. Texts are compared in full regardless of length, other columns are not compared, and
empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from marketgrain.llm.rows import nest_row, unnest_row, doc_id_sort_fields, text_or_empty
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import with_group_totals
from marketgrain.sources.scratch import materialize


def find_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the retained row's ID), ``group_size``, ``kept`` and ``text_sha256`` per row.

    Each text is read once; both passes run over the materialized digests.
    """
    digests = documents.select(
        F.sha2(_remove_whitespace(text_or_empty()), 256).alias("text_sha256"),
        _dedup_sort_key(F.monotonically_increasing_id()).alias("place"),
    )
    unique, candidates = _split_duplicate_candidates(
        materialize(digests, "digests"), F.xxhash64("text_sha256"), max_filter_bytes
    )
    singletons = unique.withColumns(
        {"best": F.col("place"), "group_size": F.lit(1).cast("long")}
    )
    grouped = with_group_totals(
        candidates, "text_sha256", "place", best=F.min("place"), group_size=F.count("*")
    )
    return singletons.unionByName(grouped).select(
        "place.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place.tie_break") == F.col("best.tie_break")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the deduplicated rows with all their columns.

    Partial aggregation means each task shuffles one row per distinct text, regardless of the number of copies.
    """
    normalized_text = _remove_whitespace(F.col("text"))
    nested = nest_row(documents, doc_id=F.col("doc_id"), text=text_or_empty())
    unique, candidates = _split_duplicate_candidates(
        nested, F.xxhash64(normalized_text), max_filter_bytes
    )
    deduplicated = summarize(
        candidates,
        F.sha2(normalized_text, 256),
        row=F.min_by("row", _dedup_sort_key(F.xxhash64("text"))),
    )
    return unnest_row(unique.select("row").union(deduplicated.select("row")))


def _remove_whitespace(text: Column) -> Column:
    # Nearly all whitespace is spaces, which a literal replace removes faster than a regex.
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]+", "")


def _dedup_sort_key(tie_break: Column) -> Column:
    """Return a sort key that orders the row to retain first."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        *doc_id_sort_fields(),
        tie_break.alias("tie_break"),
    )


def _split_duplicate_candidates(
    df: DataFrame, key: Column, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash ``key`` is guaranteed unique and candidate duplicates."""
    keyed = df.withColumn("key", key)
    may_be_duplicate = build_duplicate_filter(keyed, F.col("key"), max_filter_bytes)
    flagged = keyed.select(*df.columns, may_be_duplicate(F.col("key")).alias("suspect"))
    return flagged.where("NOT suspect").drop("suspect"), flagged.where("suspect").drop(
        "suspect"
    )
