"""Tests for exact deduplication and its Bloom filters."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketgrain.llm import queries
from marketgrain.llm.bloom import build_bloom_filter, build_duplicate_filter
from marketgrain.llm.crosscheck import EXACT_DUPLICATES_SQL
from marketgrain.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus


@pytest.fixture(scope="module")
def spaced_dir(tmp_path_factory):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \t\n\x0b\x0c\r\u00a0😀", k=rng.randrange(9)))
        for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        "long" * 400_000,
        "long " * 400_000 + "!",
        *["hot copy"] * 300,
    ]
    return corpora.write_corpus(
        tmp_path_factory.mktemp("spaced"), enumerate(texts, -50)
    )


def test_duplicate_groups_match_sql(spark, spaced_dir):
    for folder in (sample_dir("sf0.01"), spaced_dir):
        expected = corpora.query_duckdb(EXACT_DUPLICATES_SQL, folder, "documents")
        assert_rows_equal(queries.exact_duplicates(spark, folder), expected)


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_results_are_independent_of_bloom_filter_size(
    spark, spaced_dir, max_filter_bytes
):
    documents = queries.read_documents(spark, spaced_dir).repartition(5)
    expected = corpora.query_duckdb(EXACT_DUPLICATES_SQL, spaced_dir, "documents")
    assert_rows_equal(find_exact_duplicates(documents, max_filter_bytes), expected)
    deduplicated = drop_exact_duplicates(documents, max_filter_bytes).select("doc_id")
    assert_rows_equal(deduplicated, [row[:1] for row in expected if row[3]])


def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark):
    documents = corpus(
        spark, [(None, "a b"), (7, "a b"), (7, "a b"), (1, "ab"), (None, "alone")]
    )
    duplicate_digest, unique_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"ab", b"alone")
    )
    group = [
        (doc_id, 7, 4, is_kept, duplicate_digest)
        for doc_id, is_kept in [(None, False), (7, True), (7, False), (1, False)]
    ]
    assert_rows_equal(
        find_exact_duplicates(documents), [*group, (None, None, 1, True, unique_digest)]
    )
    assert_rows_equal(
        drop_exact_duplicates(documents).select("doc_id", "text"),
        [(7, "a b"), (None, "alone")],
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert (
        find_exact_duplicates(corpus(spark)).collect()
        == drop_exact_duplicates(corpus(spark)).collect()
        == []
    )
    documents = corpora.with_clashing_columns(corpus(spark, [(1, "a"), (2, "a")]))
    corpora.assert_keeps_clashing_columns(drop_exact_duplicates(documents))
    assert find_exact_duplicates(documents).where("kept").count() == 1


def test_filter_flags_all_duplicates_across_partitions_and_segments_with_few_false_positives(
    spark,
):
    keys = spark.range(400_000, numPartitions=3).union(spark.range(0, 400_000, 20))
    might_be_duplicate = build_duplicate_filter(keys, F.xxhash64("id"))
    flagged_counts = dict(
        keys.where(might_be_duplicate(F.xxhash64("id")))
        .groupBy(F.col("id") % 20 == 0)
        .count()
        .collect()
    )
    assert flagged_counts[True] == 40_000 and flagged_counts.get(False, 0) < 4_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(spark.range(5_000), F.xxhash64("id"))
    candidates = spark.range(55_000).where(might_contain(F.xxhash64("id")))
    flagged_counts = dict(candidates.groupBy(F.col("id") < 5_000).count().collect())
    assert flagged_counts[True] == 5_000 and flagged_counts.get(False, 0) < 500


def test_unflagged_rows_are_not_shuffled(spark):
    plan = corpora.get_physical_plan(
        drop_exact_duplicates(queries.read_documents(spark, sample_dir("sf0.001")))
    )
    assert plan.count("Exchange") == 1 and plan.index("FileScan") < plan.index(
        "Exchange"
    )
