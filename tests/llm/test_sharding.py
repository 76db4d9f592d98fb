"""Tests for sharding by proportional stratified interleaving."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketgrain.llm import queries
from marketgrain.llm.rows import uniform
from marketgrain.llm.sharding import assign_shards, write_shards
from marketgrain.session import temporary_options
from tests.compare import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus

SOURCE_SIZES = {"hot": 1_403, "b": 611, None: 97, "": 30, "single": 1}
ROWS = [
    (n, "text", None, source)
    for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_contiguous_and_balanced(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_shard_assignment_matches_global_sort(spark, partitions):
    documents_df = corpus(spark, ROWS, partitions)
    draws_df = documents_df.select(
        uniform(F.lit(4), "doc_id"),
        uniform(F.lit(4), F.to_json(F.array("source"))),
        "*",
    )
    source_counts, sort_keys = Counter(), {}
    for _, phase, doc_id, _, _, source in sorted(draws_df.collect()):
        sort_keys[doc_id] = (source_counts[source] + phase) / SOURCE_SIZES[source]
        source_counts[source] += 1
    with temporary_options(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        sharded_rows = (
            assign_shards(documents_df, 7, seed=4).orderBy("shard", "slot").collect()
        )
    assert [row.doc_id for row in sharded_rows] == sorted(sort_keys, key=sort_keys.get)
    assert_contiguous_and_balanced(sharded_rows, 7)


def test_each_shard_preserves_source_proportions(spark):
    counts = Counter(
        (row.shard, row.source)
        for row in assign_shards(corpus(spark, ROWS), 8).collect()
    )
    assert all(
        abs(counts[shard, source] - size / 8) <= 2
        for shard in range(8)
        for source, size in SOURCE_SIZES.items()
    )


def test_document_shards_handles_edge_case_texts_without_python_udfs(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long é" * 300_000, "same", "same"]
    manifest_df = queries.document_shards(
        spark, corpora.write_corpus(tmp_path, enumerate(texts))
    )
    contents = [(text or "").encode() for text in texts]
    expected = [
        (n, len(content) + 1, zlib.crc32(content), "rows", None)
        for n, content in enumerate(contents)
    ]
    assert_rows_equal(
        manifest_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    assert_contiguous_and_balanced(manifest_df.collect(), 8)
    corpora.assert_no_python_udfs(manifest_df)


def test_handles_duplicate_rows_null_ids_and_more_shards_than_rows(spark):
    documents_df = corpora.with_clashing_columns(
        corpus(spark, [(1, "a")] * 4 + [(None, None)] * 2)
    )
    sharded_df = assign_shards(documents_df, 9)
    assert sharded_df.count() == 6
    assert_contiguous_and_balanced(sharded_df.collect(), 9)
    corpora.assert_keeps_clashing_columns(sharded_df)
    assert assign_shards(corpus(spark), 3).collect() == []


def test_write_shards_preserves_rows_in_slot_order(spark, tmp_path):
    write_shards(corpus(spark, ROWS[::9]), str(tmp_path / "shards"), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).orderBy(
        "shard", "block", "_metadata.row_index"
    )
    slots_by_shard = defaultdict(list)
    for row in stored_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert [slots == list(range(len(slots))) for slots in slots_by_shard.values()] == [
        True
    ] * 3
    assert_rows_equal(stored_df.select("doc_id", "text", "lang", "source"), ROWS[::9])
