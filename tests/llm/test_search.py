"""Tests for MaxScore top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketgrain.llm import queries
from marketgrain.llm.crosscheck import NEAREST_EMBEDDINGS_SQL
from marketgrain.llm.search import Postings, ShardIndex, top_k
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "id long, vector map<long,long>")


def brute_force_top_k(query_rows, rows, k, skip_own_id=True):
    for query_id, query in query_rows:
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                row_id,
            )
            for row_id, vector in rows
            if not (skip_own_id and row_id == query_id)
        ]
        for rank, (negated_score, row_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, row_id, -negated_score


def test_nearest_embeddings_matches_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    embeddings = [
        [rng.choice([-0.5, -0.001, 0.0, 0.25]) for _ in range(rng.choice([0, 3, 4, 4]))]
        for _ in range(400)
    ]
    embeddings[50:250:25] = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [0.0],
        [0.0],
        [9e4, -9e4],
    ]
    columns = {
        "vec_id": range(-100, 300),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    for data_dir in (sample_dir("sf0.1"), str(tmp_path)):
        expected = corpora.query_duckdb(NEAREST_EMBEDDINGS_SQL, data_dir, "embeddings")
        assert_rows_equal(queries.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("weights", "k", "skip_own_id"),
    [((1, 2, 9), 3, True), ((-(10**6), -3, 0, 2), 20, False)],
)
def test_sparse_top_k_matches_brute_force_across_shards_and_blocks(
    spark, weights, k, skip_own_id
):
    rng = random.Random(2)
    rows = [
        (
            n,
            {
                int(rng.paretovariate(0.5)): rng.choice(weights)
                for _ in range(rng.randrange(12))
            },
        )
        for n in range(900)
    ]
    hits_df = top_k(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        k,
        skip_own_id,
        300,
        queries_per_block=20,
    )
    assert_rows_equal(hits_df, brute_force_top_k(rows[::20], rows, k, skip_own_id))


def test_non_essential_terms_are_probed_for_few_rows_and_never_traversed(monkeypatch):
    rows = [
        {"id": n, "terms": [0, 1, 2 + n // 10], "weights": [1, 2, 100 + n]}
        for n in range(5_000)
    ]
    index = ShardIndex(pa.Table.from_pylist(rows), np.int64)
    probe_sizes = []
    traversed_weights = []
    original_probe = Postings.probe
    original_traverse = Postings.traverse
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda self, rows: probe_sizes.append(len(rows)) or original_probe(self, rows),
    )
    monkeypatch.setattr(
        Postings,
        "traverse",
        lambda self, *args: traversed_weights.append(args[1])
        or original_traverse(self, *args),
    )
    ids, scores = index.search({0: 1, 1: 1, 7: 3}, np.arange(5_000), 2)
    assert (ids.tolist(), scores.tolist()) == ([59, 58], [480, 477])
    assert traversed_weights == [3] and max(probe_sizes) < 50


def test_handles_nulls_duplicates_and_fewer_than_k_rows(spark):
    rows = [
        (1, {5: 2}),
        (1, {5: 2}),
        (2, {5: -1, 6: None}),
        (3, {}),
        (4, None),
        (None, {5: 9}),
    ]
    vectors_df = corpora.with_clashing_columns(make_vectors_df(spark, rows))
    expected = [(1, 1, 3, 0), (1, 2, 2, -2), (2, 1, 3, 0), (2, 2, 1, -2), (2, 3, 1, -2)]
    assert_rows_equal(
        top_k(vectors_df.where("id <=> 3 = false"), vectors_df, 5), expected
    )


def test_large_weights_do_not_overflow(spark):
    vectors_df = make_vectors_df(
        spark,
        [(1, {0: 2**40, 1: 2**40}), (2, {0: 2**40}), (3, {0: 2**40, 1: 1 - 2**40})],
    )
    assert_rows_equal(
        top_k(vectors_df.where("id = 1"), vectors_df, 5),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**40)],
    )


def test_returns_no_hits_without_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, {1: 1})])
    for queries_df, vectors_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries_df, vectors_df, 5).collect() == []
