"""Tests for SimHash, the pigeonring filter and connected components against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketgrain.llm import queries, workers
from marketgrain.llm.components import EDGE_SCHEMA, connected_components
from marketgrain.llm.pigeonring import PigeonringConfig, link_fingerprints
from marketgrain.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from marketgrain.session import temporary_options
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.setdefault(a, {a}):
            component_by_node[a] |= component_by_node.get(b, {b})
            component_by_node.update(
                dict.fromkeys(component_by_node[a], component_by_node[a])
            )
    return {frozenset(members) for members in component_by_node.values()}


def make_clustered_fingerprints(seed):
    """Generate fingerprints around a few centres, with one cluster dense enough to cause bucket skew."""
    rng = random.Random(seed)
    fingerprints = set()
    for bit_positions, num_samples in [(range(64), 60)] * 4 + [(range(3, 21), 1500)]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(7)))
            for _ in range(num_samples)
        }
    return np.array(sorted(fingerprints), np.uint64)


def test_near_duplicates_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    words = generate_text(rng, 900).split()
    mutated_texts = []
    for _ in range(40):
        words[rng.randrange(900)] = generate_text(rng, 1)
        mutated_texts.append(" ".join(words))
    texts = [*EDGE_CASE_TEXTS, *mutated_texts, "Two WORDS", "two\twords", "É", "é"]
    synthetic_dir = corpora.write_corpus(tmp_path, enumerate(texts, -3))
    for data_dir in (sample_dir("sf0.001"), synthetic_dir):
        fingerprints = {
            doc_id: reference_fingerprint(text)
            for doc_id, text in corpora.read_texts(data_dir).items()
        }
        edges = [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ]
        component_ids = {
            member: min(component)
            for component in reference_components(edges)
            for member in component
        }
        expected = [
            (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
            for doc_id, value in fingerprints.items()
        ]
        assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
    deduplicated_df = drop_near_duplicates(
        queries.read_documents(spark, synthetic_dir)
    ).select("doc_id")
    assert_rows_equal(deduplicated_df, {row[2:] for row in expected})


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_matches_reference_across_chunk_boundaries(monkeypatch, length):
    monkeypatch.setattr(workers, "CHUNK_BYTES", 9)
    for text in (
        generate_text(random.Random(2), 300),
        "lengthy-first-word second",
        " " * 40,
    ):
        assert fingerprint(text.encode(), length) % 2**64 == reference_fingerprint(
            text, length
        )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(2, 3, 2),
        PigeonringConfig(2, 6, 5),
        PigeonringConfig(3, 6, 5),
        PigeonringConfig(1, 2, 1),
        PigeonringConfig(0, 1, 1),
    ],
)
def test_pigeonring_pairs_match_brute_force(ring):
    fingerprints = make_clustered_fingerprints(3)
    actual_pairs = {
        (min(pair), max(pair))
        for probe in ring.probes()
        for left, right in ring.close_pairs(fingerprints, probe)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual_pairs == close_pairs(fingerprints.tolist(), ring.max_distance)


def test_chain_exceeding_distance_budget_is_pruned_even_for_close_pair():
    ring = PigeonringConfig()
    pair = np.array([0, 0b11], np.uint64)
    candidate_probes = [probe for probe in ring.probes() if not probe.equal_bits & 0b11]
    matching_probes = [
        probe
        for probe in candidate_probes
        if any(left.size for left, _ in ring.close_pairs(pair, probe))
    ]
    assert ring.budgets == [0, 0, 1, 1] and 0 < len(matching_probes) < len(
        candidate_probes
    )


def test_buckets_spanning_arrow_batches_preserve_connectivity(spark):
    fingerprints = make_clustered_fingerprints(4)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints.view(np.int64).tolist()], "fingerprint long"
    )
    with temporary_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = link_fingerprints(fingerprints_df, PigeonringConfig()).collect()
    assert reference_components(
        (a % 2**64, b % 2**64) for a, b in edges
    ) == reference_components(close_pairs(fingerprints.tolist(), 2))


def test_connected_components_converges_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(-1, -n) for n in range(2, 90)]
        + [(500, 501), (501, 500)]
    )
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA).orderBy(
        F.xxhash64("node", "other")
    )
    nodes_by_component = defaultdict(set)
    with temporary_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        for node, component in connected_components(
            edges_df, links_per_batch=25
        ).collect():
            nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A B C"),
        (5, "other words here"),
        (None, "yet more words"),
    ]
    documents_df = corpora.with_clashing_columns(corpus(spark, rows))
    components_df = find_near_duplicates(documents_df).select("doc_id", "component_id")
    assert_rows_equal(components_df, [(5, 5), (5, 5), (None, 5), (5, 5), (None, None)])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])
    corpora.assert_keeps_clashing_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(corpus(spark)).collect()
        == drop_near_duplicates(corpus(spark)).collect()
        == []
    )
