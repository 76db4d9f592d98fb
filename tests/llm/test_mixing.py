"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketgrain.llm import queries
from marketgrain.llm.mixing import mix_sources, compute_sampling_rates
from marketgrain.llm.rows import uniform
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus


def make_corpus_by_source(spark, source_sizes, num_partitions=3):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return corpus(
        spark,
        [(n, "text", None, source) for n, source in enumerate(sources)],
        num_partitions,
    )


def poisson_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_computes_rates_from_weights_sizes_and_epochs(spark):
    documents = make_corpus_by_source(spark, {"big": 80, None: 10, "unwanted": 10})
    rates = compute_sampling_rates(
        documents, {"big": 1, None: 3, "absent": 5}, epochs=2
    )
    assert_rows_equal(
        rates,
        [
            ("big", 80.0, 0.25, 0.625),
            (None, 10.0, 0.75, 15.0),
            ("unwanted", 10.0, 0.0, 0.0),
        ],
    )


def test_default_weights_upsample_small_sources(spark):
    documents = corpus(
        spark, [(1, "x" * 9, None, "a"), (2, "x", None, "b"), (3, None, None, "c")]
    )
    rates = compute_sampling_rates(documents, size=F.length("text")).drop("rate")
    assert_rows_equal(rates, [("a", 9.0, 0.75), ("b", 1.0, 0.25), ("c", 0.0, 0.0)])


def test_copy_counts_match_poisson_quantiles_of_seeded_draws(spark):
    means = {"rare": 0.05, "even": 1.0, None: 7.5, "tiny": 2500.0, "never": 0.0}
    documents = make_corpus_by_source(
        spark,
        {"rare": 400, "even": 400, None: 200, "tiny": 4, "never": 9, "unlisted": 9},
    )
    mixed = mix_sources(
        documents,
        spark.createDataFrame(list(means.items()), "source string, rate double"),
        seed=3,
    )
    draws = documents.select(
        "doc_id", "source", uniform(F.lit(3), F.lit("copies"), "doc_id")
    ).collect()
    expected = [
        (doc_id, copy_index)
        for doc_id, source, draw in draws
        if means.get(source)
        for copy_index in range(poisson_quantile(draw, means[source]))
    ]
    assert_rows_equal(mixed.select("doc_id", "copy"), expected)


def test_mixture_head_and_tail_match_target_proportions(spark):
    documents = make_corpus_by_source(spark, {"hot": 9_000, "small": 1_000})
    rates = compute_sampling_rates(documents, {"hot": 3, "small": 7})
    sources = [row.source for row in mix_sources(documents, rates).collect()]
    assert len(sources) == pytest.approx(10_000, rel=0.04)
    for chunk in (sources[:2_000], sources[-2_000:]):
        assert Counter(chunk)["small"] / len(chunk) == pytest.approx(0.7, abs=0.04)


def test_row_order_depends_on_seed_not_partitioning(spark):
    def collect_mixture(num_partitions, seed):
        documents = make_corpus_by_source(spark, {"a": 90, "b": 10}, num_partitions)
        return mix_sources(documents, compute_sampling_rates(documents), seed).collect()

    assert collect_mixture(1, 0) == collect_mixture(7, 0) != collect_mixture(7, 1)


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_mixture_is_sorted_into_balanced_partitions_without_range_sampling(spark):
    documents = make_corpus_by_source(spark, {"hot": 7_000, "small": 1_000})
    mixed = mix_sources(documents, compute_sampling_rates(documents))
    keys = [row.shuffle_key for row in mixed.collect()]
    assert keys == sorted(
        keys
    ) and "rangepartitioning" not in corpora.get_physical_plan(mixed)
    assert count_rows_per_partition(mixed) == pytest.approx([1_000] * 8, rel=0.15)


def test_edge_case_and_duplicate_rows_are_replicated_unchanged(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    documents = corpora.with_clashing_columns(corpus(spark, rows))
    mixed = mix_sources(documents, compute_sampling_rates(documents, epochs=12))
    counts = Counter(map(tuple, mixed.select("doc_id", "text").collect()))
    assert set(counts) == set(rows) and counts[50, "twice"] % 2 == 0
    corpora.assert_keeps_clashing_columns(mixed)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert queries.build_balanced_mixture(corpus(spark)).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(corpus(spark), {"a": -1})


def test_sample_mixture_approximately_preserves_row_count(spark):
    assert queries.source_mixture(spark, sample_dir("sf0.01")).count() == pytest.approx(
        1_000, rel=0.15
    )
