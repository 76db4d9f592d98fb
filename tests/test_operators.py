"""Tests for the generic DataFrame operators, compared against brute-force results."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketgrain import RepeatedKeyError
from marketgrain.operators.aggregates import latest_per_key, align_by_keys
from marketgrain.operators.components import connected_components
from marketgrain.operators.joins import (
    validated_join,
    aggregate_and_join,
    profile_join_cardinality,
    lookup,
    with_group_totals,
)
from marketgrain.operators.keys import profile_keys
from marketgrain.operators.medians import exact_medians
from marketgrain.operators.ranking import leader, sort_by_rank, top_n_per_group
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("max_candidates", [1, 50, 100_000])
def test_medians_are_exact_regardless_of_max_candidates(spark, max_candidates):
    rng = random.Random(1)
    groups = {
        "hot": [rng.gauss(-23.5, 1e-4) for _ in range(3000)]
        + [0.0, 1e300, -math.inf, math.inf],
        "copies": [1.0, 1.0, 3.0, 10.0],
        "constant": [7.0] * 200,
        "two heaps": [-5.0] * 100 + [5.0] * 100,
        "neighbours": [1.0 + n * 2**-52 for n in range(101)],
        "around zero": [-0.0, 0.0, 1e-9, -1e-9, 1e-12],
        "nothing": [None, math.nan],
        **{
            f"small {n}": [rng.choice([None, 1.0, rng.random()]) for _ in range(n)]
            for n in range(1, 30)
        },
    }
    rows = [
        (key, value, rng.choice([None, rng.random()]))
        for key, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(
        [*rows, (None, 1.0, 1.0)], "key string, a double, b double"
    )

    def median(key, col_index):
        values = [
            row[col_index]
            for row in rows
            if row[0] == key and row[col_index] is not None
        ]
        values = [value for value in values if not math.isnan(value)]
        return statistics.median(values) if values else None

    medians = exact_medians(df, "key", {"x": "a", "y": "b"}, max_candidates)
    assert sorted(map(tuple, medians.collect())) == sorted(
        (key, median(key, 1), median(key, 2)) for key in groups
    )


def test_connected_components_handles_chains_stars_and_skewed_links(spark):
    rng = random.Random(2)
    pairs = [(f"chain{n + step:03d}", f"c{n}") for n in range(120) for step in (0, 1)]
    pairs += [(f"crowd{n}", "hot") for n in range(300)] * 2
    pairs += [(member, f"s{n}") for n in range(40) for member in ("hub", f"spoke{n}")]
    pairs += [
        (f"any{rng.randrange(200)}", f"a{rng.randrange(200)}") for _ in range(180)
    ]
    pairs += [("alone", "x"), ("alone", "x"), ("alone", "y")]

    expected = {member: frozenset([member]) for member, _ in pairs}
    first_member_by_link = {}
    for member, link in pairs:
        merged = (
            expected[member] | expected[first_member_by_link.setdefault(link, member)]
        )
        expected.update(dict.fromkeys(merged, merged))

    df = spark.createDataFrame(
        [*pairs, ("alone", None), ("hub", None), (None, "x")],
        "member string, link string",
    )
    actual = defaultdict(list)
    for member, component in connected_components(df, "member", "link").collect():
        actual[component].append(member)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(g) for g in set(expected.values()) if len(g) > 1
    )


@pytest.fixture(scope="module")
def many(spark):
    return spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("z", 4), (None, 5), (None, 6)],
        "key string, n int",
    )


@pytest.fixture(scope="module")
def one(spark):
    return spark.createDataFrame(
        [("a", "A"), ("b", "B"), ("c", "C"), (None, "?"), (None, "!")],
        "key string, x string",
    )


def test_lookup_preserves_left_rows_and_never_matches_null_keys(many, one):
    expected = [
        ("a", 1, "A"),
        ("a", 2, "A"),
        ("b", 3, "B"),
        ("z", 4, None),
        (None, 5, None),
        (None, 6, None),
    ]
    assert_rows_equal(lookup(many, one, "key"), expected)
    assert_rows_equal(validated_join(many, one, "key"), expected)


def test_validated_join_reports_duplicate_key_and_side(many, one):
    with pytest.raises(
        RepeatedKeyError, match=r"key on the right \(1 repeated, such as 'a'\)"
    ):
        validated_join(one, many, "key")
    with pytest.raises(RepeatedKeyError, match="key on the left"):
        validated_join(many, one, "key", cardinality="one_to_one")
    assert validated_join(many, many, ["key", "n"], "inner", "one_to_one").count() == 4


def test_cardinality_profile_predicts_join_row_count(many):
    keys = many.select("key")
    assert_rows_equal(
        profile_join_cardinality(keys, keys, "many_to_one"),
        [(1, 1, False, 6, keys.join(keys, "key", "left").count())],
    )


def test_aggregate_and_join_does_not_duplicate_parent_rows(many, one):
    totals = aggregate_and_join(one.dropna(), many, "key", total=F.sum("n"))
    assert_rows_equal(totals, [("a", "A", 3), ("b", "B", 3), ("c", "C", None)])


def test_group_totals_are_added_to_every_row_without_fan_out(spark):
    df = spark.range(500).selectExpr("if(id < 400, 0, id) AS group", "id")
    expected = [(0, n, 400) if n < 400 else (n, n, 1) for n in range(500)]
    assert_rows_equal(with_group_totals(df, "group", "id", size=F.count("*")), expected)


def test_profile_keys_counts_nulls_separately(many):
    keys = {"key": many.select("key"), "both": many, "none": many.limit(0)}
    assert_rows_equal(
        profile_keys(keys),
        [("key", 2, 3, 1, 1, 2), ("both", 2, 4, 0, 0, 1), ("none", 0, 0, 0, 0, 0)],
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("old", "a", 1), (None, "a", 2), ("x", "b", 1)],
        "value string, key string, at int",
    )
    assert_rows_equal(
        latest_per_key(df, "key", ["at"]), [(None, "a", 2), ("x", "b", 1)]
    )


def test_align_by_keys_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    assert_rows_equal(
        align_by_keys([left, right], ["key"]),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_ranking_operators_order_ties_and_nulls_consistently(spark):
    ranked_rows = [
        ("Z", 2.0),
        ("a", 2.0),
        (None, 2.0),
        ("b", -1.0),
        ("A", None),
        (None, None),
    ]
    df = spark.createDataFrame(ranked_rows[::-1], "label string, value double")
    assert sort_by_rank(df, "value", "label").collect() == ranked_rows
    top_df = top_n_per_group(
        df.withColumn("all", F.lit("x")), "all", "value", "label", 3
    ).select("place", "label")
    assert_rows_equal(top_df, [(1, "Z"), (2, "a"), (3, None)])
    for start in (0, 2, 3, 4):
        remaining_df = spark.createDataFrame(ranked_rows[start:], df.schema)
        assert (
            remaining_df.agg(leader("value", "label")).first()[0]
            == ranked_rows[start][0]
        )
