"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import datetime as dt
import math
import random
import statistics
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from marketgrain import Model
from marketgrain.learning import queries, zones
from marketgrain.learning.categories import suggest_product_category
from marketgrain.learning.comments import classify_review_comments
from marketgrain.learning.delivery import predict_delivery_days, predict_late_delivery
from marketgrain.learning.forecast import forecast_state_revenue
from marketgrain.model.facts import is_delivered_with_timestamps
from tests.builders import (
    generate_dirty_marketplace,
    make_customer,
    make_df,
    item,
    make_model,
    order,
    make_geolocation,
    product,
    review,
)
from tests.compare import assert_rows_equal, sample_dir

CUTOFF = queries.TRAINING_CUTOFF


def compute_area_under_roc(labels_and_scores):
    pairs = list(labels_and_scores)
    negatives = sorted(score for label, score in pairs if label is False)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for label, score in pairs
        if label
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.65), ("sf0.1", 0.78)])
def test_late_delivery_classifier_meets_auc_threshold(spark, scale, least):
    assert (
        compute_area_under_roc(
            row[1:]
            for row in queries.predict_late_delivery(spark, sample_dir(scale)).collect()
        )
        >= least
    )


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 0.95), ("sf0.1", 0.85)])
def test_predicted_delivery_days_beat_median_baseline(spark, scale, most):
    train_df = Model.from_folder(spark, sample_dir(scale)).orders.where(
        f"purchase_date < '{CUTOFF}'"
    )
    median = statistics.median(
        row[0]
        for row in train_df.where(is_delivered_with_timestamps())
        .select("delivery_days")
        .collect()
    )
    rows = queries.predict_delivery_days(spark, sample_dir(scale)).dropna().collect()
    assert sum(abs(days - pred) for _, days, pred in rows) <= most * sum(
        abs(days - median) for _, days, _ in rows
    )


@pytest.mark.parametrize("predict", [predict_late_delivery, predict_delivery_days])
def test_scored_order_outcomes_do_not_leak_into_predictions(spark, predict):
    rows = generate_dirty_marketplace()
    scored_ids = {
        row["order_id"]
        for row in rows["orders"]
        if str(row["order_purchase_timestamp"] or "") >= CUTOFF
    }
    outcome_cols = (
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    masked = [
        row | dict.fromkeys(outcome_cols) if row["order_id"] in scored_ids else row
        for row in rows["orders"]
    ]

    def get_predictions(orders):
        return {
            row[0]: row[2]
            for row in predict(
                make_model(spark, **rows | {"orders": orders}), CUTOFF
            ).collect()
        }

    original = get_predictions(rows["orders"])
    assert set(original) == scored_ids and all(
        0 <= value < math.inf for value in original.values()
    )
    assert get_predictions(masked) == pytest.approx(original)


@pytest.mark.parametrize("predict", [predict_late_delivery, predict_delivery_days])
def test_every_seller_in_order_affects_prediction(spark, predict):
    arrivals = {"quick": "2024-01-12", "brisk": "2024-01-12", "slow": "2024-02-10"}
    history = [(f"{name}{n}", name) for name in arrivals for n in range(20)]
    orders = [
        order(order_id, arrived=arrivals[name], promised="2024-01-20")
        for order_id, name in history
    ]
    orders += [
        order(name, bought=CUTOFF, promised="2024-05-11") for name in ("brisk", "slow")
    ]
    items = [item(order_id, seller=name) for order_id, name in history]
    items += [
        item(name, seller=seller, line=n)
        for name in ("brisk", "slow")
        for n, seller in enumerate(["quick", name])
    ]
    predicted = {
        row[0]: row[2]
        for row in predict(
            make_model(spark, orders=orders, items=items), CUTOFF
        ).collect()
    }
    assert predicted["slow"] > predicted["brisk"]


@pytest.mark.parametrize("deliveries", [0, 1, 3])
def test_predicts_with_empty_or_constant_training_data(spark, deliveries):
    history = [
        order(f"past{n}", arrived="2024-01-15", promised="2024-01-20")
        for n in range(deliveries)
    ]
    holdout = [
        order("promised", bought=CUTOFF, promised="2024-05-09"),
        order("open", bought=CUTOFF),
    ]
    model = make_model(spark, orders=history + holdout)
    assert [
        0 <= row[2] <= 1 for row in predict_late_delivery(model, CUTOFF).collect()
    ] == [True, True]
    assert [
        0 <= row[2] <= 9 for row in predict_delivery_days(model, CUTOFF).collect()
    ] == [True, True]


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_complaint_classifier_meets_auc_threshold(spark, scale, least):
    rows = queries.classify_review_comments(spark, sample_dir(scale)).collect()
    assert compute_area_under_roc(row[2:] for row in rows) >= least


@pytest.mark.parametrize("scores", [(1, 5), (5, 5), (None, None)])
def test_complaint_probability_depends_only_on_full_comment_text(spark, scores):
    # The review comments are synthetic test data.
    train = [
        review("o", score, "old", text, "2024-01-01")
        for score, text in zip(scores, ["Broken, awful", "lovely"])
    ]
    texts = {
        "lower": "awful",
        "upper": "AWFUL!",
        "buried": "lovely " * 5000 + "awful",
        "kind": "lovely",
        "blank": "",
    }
    holdout = [
        review("o", n + 1, name, text, CUTOFF)
        for n, (name, text) in enumerate(texts.items())
    ]
    skipped = [
        review("o", 1, "silent", None, CUTOFF),
        review("o", 1, "undated", "awful"),
    ]
    rows = classify_review_comments(
        make_df(spark, "reviews", train * 10 + holdout + skipped), CUTOFF
    ).collect()
    probabilities = {row.review_id: row.complaint_probability for row in rows}
    assert set(probabilities) == set(texts) and all(
        0 <= value <= 1 for value in probabilities.values()
    )
    assert probabilities["lower"] == probabilities["upper"]
    if scores == (1, 5):
        assert probabilities["lower"] > probabilities["buried"] > probabilities["kind"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_suggestions_meet_accuracy_threshold(spark, scale):
    rows = queries.suggest_product_category(spark, sample_dir(scale)).collect()
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}
    assert (
        statistics.mean(row[1] == row[2] for row in rows if row[1] is not None) >= 0.45
    )


def get_category_suggestions(spark, products, **options):
    return {
        row[0]: row[2]
        for row in suggest_product_category(
            make_df(spark, "products", products), **options
        ).collect()
    }


def test_own_category_does_not_leak_into_suggestion(spark):
    rng = random.Random(6)
    sizes = (None, 0, *range(1, 9))
    products = [
        product(f"p{n}", rng.choice("abcde"), rng.choices(sizes, k=4))
        for n in range(24)
    ]
    suggestions = get_category_suggestions(spark, products)
    assert (
        get_category_suggestions(spark, products, categories_per_block=2) == suggestions
    )
    for n in range(4):
        masked = [
            *products[:n],
            products[n] | {"product_category_name": None},
            *products[n + 1 :],
        ]
        assert get_category_suggestions(spark, masked)[f"p{n}"] == suggestions[f"p{n}"]


def test_suggested_categories_come_only_from_other_products(spark):
    assert get_category_suggestions(spark, [product("p1", "a"), product("p2")]) == {
        "p1": None,
        "p2": "a",
    }
    assert get_category_suggestions(spark, [product("p1", "a"), product("p2", "")]) == {
        "p1": "",
        "p2": "a",
    }
    assert get_category_suggestions(spark, [product("p1")]) == {"p1": None}


def test_forecast_error_is_within_tolerance(spark):
    rows = queries.forecast_state_revenue(spark, sample_dir("sf0.1")).collect()
    assert sum(abs(actual - forecast) for _, actual, forecast in rows) <= 0.3 * sum(
        row[1] for row in rows
    )


def test_forecast_extrapolates_linear_trend_and_ignores_future_data(spark):
    days = [dt.date(2024, 7, 3) + dt.timedelta(days=n) for n in range(100)]
    model = make_model(
        spark,
        customers=[
            make_customer("c1"),
            make_customer("c2", state="newcomer"),
            make_customer("c3", state=None),
        ],
        orders=[order(str(day), bought=day) for day in days]
        + [
            order("new", bought="2024-09-01", customer="c2"),
            order("nowhere", customer="c3"),
        ],
        items=[item(str(day), 100 + n if n < 60 else 1) for n, day in enumerate(days)]
        + [item("new", 5000), item("nowhere", 5000)],
    )
    assert_rows_equal(
        forecast_state_revenue(model, "2024-09"),
        [("KV", 30.0, float(sum(range(160, 190))))],
    )


def test_two_year_old_sale_affects_forecast(spark):
    def forecast(old_price):
        orders = [
            order("old", bought="2022-08-01"),
            order("recent", bought="2024-08-01"),
        ]
        items = [item("old", old_price), item("recent", 900)]
        model = make_model(
            spark, customers=[make_customer()], orders=orders, items=items
        )
        return forecast_state_revenue(model, "2024-09").first().forecast_revenue

    assert forecast(10) > forecast(500) > 0


def assert_kmeans_converged(rows, num_zones):
    """Assert the k-means convergence conditions and return the cost as a fraction of the single-cluster cost."""
    points = np.array([(row.latitude, row.longitude) for row in rows])
    weights = np.array([row.customers for row in rows])
    labels = np.array([row.zone for row in rows])
    centroids = dict(
        sorted({(row.zone, (row.zone_latitude, row.zone_longitude)) for row in rows})
    )
    assert list(centroids) == list(range(num_zones))
    distances = np.linalg.norm(
        points[:, None] - np.array(list(centroids.values())), axis=2
    )
    assert np.allclose(distances[np.arange(len(rows)), labels], distances.min(axis=1))
    for zone, centroid in centroids.items():
        assert (
            math.dist(
                np.average(points[labels == zone], 0, weights[labels == zone]), centroid
            )
            < 1e-4
        )
    single_cluster_cost = weights @ (
        (points - np.average(points, 0, weights)) ** 2
    ).sum(axis=1)
    return weights @ distances.min(axis=1) ** 2 / (single_cluster_cost or 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_zones_are_compact(spark, scale):
    assert (
        assert_kmeans_converged(
            queries.customer_zones(spark, sample_dir(scale)).collect(), 12
        )
        <= 0.25
    )


@pytest.mark.parametrize("places", [0, 1, 3])
def test_one_zone_per_distinct_point_when_fewer_points_than_zones(spark, places):
    points = [
        make_geolocation(f"{n}{suffix}", float(n), -1.0)
        for n in range(places)
        for suffix in "ab"
    ] + [make_geolocation("half", 1.0)]
    customers = [
        make_customer(f"c{n}", prefix=row["geolocation_zip_code_prefix"])
        for n, row in enumerate(points)
    ]
    rows = zones.customer_zones(
        make_model(spark, geolocation=points, customers=customers)
    ).collect()
    assert len(rows) == 2 * places
    assert not places or assert_kmeans_converged(rows, places) == 0


def test_empty_clusters_are_reinitialized(spark):
    points_df = spark.range(6).selectExpr(
        "double(id * id) AS latitude", "0d AS longitude", "id + 1 AS customers"
    )
    assert (
        len(
            set(
                zones._refine_centroids(
                    points_df, [(1.0, 0.0), (1.0, 0.0), (900.0, 0.0)], wanted=5
                )
            )
        )
        == 5
    )
