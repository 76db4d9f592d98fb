"""Tests that approximate aggregates match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from marketgrain import Model, Sources
from marketgrain.estimates import buyers, queries
from tests.compare import connect, sample_dir

ORDERS_WITH_CUSTOMERS = "market_orders LEFT JOIN market_customers USING (customer_id)"


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def source_dir(request):
    return (
        sample_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def assert_quantile_within_rank_error(estimate, sorted_values, quantile, rank_error):
    assert bisect_left(sorted_values, estimate - 1e-9) <= (quantile + rank_error) * len(
        sorted_values
    )
    assert len(sorted_values) - bisect_right(sorted_values, estimate + 1e-9) <= (
        1 - quantile + rank_error
    ) * len(sorted_values)


def test_approx_buyers_within_five_percent_of_exact_count(spark, source_dir):
    exact = connect(source_dir).sql(f"""
        SELECT customer_state, strftime(order_purchase_timestamp, '%Y-%m'), count(*), count(DISTINCT customer_unique_id)
        FROM {ORDERS_WITH_CUSTOMERS}
        WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        GROUP BY CUBE (1, 2) HAVING count(*) > 0
        """)
    exact = {(state, month): counts for state, month, *counts in exact.fetchall()}
    estimates = queries.approx_buyers(spark, source_dir).collect()
    assert len(estimates) == len(exact)
    for grain, state, month, order_count, estimate in estimates:
        exact_orders, exact_buyers = exact[state, month]
        assert order_count == exact_orders and abs(estimate - exact_buyers) <= max(
            2, 0.05 * exact_buyers
        )
        assert ("state" in grain, "month" in grain) == (
            state is not None,
            month is not None,
        )


def test_merged_sketches_count_a_returning_buyer_once(spark, tmp_path):
    purchases_df = spark.range(600_000).selectExpr(
        "id AS customer_id",
        "string(id div 3) AS customer_unique_id",
        "'KV' AS customer_state",
        "'2024-0' || (1 + id % 3) AS purchase_month",
    )
    model = Model.derive(
        Sources.from_frames(spark, {"customers": purchases_df.drop("purchase_month")})
    )
    model["orders"] = purchases_df.select("customer_id", "purchase_month")
    buyers.store_buyer_sketches(model, str(tmp_path))
    for row in buyers.approx_buyers(
        buyers.read_buyer_sketches(spark, str(tmp_path))
    ).collect():
        assert row.approx_buyers == pytest.approx(200_000, rel=0.03)


def test_approx_prefix_medians_within_one_percent_rank_error(spark, source_dir):
    coordinates = connect(source_dir).sql("""
        SELECT geolocation_zip_code_prefix AS prefix, list(geolocation_lat), list(geolocation_lng)
        FROM geolocation WHERE prefix IS NOT NULL GROUP BY 1
        """)
    coordinates = {prefix: axes for prefix, *axes in coordinates.fetchall()}
    estimates = queries.approx_prefix_medians(spark, source_dir).collect()
    assert len(estimates) == len(coordinates)
    for prefix, observation_count, *medians in estimates:
        for estimate, axis_values in zip(medians, coordinates[prefix]):
            valid_values = sorted(
                value
                for value in axis_values
                if value is not None and not math.isnan(value)
            )
            assert observation_count == len(axis_values) and (estimate is None) == (
                not valid_values
            )
            if valid_values:
                assert_quantile_within_rank_error(estimate, valid_values, 0.5, 0.01)


def test_approx_delivery_percentiles_within_half_percent_rank_error(spark, source_dir):
    durations = connect(source_dir).sql(f"""
        SELECT customer_state, list(days ORDER BY days)
        FROM (
            SELECT *, epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
            FROM {ORDERS_WITH_CUSTOMERS}
        )
        WHERE order_status = 'delivered' AND days IS NOT NULL GROUP BY 1
        """)
    durations = dict(durations.fetchall())
    estimates = queries.approx_delivery_percentiles(spark, source_dir).collect()
    assert len(estimates) == len(durations)
    for state, order_count, *percentiles in estimates:
        assert order_count == len(durations[state]) and percentiles == sorted(
            percentiles
        )
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_quantile_within_rank_error(
                estimate, durations[state], quantile, 0.005
            )
