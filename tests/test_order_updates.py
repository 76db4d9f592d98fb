"""Tests for merging order updates into stored tables and reports."""

import datetime as dt
import random
from pathlib import Path

import pytest

from marketgrain import MissingInputError, publish_reports
from marketgrain.crosscheck import load_expected_sql
from marketgrain.model.store import ModelWriter
from marketgrain.plans import queries
from marketgrain.plans.order_updates import CurrentOrders, split_by_arrival_time
from marketgrain.plans.report_updates import (
    SALES_REPORTS,
    refresh_monthly_sales,
    refresh_sales_reports,
)
from marketgrain.plans.status_history import StatusHistory
from marketgrain.reports.published import Publication
from marketgrain.reports.sales import monthly_sales
from tests.builders import (
    make_customer,
    make_df,
    item,
    make_model,
    order,
    product,
    update,
    write_sources,
)
from tests.compare import assert_matches_sql, assert_rows_equal

UPDATES = [
    update(
        1,
        "2024-05-02",
        order("moved", bought="2024-02-15", customer="c2"),
        received="2024-05-02",
    ),
    update(
        2, "2024-05-03", order("void", "delivered", "2024-03-10"), received="2024-05-03"
    ),
    update(
        3, "2024-05-03", order("void", None, None, customer=None), received="2024-05-04"
    ),
    update(4, "2024-05-04", order("new", bought=None), received="2024-05-05"),
    update(5, "2024-05-01", order("moved", "shipped"), received="2024-06-01"),
]
EXPECTED_AFTER_REFRESH = [(None, 16.0, 1), ("2024-02", 3.0, 2), ("2024-04", 8.0, 1)]


@pytest.fixture(scope="module")
def shop(spark):
    months = {"moved": "01", "stays": "02", "void": "03", "apart": "04"}
    return make_model(
        spark,
        orders=[
            order(order_id, bought=f"2024-{month}-10")
            for order_id, month in months.items()
        ],
        customers=[make_customer("c1", "b1"), make_customer("c2", "b2")],
        items=[item(order_id, 2**n) for n, order_id in enumerate([*months, "new"])],
    )


@pytest.mark.parametrize(
    "batches",
    [[[0, 1, 2, 3, 4, 4]], [[0, 1], [2, 3], [4], [0, 1]], [[4, 2], [], [3, 1, 0]]],
)
def test_merge_keeps_latest_version_regardless_of_batching(
    spark, shop, tmp_path, batches
):
    for indices in batches:
        orders = CurrentOrders(spark, str(tmp_path))
        orders.initialize(shop.fact_orders)
        orders.merge(
            make_df(spark, "order_updates", [UPDATES[n] for n in indices]),
            shop.customers,
        )
    assert_rows_equal(
        orders.read().select(
            "order_id",
            "customer_unique_id",
            "order_status",
            "purchase_month",
            "last_update_id",
        ),
        [
            ("moved", "b2", "delivered", "2024-02", 1),
            ("stays", "b1", "delivered", "2024-02", None),
            ("void", None, None, None, 3),
            ("apart", "b1", "delivered", "2024-04", None),
            ("new", "b1", "delivered", None, 4),
        ],
    )


def test_merge_writes_only_changed_orders(spark, shop, tmp_path):
    orders = CurrentOrders(spark, str(tmp_path))
    orders.initialize(shop.fact_orders)
    for _ in range(2):
        orders.merge(make_df(spark, "order_updates", UPDATES[:1]), shop.customers)
    assert [
        spark.read.parquet(str(folder)).count()
        for folder in sorted(Path(tmp_path).iterdir())
    ] == [4, 1, 0]


def test_reports_can_be_computed_from_current_orders(spark, shop, tmp_path):
    orders = CurrentOrders(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        orders.applied_to(shop)
    orders.initialize(shop.fact_orders)
    orders.merge(make_df(spark, "order_updates", UPDATES), shop.customers)
    assert_rows_equal(monthly_sales(orders.applied_to(shop)), EXPECTED_AFTER_REFRESH)


def test_split_by_arrival_time_assigns_each_update_to_one_batch(spark):
    def get_update_ids_by_batch(rows):
        batches = split_by_arrival_time(make_df(spark, "order_updates", rows), 3)
        return [sorted(row.update_id for row in batch.collect()) for batch in batches]

    assert get_update_ids_by_batch(UPDATES) == [[1, 2, 3, 4], [], [5]]
    assert sorted(get_update_ids_by_batch(UPDATES[:1])) == [[], [], [1]]
    assert get_update_ids_by_batch([]) == []


def test_refresh_moves_orders_between_months(spark, shop, tmp_path):
    publish_reports(shop, str(tmp_path), ["monthly_sales"])
    for _ in range(2):
        assert (
            refresh_monthly_sales(
                shop, make_df(spark, "order_updates", UPDATES), str(tmp_path)
            ).collect()
            == EXPECTED_AFTER_REFRESH
        )


def test_refresh_does_not_recompute_unaffected_months(spark, shop, tmp_path):
    published_rows = [(f"2024-0{month}", -1.0, 0) for month in range(1, 5)]
    publication = Publication(spark, str(tmp_path))
    publication.write(
        "monthly_sales",
        spark.createDataFrame(published_rows, ["month", "product_revenue", "orders"]),
    )
    publication.commit()
    report_df = refresh_monthly_sales(
        shop,
        make_df(spark, "order_updates", UPDATES),
        str(tmp_path),
        since="2024-06-01",
    )
    assert_rows_equal(report_df, [("2024-02", 3.0, 2), *published_rows[2:]])


def test_refresh_fully_rebuilds_report_missing_after_interruption(
    spark, shop, tmp_path
):
    (tmp_path / "monthly_sales").mkdir()
    assert_rows_equal(
        refresh_monthly_sales(
            shop, make_df(spark, "order_updates", UPDATES), str(tmp_path)
        ),
        EXPECTED_AFTER_REFRESH,
    )


def test_refresh_from_stored_model_includes_items_of_previously_moved_orders(
    spark, shop, tmp_path
):
    writer = ModelWriter(spark, str(tmp_path / "model"))
    writer.write_model(shop.replacing(), ["fact_orders", "fact_order_items"])
    stored_model = writer.finish()
    refresh_monthly_sales(
        stored_model, make_df(spark, "order_updates", UPDATES), str(tmp_path)
    )
    updates_df = make_df(
        spark,
        "order_updates",
        [*UPDATES, update(6, "2024-07-01", order("stays", "canceled", "2024-02-10"))],
    )
    report_df = refresh_monthly_sales(
        stored_model, updates_df, str(tmp_path), since="2024-07-01"
    )
    assert_rows_equal(
        report_df,
        [EXPECTED_AFTER_REFRESH[0], ("2024-02", 1.0, 1), EXPECTED_AFTER_REFRESH[2]],
    )


def test_refresh_updates_only_affected_sales_groups_and_drops_empty_groups(
    spark, tmp_path
):
    def build_model(unaffected_price):
        return make_model(
            spark,
            orders=[
                order("moves"),
                order("stays"),
                order("void", customer="c3"),
                order("apart", customer="c4"),
            ],
            customers=[
                make_customer(f"c{n}", f"b{n}", state)
                for n, state in enumerate(["KV", None, "ZR", "TL"], 1)
            ],
            products=[product("p1", "a"), product("p2", "b"), product("p3", "c")],
            items=[
                item("moves", 1),
                item("stays", 2),
                item("void", 4, "p2"),
                item("apart", unaffected_price, "p3"),
            ],
        )

    publish_reports(build_model(8), str(tmp_path), SALES_REPORTS)
    versions = [order("moves", customer="c2"), order("void", "canceled", customer="c3")]
    updates_df = make_df(
        spark,
        "order_updates",
        [update(n, "2024-05-01", version) for n, version in enumerate(versions)],
    )
    for _ in range(2):
        reports = refresh_sales_reports(build_model(999), updates_df, str(tmp_path))
        assert reports.category_sales.collect() == [("C", 8.0, 1, 1), ("A", 3.0, 2, 2)]
        assert reports.top_products.collect() == [
            ("p3", "C", 8.0, 1, 1),
            ("p1", "A", 3.0, 2, 2),
        ]
        for name in ("state_sales", "region_sales"):
            assert reports[name].collect() == [
                ("TL", 8.0, 1, 1),
                ("KV", 2.0, 1, 1),
                (None, 1.0, 1, 1),
            ]
    assert (
        publish_reports(build_model(999), str(tmp_path))
        .product_sales.first()
        .product_revenue
        == 999
    )


def test_late_update_splits_status_period_and_correction_merges_it(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    history.initialize(make_df(spark, "orders", [order("o1", "created")]))

    def merge_and_get_periods(*versions):
        rows = [
            update(update_id, f"2024-05-{day_time}", order("o1", status))
            for update_id, day_time, status in versions
        ]
        history.merge(make_df(spark, "order_updates", rows))
        return [
            (row.order_status, row.days_in_status)
            for row in history.read().orderBy("period_number").collect()
        ]

    merged_periods = [("created", None), ("shipped", None)]
    assert (
        merge_and_get_periods(
            (1, "01", "shipped"), (2, "04", "shipped"), (2, "04", "shipped")
        )
        == merged_periods
    )
    assert merge_and_get_periods((3, "02 12:00", None)) == [
        ("created", None),
        ("shipped", 1.5),
        (None, 1.5),
        ("shipped", None),
    ]
    timestamps = ("2024-01-01", "2024-05-02 12:00", "2024-05-04")
    assert [
        history.as_of(timestamp).first().period_number for timestamp in timestamps
    ] == [1, 3, 4]
    assert (
        merge_and_get_periods((4, "02 12:00", "shipped"))
        == merge_and_get_periods((3, "02 12:00", None))
        == merged_periods
    )
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).isEmpty()


def test_status_periods_match_sql_within_and_across_hours(spark, tmp_path):
    rng = random.Random(3)
    timestamps = [
        dt.datetime(2024, 5, 1) + dt.timedelta(minutes=rng.randrange(0, 3_000, 10))
        for _ in range(500)
    ]
    statuses = rng.choices(["shipped", None, "delivered"], [8, 1, 1], k=500)
    updates = [
        update(n, timestamp, order(f"o{n % 3}", statuses[n]))
        for n, timestamp in enumerate(timestamps)
    ]
    folder = write_sources(
        tmp_path,
        orders=[order("o0", "shipped"), order("o1", None)],
        order_updates=updates,
    )
    assert_matches_sql(
        queries.order_status_history(spark, folder),
        load_expected_sql("plans", "status_periods"),
        folder,
    )
