"""Test the streaming jobs with out-of-order input and mid-batch failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketgrain import SourceFolder
from marketgrain.crosscheck import load_expected_sql
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.streaming.feeds import backfill_feed, read_feed
from marketgrain.streaming.orders import DailyOrderChanges, LiveOrderStatus
from marketgrain.streaming.reviews import LateDeliveryComplaints, LiveReviewsByOrder
from marketgrain.streaming.sales import LiveMonthlySales
from tests.builders import (
    make_arrow_table,
    generate_dirty_marketplace,
    make_df,
    order,
    review,
)
from tests.compare import assert_matches_sql, assert_rows_equal

ROWS = generate_dirty_marketplace()


class LandingDirectory:
    """A landing directory for one source table, streamed one file per micro-batch."""

    def __init__(self, spark, root, name):
        self.name, self.folder = name, Path(root, name)
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), name, files_per_batch=1)
        shuffled = random.Random(8).sample(ROWS[name], len(ROWS[name]))
        self.thirds = [shuffled[start::3] for start in range(3)]

    def deliver(self, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table(self.name, rows),
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            )


@pytest.mark.parametrize(
    ("kind", "name", "statement"),
    [
        (LiveMonthlySales, "items", ("reports", "monthly_sales")),
        (LiveOrderStatus, "order_updates", ("streaming", "orders_by_current_status")),
        (DailyOrderChanges, "order_updates", ("streaming", "daily_order_changes")),
        (LiveReviewsByOrder, "reviews", ("model", "fact_reviews_by_order")),
    ],
)
@pytest.mark.parametrize(
    "written", [False, True], ids=["before writing", "after writing"]
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_dir, tmp_path, kind, name, statement, written
):
    feed = LandingDirectory(spark, tmp_path, name)
    job = kind(spark, str(tmp_path / "job"), state_partitions=2)
    inputs = (
        [feed.stream, make_df(spark, "orders", ROWS["orders"])]
        if kind is LiveMonthlySales
        else [feed.stream]
    )
    original_write = KeyedTable._write

    def failing_write(table, df, batch_id, write_type):
        if written or batch_id == 0:
            original_write(table, df, batch_id, write_type)
        if batch_id == 1:
            raise RuntimeError("stopped")

    feed.deliver(*feed.thirds[:2])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "_write", failing_write)
        job.start(*inputs).awaitTermination()
    feed.deliver(feed.thirds[2])
    job.start(*inputs).awaitTermination()

    assert_matches_sql(job.read(), load_expected_sql(*statement), awkward_dir)
    if kind is DailyOrderChanges:
        late_updates_sql = "SELECT DISTINCT * FROM order_updates WHERE received_at > changed_at + INTERVAL 7 DAY"
        assert_matches_sql(job.late_updates(), late_updates_sql, awkward_dir)


@pytest.mark.parametrize("max_disorder", [None, "1000 days"])
def test_complaints_join_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, max_disorder
):
    orders = LandingDirectory(spark, tmp_path, "orders")
    reviews = LandingDirectory(spark, tmp_path, "reviews")
    job = LateDeliveryComplaints(
        spark, str(tmp_path / "job"), state_partitions=2, max_disorder=max_disorder
    )
    for feed, rows in (
        (reviews, reviews.thirds[0]),
        (orders, ROWS["orders"]),
        (reviews, sum(reviews.thirds[1:], [])),
    ):
        feed.deliver(rows)
        job.start(orders.stream, reviews.stream).awaitTermination()
    assert job.read().count() > 20
    assert_matches_sql(
        job.read(),
        load_expected_sql("streaming", "late_delivery_complaints"),
        awkward_dir,
    )


def test_max_disorder_evicts_expired_state(spark, tmp_path):
    orders = LandingDirectory(spark, tmp_path, "orders")
    reviews = LandingDirectory(spark, tmp_path, "reviews")
    job = LateDeliveryComplaints(
        spark,
        str(tmp_path / "job"),
        state_partitions=1,
        max_disorder="10 days",
        salts=1,
    )
    years = ("2022", "2023", "2024")
    orders.deliver(
        [
            order(year, arrived=f"{year}-03-03", promised=f"{year}-03-01")
            for year in years
        ]
    )
    reviews.deliver([review(year, 1, answered=f"{year}-04-02") for year in years])
    query = job.start(orders.stream, reviews.stream)
    query.awaitTermination()
    assert_rows_equal(job.read(), [(year, "r1", 1, 2.0) for year in years])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_backfill_reads_multi_file_table_in_place(spark, tmp_path):
    source = SourceFolder(str(tmp_path))
    make_df(spark, "reviews", ROWS["reviews"]).repartition(6).write.parquet(
        source.location("reviews")
    )
    job = LiveReviewsByOrder(spark, str(tmp_path / "job"), state_partitions=1)
    query = job.start(backfill_feed(spark, source, "reviews", batches=3))
    query.awaitTermination()
    assert (
        len(query.recentProgress) == 3
        and source.location("reviews") in query.lastProgress.sources[0].description
    )
    assert sum(row.review_records for row in job.read().collect()) == len(
        ROWS["reviews"]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_salt_count_is_derived_from_partitions_and_persists_across_restarts(
    spark, tmp_path
):
    jobs = [
        LateDeliveryComplaints(spark, str(tmp_path), state_partitions=partitions)
        for partitions in (900, 4)
    ]
    assert [job._fixed_salts() for job in jobs] == [30, 30]
