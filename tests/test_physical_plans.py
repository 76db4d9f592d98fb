"""Tests for physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from marketgrain import Filters, Model, Scope, Sources, evaluate
from marketgrain.dashboard import panels
from marketgrain.dashboard.interactive import DASHBOARD_TABLES
from marketgrain.measures import queries as measures
from marketgrain.model.store import store_tables
from marketgrain.model.versions import newer_versions
from marketgrain.model.warehouse import read_from_catalog, save_to_catalog
from marketgrain.quality import queries as quality
from marketgrain.reports import queries as reports
from marketgrain.reports.sales import category_sales, monthly_sales
from marketgrain.session import temporary_options
from marketgrain.sources.keyed_table import KeyedTable
from tests.builders import make_customer, make_df, order, update
from tests.compare import assert_rows_equal, sample_dir

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def count_in_subtree(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return count_in_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def get_file_scans(df):
    """Return the physical plan's FileScan lines, keyed by file name."""
    with temporary_options(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        lines = [line for line in plan(df).splitlines() if "FileScan" in line]
    return {re.search(r"(\w+)\.parquet\]", line).group(1): line for line in lines}


@pytest.fixture(scope="module")
def model(spark):
    return Model.from_folder(spark, sample_dir("sf0.01"))


def test_report_scans_only_required_tables_and_columns(model):
    scans = get_file_scans(monthly_sales(model))
    assert set(scans) == {"market_orders", "order_items"}
    assert "EqualTo(order_status,delivered)" in scans["market_orders"]
    assert scans["order_items"].endswith("struct<order_id:string,price:decimal(18,2)>")


def test_dashboard_filters_are_pushed_down(model):
    scans = get_file_scans(
        Scope(
            model, Filters("2023-03", "2024-06", ["shipped"], ["KV", "ZR"])
        ).filtered_orders()
    )
    assert "LessThan(order_purchase_timestamp,2024-07-01" in scans["market_orders"]
    assert "EqualTo(order_status,shipped)" in scans["market_orders"]
    assert "In(customer_state, [KV,ZR])" in scans["market_customers"]


def test_measure_filters_are_pushed_down(model):
    filters = {
        "order_status": ["shipped"],
        "payment_type": ["voucher"],
        "seller_state": ["KV"],
    }
    scans = get_file_scans(
        evaluate(model, ["payment_value", "orders"], ["year"], filters)
    )
    assert set(scans) == {"market_orders", "order_payments"}
    assert "EqualTo(order_status,shipped)" in scans["market_orders"]
    assert "EqualTo(payment_type,voucher)" in scans["order_payments"]


@pytest.mark.parametrize(
    "query",
    [
        reports.headline_summary,
        reports.dashboard_kpis,
        reports.sales_cube,
        reports.delivery_by_distance,
        measures.measures_by_category,
        measures.measures_by_year_and_category,
        quality.shipping_limit_flags,
        quality.join_cardinality_check,
    ],
)
def test_plans_require_no_broadcast_cross_join_or_python_udf(spark, query):
    with temporary_options(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian|EvalPython", plan(query(spark, sample_dir("sf0.001")))
        )


def test_skewed_product_key_uses_skew_join(spark):
    ids_df = spark.range(60_000, numPartitions=8)
    items_df = ids_df.selectExpr(
        "md5(string(id)) AS order_id", "string(if(id % 3 = 0, 0, id)) AS product_id"
    )
    source_dfs = {
        "items": items_df.withColumns({"price": F.lit(1), "freight_value": F.lit(1)}),
        "products": ids_df.selectExpr(
            "string(id) AS product_id", "'a' AS product_category_name"
        ),
        "translation": make_df(spark, "translation"),
    }
    with temporary_options(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        fact_df = Model.derive(Sources.from_frames(spark, source_dfs)).fact_order_items
        assert len(fact_df.collect()) == 60_000
        assert "skew=true" in plan(fact_df)


def test_small_batch_does_not_shuffle_unaffected_rows_with_large_pending_changes(
    spark, tmp_path
):
    orders_df = spark.range(40_000).selectExpr(
        "md5(string(id)) AS order_id", "localtimestamp() changed_at", "id update_id"
    )
    table = KeyedTable(spark, str(tmp_path), dict(orders_df.dtypes), "order_id")
    for batch_id, modulus in enumerate([1, 4, 5]):
        table.upsert(orders_df.where(f"update_id % {modulus} = 0"), batch_id)
    updates_df = make_df(
        spark,
        "order_updates",
        [update(1, "2999-01-01", order(orders_df.first().order_id))],
    )
    with temporary_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        newer_df = newer_versions(
            updates_df, table.read(near=updates_df.select("order_id"))
        )
        assert [row.replaced.update_id for row in newer_df.collect()] == [0]
    assert count_shuffled_rows(newer_df) < 20


@pytest.mark.parametrize(
    "panel",
    [panels.top_products, panels.payments, panels.delivery_reviews, panels.kpis],
)
def test_selective_filters_shuffle_few_child_rows(model, panel):
    panel_df = panel(Scope(model, Filters("2024-03", "2024-03", ["delivered"], ["ZR"])))
    assert panel_df.collect() and count_shuffled_rows(panel_df) < 150


def test_skewed_order_key_in_scope_uses_skew_join(spark):
    ids_df = spark.range(60_000, numPartitions=8)
    items_df = ids_df.selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS order_id",
        "md5(string(id)) AS product_id",
        "1 AS price",
    )
    orders_df = make_df(spark, "orders", [order(str(n)) for n in range(500)])
    source_dfs = {
        "items": items_df,
        "orders": orders_df,
        "customers": make_df(spark, "customers", [make_customer()]),
    }
    with temporary_options(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        top_products_df = panels.top_products(
            Scope(Model.derive(Sources.from_frames(spark, source_dfs)))
        )
        assert len(top_products_df.collect()) == 15
        assert re.search(
            r"HashAggregate.*skew=true[^\n]*LeftSemi", plan(top_products_df), re.DOTALL
        )


def test_single_month_dashboard_prunes_fact_table_partitions(spark, tmp_path):
    stored_model = store_tables(
        Sources.from_folder(spark, sample_dir("sf0.001")),
        str(tmp_path),
        DASHBOARD_TABLES,
    )
    scope = Scope(stored_model, Filters("2024-03", "2024-03", ["delivered"]))
    result_dfs = [
        scope.filtered_orders(),
        panels.kpis(scope),
        panels.payments(scope),
        panels.review_scores(scope),
    ]
    with temporary_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        fact_scans = [
            line
            for df in result_dfs
            for line in plan(df).splitlines()
            if "/fact_" in line
        ]
    assert len(fact_scans) == 4 and all(
        re.search(r"PartitionFilters: \[[^]]*2024-03", line) for line in fact_scans
    )


def test_bucketed_facts_join_without_shuffle_and_skewed_facts_are_not_bucketed(
    spark, model, awkward_dir, tmp_path
):
    tables = ["dim_products", "fact_orders", "fact_order_items"]
    spark.sql(f"CREATE DATABASE marketplace LOCATION '{tmp_path}'")

    assert save_to_catalog(model, "marketplace", 8, tables) == [
        "fact_orders",
        "fact_order_items",
    ]
    with temporary_options(spark, NO_BROADCAST_CONF):
        report_df = category_sales(read_from_catalog(spark, "marketplace"))
        assert "hashpartitioning(order_id" not in plan(report_df)
        assert_rows_equal(report_df, category_sales(model))

    skewed_model = Model.from_folder(spark, awkward_dir)
    assert save_to_catalog(skewed_model, "marketplace", 8, tables) == ["fact_orders"]
    assert_rows_equal(
        monthly_sales(read_from_catalog(spark, "marketplace")),
        monthly_sales(skewed_model),
    )
