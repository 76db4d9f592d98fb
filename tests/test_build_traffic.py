"""Tests that model builds limit shuffle volume and that the bucketed layout does not change results."""

import pytest

from marketgrain import Model, SourceFolder, Sources, build_model
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.store import ModelWriter, store_tables
from marketgrain.operators import medians
from marketgrain.quality.audit import audit
from marketgrain.quality.relationships import relationship_checks
from marketgrain.session import temporary_options
from marketgrain.sources.scratch import materialize
from tests.builders import make_df, order
from tests.compare import assert_rows_equal
from tests.test_physical_plans import NO_BROADCAST_CONF, plan, count_shuffled_rows


def test_build_shuffles_each_fact_table_by_order_id_at_most_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans, original_write = {}, ModelWriter.write

    def write_spy(writer, name, table, *args):
        plans[name] = plan(table)
        return original_write(writer, name, table, *args)

    monkeypatch.setattr(ModelWriter, "write", write_spy)
    monkeypatch.setattr("marketgrain.model.store.plan_buckets", lambda _: 3)
    with temporary_options(spark, NO_BROADCAST_CONF):
        stored_model = build_model(
            spark, SourceFolder(awkward_dir), str(tmp_path / "today's model"), csv=False
        )

    fact_tables = [name for name in MODEL_SCHEMAS if name.startswith("fact_")]
    assert {
        name: plans[name].count("hashpartitioning(order_id") for name in fact_tables
    } == {
        **dict.fromkeys(
            ["fact_orders", "fact_order_items", "fact_payments", "fact_reviews"], 1
        ),
        **dict.fromkeys(["fact_reviews_by_order", "fact_order_category"], 0),
    }
    sources = Sources.from_folder(spark, awkward_dir)
    for name in fact_tables:
        expected = Model.derive(sources)[name].collect()
        assert_rows_equal(stored_model[name], expected)
        assert_rows_equal(stored_model.by_order()[name], expected)
    assert_rows_equal(stored_model["relationship_checks"], relationship_checks(sources))
    assert not spark.sql("SHOW TABLES IN default LIKE 'marketgrain*'").collect()


@pytest.mark.parametrize(
    "order_id, buckets", [("string(id)", 8), ("string(if(id % 2 = 0, 0, id))", None)]
)
def test_bucket_count_scales_with_fact_rows_unless_order_id_is_skewed(
    spark, tmp_path, monkeypatch, order_id, buckets
):
    monkeypatch.setattr("marketgrain.model.buckets.MAX_BUCKET_ROWS", 500)
    payments_df = spark.range(3999).selectExpr(
        f"{order_id} AS order_id", "id AS payment_sequential"
    )
    sources = Sources.from_frames(
        spark,
        {"orders": make_df(spark, "orders", [order("0")]), "payments": payments_df},
    )
    stored_model = store_tables(sources, str(tmp_path), ["fact_payments"])
    assert stored_model.tables.entries["fact_payments"]["buckets"] == buckets
    assert_rows_equal(stored_model.by_order().fact_payments, payments_df)


def test_audit_shuffles_table_with_many_duplicates_once(spark):
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id % 3000 AS number", "string(id % 3000) AS rows"
    )
    with temporary_options(spark, NO_BROADCAST_CONF):
        audit_df = audit({"table": df})
        assert_rows_equal(audit_df, [("table", 4000, 2, 1000, 0, "", "")])
    assert count_shuffled_rows(audit_df) < 3100


def test_exact_medians_runs_extra_histogram_pass_only_for_skewed_group(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(medians, "materialize", materialize_spy)
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 100, id div 5, -1) AS key", "100 + id / 1e9 AS value"
    )
    medians_df = medians.exact_medians(
        skewed_df, "key", {"median": "value"}, max_candidates=50
    )
    assert_rows_equal(
        medians_df,
        [
            (-1, 100 + 549.5 / 1e9),
            *[(key, 100 + (5 * key + 2) / 1e9) for key in range(20)],
        ],
    )
    assert [df.count() for df in materialized_dfs] == [21, 1]
