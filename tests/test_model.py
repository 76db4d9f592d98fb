"""Tests for the model's fact and dimension tables, using hand-computed expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from marketgrain import MissingInputError, RepeatedKeyError, StoredModel
from marketgrain.model import queries
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.star import BASE_VIEWS
from marketgrain.model.store import ModelWriter, store_tables
from tests.builders import (
    make_customer,
    item,
    make_model,
    order,
    make_geolocation,
    product,
    review,
    make_sources,
    translation,
    write_sources,
)
from tests.compare import assert_rows_equal


def test_built_tables_match_declared_schemas(spark):
    model = make_model(spark)
    for name, schema in MODEL_SCHEMAS.items():
        assert model[name].dtypes == list(schema.items())


def test_delivery_late_is_true_false_or_null(spark):
    orders = [
        order("at the estimate", arrived="2024-01-20", promised="2024-01-20"),
        order("a second after", arrived="2024-01-20 00:00:01", promised="2024-01-20"),
        order("no estimate", arrived="2024-01-09 12:00"),
        order("no arrival", promised="2024-01-20"),
        order("no purchase", bought=None, arrived="2024-01-21", promised="2024-01-20"),
        order(
            "canceled", "canceled", arrived="2024-01-11 12:00", promised="2024-01-11"
        ),
        order("capital", "Delivered", arrived="2024-01-12", promised="2024-01-11"),
    ]
    assert_rows_equal(
        make_model(spark, orders=orders).fact_orders.select(
            "order_id", "delivery_days", "delivery_late"
        ),
        [
            ("at the estimate", 10.0, False),
            ("a second after", 10 + 1 / 86400, True),
            ("no estimate", -0.5, False),
            ("no arrival", None, None),
            ("no purchase", None, True),
            ("canceled", 1.5, None),
            ("capital", 2.0, None),
        ],
    )


def test_item_category_falls_back_to_source_name_then_unknown(spark):
    model = make_model(
        spark,
        translation=[translation("a", "board_games"), translation("no_english", None)],
        products=[
            product("p1", "a"),
            product("p2", "no_english"),
            product("p3", "pc_gamer"),
            product("p4"),
        ],
        items=[
            item("o1", "10.10", f"p{n}", freight="0.20" if n == 1 else None)
            for n in range(1, 6)
        ],
    )
    assert_rows_equal(
        model.fact_order_items.select("category_english", "item_total_with_freight"),
        [
            ("Board Games", Decimal("10.30")),
            ("No English", None),
            ("Pc Gamer", None),
            ("Unknown", None),
            (None, None),
        ],
    )
    assert [row[0] for row in model.dim_category.collect()] == [
        "Board Games",
        "No English",
        "Pc Gamer",
        "Unknown",
    ]


def test_median_includes_duplicate_coordinates(spark):
    model = make_model(
        spark,
        geolocation=[
            make_geolocation("00409", latitude) for latitude in (1.0, 1.0, 3.0, 10.0)
        ]
        + [make_geolocation(None, 5.0, 5.0)],
        customers=[
            make_customer("c1", prefix="00409"),
            make_customer("c2", prefix="409"),
            make_customer("c3", prefix=None),
        ],
    )
    coordinates_df = model.dim_customers.select("customer_id", "latitude", "longitude")
    assert_rows_equal(
        coordinates_df, [("c1", 2.0, None), ("c2", None, None), ("c3", None, None)]
    )


def test_date_dimension_has_no_gaps(spark):
    orders = [
        order("o1", bought="2020-01-31 23:00"),
        order("o2", "canceled", "2020-03-01 01:00"),
    ]
    days = (
        make_model(spark, orders=[*orders, order("o3", bought=None)])
        .dim_date.orderBy("date")
        .collect()
    )
    assert len(days) == 31
    assert days[29] == (
        dt.date(2020, 2, 29),
        2020,
        "Q1",
        2,
        "February",
        "2020-02",
        202002,
    )


def test_order_has_one_row_per_known_category(spark):
    model = make_model(
        spark,
        orders=[order("o1", arrived="2024-01-12")],
        products=[product("p1", "a"), product("p2", "b")],
        items=[
            item("o1", 10),
            item("o1", 20),
            item("o1", None, "p2"),
            item("o1", 5, "gone"),
            item("orphan", 1),
        ],
        reviews=[
            review("o1", 1),
            review("o1", 2),
            review("o1", None),
            review("orphan", 5),
        ],
    )
    assert_rows_equal(
        model.fact_order_category,
        [
            ("o1", "A", 30.0, 0.0, 2, "delivered", 2.0, False, 1.5),
            ("o1", "B", 0.0, 0.0, 1, "delivered", 2.0, False, 1.5),
            ("orphan", "A", 1.0, 0.0, 1, None, None, None, 5.0),
        ],
    )


@pytest.mark.parametrize(
    ("query", "source", "row"),
    [
        (queries.dim_products, "translation", translation("unused", "x")),
        (queries.fact_orders, "customers", make_customer()),
        (queries.fact_order_items, "products", product()),
        (queries.fact_order_category, "orders", order("o1")),
    ],
)
def test_duplicate_lookup_key_raises_even_if_unused(
    spark, tmp_path, query, source, row
):
    with pytest.raises(RepeatedKeyError, match=f"{source}.{next(iter(row))}"):
        query(spark, write_sources(tmp_path, **{source: [row, row]}))


def test_stored_model_exposes_only_stored_tables_and_columns(spark, tmp_path):
    rows = {
        "orders": [order("o1")],
        "customers": [make_customer()],
        "items": [item("o1", 1)],
    }
    tables = [table for table, _ in BASE_VIEWS.values()]
    stored_model = store_tables(make_sources(spark, **rows), str(tmp_path), tables)
    for view in BASE_VIEWS:
        assert_rows_equal(stored_model[view], make_model(spark, **rows)[view])
    with pytest.raises(MissingInputError, match="stored without dim_date"):
        stored_model["dim_date"]
    assert "latitude" not in stored_model.dim_customers.columns


def test_rebuild_is_visible_only_after_commit(spark, tmp_path):
    def start_build(num_sellers):
        writer = ModelWriter(spark, str(tmp_path))
        writer.write("dim_sellers", spark.range(num_sellers))
        return writer

    first_writer = start_build(1)
    with pytest.raises(MissingInputError, match="No finished model"):
        StoredModel(spark, str(tmp_path))
    first_model = first_writer.finish()
    start_build(2)
    assert (
        first_model.dim_sellers.count()
        == StoredModel(spark, str(tmp_path)).dim_sellers.count()
        == 1
    )
    assert [
        start_build(num_sellers).finish().dim_sellers.count() for num_sellers in (3, 4)
    ] == [3, 4]
