"""Test data builders. All ids, names and review comments are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketgrain import Model, Sources
from marketgrain.sources.schemas import FILE_STEMS, INPUT_SCHEMAS, MONEY_TYPE

Rows = Iterable[Mapping[str, object]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}
VALUE_PARSERS = {"timestamp_ntz": dt.datetime.fromisoformat, MONEY_TYPE: Decimal}


def order(
    order_id,
    status="delivered",
    bought="2024-01-10",
    arrived=None,
    promised=None,
    customer="c1",
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": arrived,
        "order_estimated_delivery_date": promised,
    }


def update(update_id, changed_at, order_row, received=None) -> dict:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": received or changed_at,
        **order_row,
    }


def make_customer(customer_id="c1", unique_id="b1", state="KV", prefix="00409") -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": unique_id,
        "customer_state": state,
        "customer_zip_code_prefix": prefix,
    }


def item(order_id, price=None, product="p1", seller="s1", freight=None, line=1) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": line,
        "product_id": product,
        "seller_id": seller,
        "price": price,
        "freight_value": freight,
    }


def payment(
    order_id, value=None, payment_type="credit_card", installments=1, sequence_number=1
) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": sequence_number,
        "payment_type": payment_type,
        "payment_installments": installments,
        "payment_value": value,
    }


def review(
    order_id, score=None, review_id="r1", message=None, created=None, answered=None
) -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": message,
        "review_creation_date": created,
        "review_answer_timestamp": answered,
    }


def product(
    product_id="p1", category=None, measurements=(None, None, None, None)
) -> dict:
    columns = (
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    return {
        "product_id": product_id,
        "product_category_name": category,
        **dict(zip(columns, measurements)),
    }


def make_seller(seller_id="s1", state="KV", prefix="00409") -> dict:
    return {
        "seller_id": seller_id,
        "seller_state": state,
        "seller_zip_code_prefix": prefix,
    }


def make_geolocation(prefix, latitude=None, longitude=None) -> dict:
    return {
        "geolocation_zip_code_prefix": prefix,
        "geolocation_lat": latitude,
        "geolocation_lng": longitude,
    }


def translation(name, english_name) -> dict:
    return {
        "product_category_name": name,
        "product_category_name_english": english_name,
    }


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input's declared schema. Columns missing from a row are null."""
    rows, columns = list(rows), {}
    for column, data_type in INPUT_SCHEMAS[name].items():
        values = [row.get(column) for row in rows]
        if parse := VALUE_PARSERS.get(data_type):
            values = [None if value is None else parse(str(value)) for value in values]
        columns[column] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark: SparkSession, name: str, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows),
        ", ".join(map(" ".join, INPUT_SCHEMAS[name].items())),
    )


def make_sources(spark: SparkSession, **rows: Rows) -> Sources:
    """Build source tables from the given rows. Unspecified tables are empty."""
    return Sources(spark, lambda name: make_df(spark, name, rows.get(name, ())))


def make_model(spark: SparkSession, **rows: Rows) -> Model:
    return Model.derive(make_sources(spark, **rows))


def write_sources(folder: Path, **rows: Rows) -> str:
    """Write all inputs as Parquet under their default names, and return the folder."""
    folder.mkdir(exist_ok=True)
    for name, stem in FILE_STEMS.items():
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), folder / f"{stem}.parquet"
        )
    return str(folder)


def generate_dirty_marketplace(seed: int = 5) -> dict[str, list[dict]]:
    """Generate a random marketplace dataset with frequent data quality issues.

    Includes nulls in all optional columns, orphaned foreign keys, duplicates, skewed keys, ties, NaN, microsecond
    timestamps, timestamps in a daylight-saving gap, and strings that are empty or look like null markers.
    """
    rng = random.Random(seed)

    def pick_or_null(*choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    def skewed_key(id_prefix, count):
        return f"{id_prefix}{0 if rng.random() < 0.3 else rng.randrange(count + count // 8)}"

    def random_timestamp():
        timestamp = dt.datetime(2023, 1, 1) + dt.timedelta(
            microseconds=rng.randrange(650 * 86_400_000_000)
        )
        edge_cases = [
            dt.datetime(2024, 3, 10, 2, 30),
            dt.datetime(2024, 6, 30, 23, 59, 59),
            dt.datetime(2024, 7, 1),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.1 else timestamp

    def random_amount():
        return pick_or_null(
            "0.00",
            "10.00",
            "10.00",
            f"{rng.randrange(20_000) / 100:.2f}",
            "12345678.91",
        )

    def random_order(order_id):
        purchased_at = random_timestamp()
        due_at = purchased_at + dt.timedelta(days=10)
        delivered_at = due_at + dt.timedelta(
            seconds=rng.choice([0, 1, rng.randrange(-1_000_000, 500_000)])
        )
        status = pick_or_null(
            *["delivered"] * 6, "shipped", "canceled", "Delivered", "delivered ", ""
        )
        return {
            **order(
                order_id,
                status,
                pick_or_null(purchased_at),
                pick_or_null(delivered_at),
                pick_or_null(due_at),
                pick_or_null(skewed_key("c", 120)),
            ),
            "order_approved_at": pick_or_null(
                purchased_at + dt.timedelta(hours=rng.randrange(-2, 30))
            ),
            "order_delivered_carrier_date": pick_or_null(
                purchased_at + dt.timedelta(hours=rng.randrange(-9, 99))
            ),
        }

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    states = ("KV", "KV", "ZR", "TL", "NA", "", "é")
    prefixes = ("00409", "00409", "409", "11111", "22222", "33333", "", "99999")
    categories = {
        "a": "camping_gear",
        "b": " Camping_GEAR\t",
        "c": "board_games",
        "d": "3d_print-parts",
        "e": None,
    }
    categories |= {
        "f": "desk_lamps",
        "g": "none",
        "h": "_",
        "i": 'l\'été, "x"\ny',
        "unused": "kites",
    }
    comments = (
        "",
        " ",
        "NA",
        'a, "b" \\ c',
        "two\r\nlines\nmore\r",
        "😀 naïve ",
        "x" * 30_000,
    )
    orders = [
        order("o0", "delivered", "2024-03-10 02:30", "2024-04-01", "2024-03-20", "c0")
    ]
    orders += [random_order(f"o{n}") for n in range(1, 240)]
    delivery_times = {
        row["order_id"]: row["order_delivered_customer_date"] for row in orders[1:]
    }

    def random_review():
        order_id = skewed_key("o", 240)
        delay = dt.timedelta(
            days=rng.choice([0, 3, 30]), seconds=rng.choice([-1, 0, 1])
        )
        answered_at = (delivery_times.get(order_id) or dt.datetime(2024, 4, 1)) + delay
        return review(
            order_id,
            pick_or_null(1, 2, 3, 4, 5),
            skewed_key("r", 900),
            pick_or_null(*comments),
            pick_or_null(random_timestamp()),
            pick_or_null(answered_at),
        )

    def random_update(update_id):
        changed_at = dt.datetime(2024, 3, rng.randrange(5, 12), 2, 30)
        delay = dt.timedelta(days=rng.choice([0, 7, 20]), microseconds=rng.randrange(2))
        return update(
            update_id,
            changed_at,
            random_order(skewed_key("o", 240)),
            changed_at + delay,
        )

    def random_csv_record(
        record_id, sources=("orders", "items", "reviews", "customers", "Orders")
    ):
        fields = (
            "",
            "NA",
            '"NULL"',
            " x ",
            "00409",
            "-7",
            '"12,90"',
            "1st",
            '"a ""b"",\r\nc\\"',
            "9" * 20,
        )
        fields += (
            "2024-03-10 02:30:00",
            "2024-02-30 00:00:00",
            '"2023-01-01 23:59:59"',
        )
        text = ",".join(rng.choices(fields, k=rng.randrange(1, 10)))
        source = rng.choice(sources)
        return {"record_id": record_id, "source_name": source, "record_text": text}

    def random_coordinate():
        return pick_or_null(float("nan"), 0.0, rng.uniform(-30, 5), rng.uniform(-30, 5))

    return {
        "orders": orders,
        "customers": [make_customer("c0")]
        + [
            make_customer(
                f"c{n}",
                pick_or_null(skewed_key("b", 90)),
                pick_or_null(*states),
                pick_or_null(*prefixes),
            )
            for n in range(1, 120)
        ],
        "items": with_duplicates(
            [
                item(
                    skewed_key("o", 240),
                    random_amount(),
                    pick_or_null(skewed_key("p", 40)),
                    pick_or_null(skewed_key("s", 10)),
                    random_amount(),
                    rng.randrange(3),
                )
                | {
                    "shipping_limit_date": pick_or_null(
                        random_timestamp() + dt.timedelta(days=40)
                    )
                }
                for _ in range(600)
            ]
        ),
        "payments": with_duplicates(
            [
                payment(
                    skewed_key("o", 240),
                    random_amount(),
                    pick_or_null("voucher", "credit_card", "None", ""),
                    pick_or_null(0, 1, 2, 7),
                )
                for _ in range(350)
            ]
        ),
        "reviews": with_duplicates([random_review() for _ in range(350)]),
        "products": [
            product(
                f"p{n}",
                pick_or_null(*list(categories)[:-1], "un_translated"),
                [pick_or_null(0, 5, 40, 900) for _ in range(4)],
            )
            for n in range(40)
        ],
        "sellers": [
            make_seller(f"s{n}", pick_or_null(*states), pick_or_null(*prefixes))
            for n in range(10)
        ],
        "geolocation": with_duplicates(
            [
                make_geolocation(
                    pick_or_null(*prefixes[:4], ""),
                    random_coordinate(),
                    random_coordinate(),
                )
                for _ in range(90)
            ]
        )
        + [
            make_geolocation("22222", float("nan"), 3.0),
            make_geolocation("33333", 1.0, None),
        ],
        "translation": [
            translation(name, english_name) for name, english_name in categories.items()
        ],
        "order_updates": with_duplicates(
            [random_update(update_id) for update_id in range(150)]
        ),
        "csv_records": [random_csv_record(record_id) for record_id in range(400)],
        "csv_extra_records": [
            random_csv_record(n, ("payments", "products", "geolocation", "items"))
            for n in range(400)
        ],
    }
