"""Tests for column expressions against known values. All malformed text is synthetic."""

import csv
import datetime as dt
import io
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketgrain.functions.geo import EARTH_RADIUS_KM, great_circle_km
from marketgrain.functions.numbers import safe_divide, round_half_away
from marketgrain.functions.parsing import (
    MISSING_MARKERS,
    parse_field,
    plain_notation,
    split_record,
    unquote,
)
from marketgrain.functions.text import display_label, words
from marketgrain.functions.times import (
    calendar_parts,
    elapsed_days,
    to_year_month,
    get_month_bounds,
    timestamp_ntz_literal,
)
from marketgrain.session import temporary_options


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_display_label_capitalises_after_any_non_letter(spark):
    names = [
        "3d_print-parts",
        "\tyarn_and_thread_",
        "picture__frames",
        "children's",
        "USB_cables",
        "órvel_dunã",
    ]
    names += ["", "_", "\u00a0x\u2003", "a\nb\n"]
    assert apply(spark, display_label, [*names, None]) == [
        *(n.replace("_", " ").strip().title() for n in names),
        None,
    ]


def test_words_ignore_case_and_punctuation(spark):
    assert apply(spark, words, ["Straße, NAÏVE!\r\n😀x2", " "]) == [
        ["strasse", "naïve", "😀", "x2"],
        [],
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "string",
            {
                "00409": "00409",
                " NA": " NA",
                "na": "na",
                " ": " ",
                "": None,
                **dict.fromkeys(MISSING_MARKERS),
            },
        ),
        (
            "int",
            {
                "007": 7,
                "-3": -3,
                "40.0": 40,
                "4.5": None,
                "4/5": None,
                "1st": None,
                "3000000000": None,
            },
        ),
        (
            "decimal(18,2)",
            {
                "166.8": Decimal("166.80"),
                "12,90": None,
                "9" * 17: None,
                "NaN": None,
                "1.#IND": None,
            },
        ),
        ("double", {"-1.5E-7": -1.5e-7, "NaN": None, "nan": None, "north": None}),
        (
            "boolean",
            {
                "1": True,
                "0": False,
                "true": True,
                "False": False,
                "2": None,
                "yes": None,
                "": None,
            },
        ),
        ("date", {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None}),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
                "2024-03-10 02:30:00.000001": dt.datetime(2024, 3, 10, 2, 30, 0, 1),
                **dict.fromkeys(
                    [
                        "2024-02-30 00:00:00",
                        "2024-01-01 24:00:00",
                        "0000-01-01 00:00:00",
                        "2024",
                        "now",
                    ]
                ),
            },
        ),
    ],
)
@pytest.mark.usefixtures("daylight_saving")
def test_parse_field_returns_typed_value_or_null(spark, data_type, cases):
    assert apply(spark, lambda text: parse_field(text, data_type), cases) == list(
        cases.values()
    )


def test_split_record_round_trips_csv_writer_output(spark):
    # Fuzz with characters that commonly break CSV parsers.
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "😀",
        "\x00",
        "\ufeff",
        "\uffff",
    ]
    rows = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(2000)
    ]
    rows.append(['x",' * 50_000, "end"])
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        records.append(buffer.getvalue()[:-2])
    assert (
        apply(spark, lambda text: F.transform(split_record(text), unquote), records)
        == rows
    )


def test_large_amounts_are_formatted_without_scientific_notation(spark):
    formatted = apply(
        spark, plain_notation, [13221498.11, -2e7, 0.5, 1e300, None], "double"
    )
    assert formatted == ["13221498.11", "-20000000.0", "0.5", "1.0E300", None]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [201 / 200, -1.005, math.nextafter(4.125, 0), 4.1249999, None]
    assert apply(spark, round_half_away, values, "double") == [
        1.01,
        -1.01,
        4.13,
        4.12,
        None,
    ]


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert apply(
        spark, lambda divisor: safe_divide(F.lit(3), divisor), [2, 0, None], "int"
    ) == [1.5, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    with temporary_options(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate_column(
                spark,
                elapsed_days(
                    timestamp_ntz_literal("2024-03-10 02:30"),
                    timestamp_ntz_literal("2024-03-08 14:30"),
                ),
            )
            == -1.5
        )
        # Pacific/Kiritimati skipped 1994-12-31 entirely.
        assert (
            evaluate_column(
                spark, to_year_month(timestamp_ntz_literal("1994-12-31 12:00"))
            )
            == "1994-12"
        )
        parts = calendar_parts(F.lit(dt.date(1994, 12, 31))).values()
        assert tuple(evaluate_column(spark, F.struct(*parts))) == (
            1994,
            "Q4",
            12,
            "December",
            "1994-12",
            199412,
        )


def test_get_month_bounds():
    assert get_month_bounds("2023-12") == (dt.date(2023, 12, 1), dt.date(2024, 1, 1))
    assert get_month_bounds("2024-02")[1] == dt.date(2024, 3, 1)
    with pytest.raises(ValueError):
        get_month_bounds("2024-13")


def test_great_circle_distances(spark):
    def compute_distance_km(*coordinates):
        return evaluate_column(
            spark,
            great_circle_km(*[F.lit(value).cast("double") for value in coordinates]),
        )

    assert compute_distance_km(-23.5, -46.6, -23.5, -46.6) == 0
    assert compute_distance_km(0, 179.5, 0, -179.5) == pytest.approx(
        math.radians(EARTH_RADIUS_KM)
    )
    assert compute_distance_km(10, 20, -10, -160) == pytest.approx(
        math.pi * EARTH_RADIUS_KM
    )
    assert (
        compute_distance_km(None, 0, 0, 0) is None
        and compute_distance_km(math.inf, 0, 0, 0) is None
    )
