"""Unit tests for column functions. The malformed strings are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType

from tests.support import make_df
from tillhouse.functions.money import average_price, price_tier
from tillhouse.functions.parsing import parse_price, parse_insert_value
from tillhouse.functions.text import fold, normalize_spelling
from tillhouse.schema import STATUSES


def assert_maps(spark, column_fn, expected, input_type="string"):
    df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_parse_price_strips_currency_formatting(spark):
    prices = {
        '"₹3,995.00"': 3995,
        "₹1,23,456": 123456,
        "₹ 12": 12,
        '\t"₹5"\xa0': 5,
        "-7": -7,
        "1e3": 1000,
        "5.": 5,
        ".5": 0.5,
    }
    assert_maps(spark, parse_price, prices)


def test_parse_price_returns_zero_for_invalid_input(spark):
    invalid_prices = [
        None,
        "",
        "₹",
        "Rs. 5",
        "$5",
        "1 2",
        "12d",
        "0x1p3",
        "inf",
        "nan",
        "1_000",
        "٣",
        ".",
        "1e",
        "9" * 50_000 + "x",
    ]
    assert_maps(spark, parse_price, dict.fromkeys(invalid_prices, 0))


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {" +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "7": 7},
            ["2147483648", "7.0", "\t7", "7\n", "1e2"],
        ),
        (
            DecimalType(5, 2),
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "999.994" + "9" * 50: Decimal("999.99"),
            },
            ["999.995", "5.", ".5", "1e1", "1,0", "9" * 50],
        ),
        (
            DateType(),
            {" 2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-4-1", "2025", "2025-04-01T10", "0000-01-01"],
        ),
        (
            BooleanType(),
            {"tRuE": True, " 1": True, "0": False, "FALSE": False},
            ["yes", "t", "2"],
        ),
    ],
)
def test_insert_values_are_parsed_strictly(spark, data_type, readable, unreadable):
    assert_maps(
        spark,
        lambda col: parse_insert_value(col, data_type),
        readable | dict.fromkeys([*unreadable, "", " ", None]),
    )


def test_fold_normalizes_only_case_and_accents(spark):
    expected = {
        "DÉCOR ": "decor ",
        "De\N{COMBINING ACUTE ACCENT}cor": "decor",
        "A.b@C": "a.b@c",
        "Ấ": "a",
        "किताब": "किताब",
        None: None,
    }
    assert_maps(spark, fold, expected)


def test_status_is_normalized_to_canonical_spelling(spark):
    assert_maps(
        spark,
        lambda col: normalize_spelling(col, STATUSES),
        {"SHÍPPED": "Shipped", "pending ": "pending ", None: None},
    )


def test_mid_range_price_tier_bounds_are_inclusive(spark):
    tiers = {
        "999.99": "Budget",
        "1000.00": "Mid-Range",
        "3000.00": "Mid-Range",
        "3000.01": "Premium",
    }
    assert_maps(
        spark,
        price_tier,
        {Decimal(price): tier for price, tier in tiers.items()} | {None: "Premium"},
        "decimal(10,2)",
    )


def test_average_price_rounds_half_away_from_zero(spark):
    prices = make_df(
        spark,
        "price decimal(10,2)",
        [(Decimal("1024.07"),)] + [(Decimal("1024.00"),)] * 31,
    )
    assert prices.agg(average_price(F.col("price"))).first()[0] == Decimal(
        "1024.002188"
    )
