import numpy as np
import pytest
from pyspark.sql import functions as F

from morrow.functions.dates import (
    format_date_key,
    is_in_period,
    to_local_date,
    next_business_day,
    previous_local_day,
    parse_publication_date,
)
from morrow.functions.numbers import (
    direction,
    finite_or_null,
    is_valid_price,
    pearson_corr,
    invalid_price_reason,
)
from morrow.functions.text import contains_phrase, tokens
from tests.support import INF, NAN, at, day


def evaluate_expression(spark, expression, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_publication_date_is_parsed_without_time_zone_conversion(spark):
    cases = {
        "2024-01-06T02:30:00+0000": day("2024-01-06"),
        "2024-01-06T23:30:00-0500": day("2024-01-06"),
        "2024-02-29T00:00:00+0930": day("2024-02-29"),
        "2023-02-29T00:00:00+0000": None,
        "2024-01-06T24:00:00+0000": None,
        "2024-01-06T02:30:60+0000": None,
        "2024-01-06T02:30:00Z": None,
        "2024-01-06T02:30:00+00:00": None,
        " 2024-01-06T02:30:00+0000": None,
        "2024-01-06T02:30:00+0000\n": None,
        "0000-01-06T02:30:00+0000": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, parse_publication_date("x"), "string", cases
    ) == list(cases.values())


def test_next_business_day_skips_weekends_but_not_holidays(spark):
    dates = map(
        day, ["2024-01-04", "2024-01-05", "2024-01-06", "2024-01-07", "2024-12-24"]
    )
    date_keys = evaluate_expression(
        spark, format_date_key(next_business_day("x")), "date", dates
    )
    assert date_keys == ["20240105", "20240108", "20240108", "20240108", "20241225"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_dates_respect_dst_in_any_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        at("2024-01-10T04:59:59"),
        at("2024-01-10T05:00:00"),
        at("2024-07-10T04:00:00"),
        at("2024-07-10T23:59"),
    ]
    previous_days = evaluate_expression(
        session, previous_local_day("x", "America/New_York"), "timestamp", timestamps
    )
    assert previous_days == [
        day("2024-01-08"),
        day("2024-01-09"),
        day("2024-07-09"),
        day("2024-07-09"),
    ]
    assert evaluate_expression(
        session, to_local_date("x"), "timestamp", timestamps
    ) == [ts.date() for ts in timestamps]


def test_period_bounds_are_inclusive(spark):
    dates = list(
        map(
            day,
            [
                "2024-12-31",
                "2025-01-01",
                "2025-02-28",
                "2025-12-01",
                "2025-12-31",
                "2026-01-01",
            ],
        )
    )
    assert evaluate_expression(spark, is_in_period("x", 2025), "date", dates) == [
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert evaluate_expression(spark, is_in_period("x", 2025, 12), "date", dates) == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert evaluate_expression(spark, is_in_period("x", 2025, 2), "date", dates) == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_detects_non_finite_values_and_invalid_prices(spark):
    values = [1.5, 0.0, -2.0, NAN, INF, -INF, None]
    assert evaluate_expression(spark, finite_or_null("x"), "double", values) == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, is_valid_price("x"), "double", values) == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]
    expected_reasons = [
        None,
        "zero",
        "negative",
        "missing",
        "infinite",
        "infinite",
        "missing",
    ]
    assert (
        evaluate_expression(spark, invalid_price_reason("x"), "double", values)
        == expected_reasons
    )


def test_direction_ignores_changes_within_tolerance(spark):
    values = [101.0, 100.0, 99.0, 100 + 1e-11, None]
    assert evaluate_expression(
        spark, direction(F.col("x"), F.lit(100.0)), "double", values
    ) == [1, 0, -1, 1, None]
    assert evaluate_expression(
        spark, direction(F.col("x"), F.lit(100.0), 1e-9), "double", values
    ) == [1, 0, -1, 0, None]


def test_pearson_uses_complete_pairs_and_is_null_for_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, None, 7.0), (4.0, 9.0, 0.1)],
        ["a", "b", "c"],
    )
    assert tuple(df.agg(pearson_corr("a", "b"), pearson_corr("b", "c")).first()) == (
        pytest.approx(0.998625, abs=1e-6),
        None,
    )


def test_tokens_strips_only_leading_and_trailing_ascii_punctuation(spark):
    texts = ["(Isn't) it--so?! ...", "a\xa0b “c” d\te\r\nf", ""]
    expected = [["Isn't", "it--so"], ["a\xa0b", "“c”", "d", "e", "f"], []]
    assert evaluate_expression(spark, tokens("x"), "string", texts) == expected


@pytest.mark.parametrize(
    ("phrase", "matching", "others"),
    [
        (
            "economy",
            ["ECONOMY", "economy's", "economy-wide", "_economy_"],
            ["microeconomy", "economyé", "economy2"],
        ),
        ("c++", ["C++ again", "(c++)"], ["cc", "c++x"]),
        ("Café au", ["CAFÉ AU lait"], ["cafe au", "café  au"]),
        ("", [], ["", "a  b"]),
    ],
)
def test_contains_phrase_matches_literal_whole_words(spark, phrase, matching, others):
    actual = evaluate_expression(
        spark, contains_phrase("x", F.lit(phrase)), "string", matching + others
    )
    assert actual == [True] * len(matching) + [False] * len(others)
