"""Small test feeds consisting mostly of edge cases. All rows are synthetic, and malformed rows are intentional."""

import json
from datetime import timedelta
from pathlib import Path

import pandas as pd

from tests.support import (
    FETCHED_AT,
    INF,
    NAN,
    make_response_body,
    make_article,
    at,
    make_bar,
    day,
    write_feeds,
    make_nightly_bars,
    make_observation,
    page,
    random_walk,
    weekdays,
)

LATE_FETCHED_AT = at("2026-06-20")

LEXICON = [
    ("good", "valence", 1.9),
    ("bad", "valence", -2.5),
    ("élan", "valence", 1.1),
    ("meh", "valence", 0.0),
    ("", "valence", 3.0),
    ("very", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negation", 0.0),
    ("isn't", "negation", 0.0),
    ("but", "contrast", 0.0),
]

TEXTS = [
    "",
    "  \t\r\n",
    "!!! ???",
    "The economy is good.",
    "ECONOMY VERY GOOD!!!!!",
    "The economy's ÉLAN isn't very BAD?? but barely good",
    'A "good", (bad) \\ microeconomy,\r\nnot\tnot good',
    "good\xa0bad — “good” 📉 R&D & interest rates",
    "meh but but good; interest  rates, c++ and café",
    "not one two three good " * 1500 + "bad economy",
    "\\N",
]


def write_edge_case_feeds(folder: Path) -> str:
    return write_feeds(
        folder,
        price_bars=_price_bars(),
        index_bars=_index_bars(),
        core_observations=_core_observations(),
        macro_observations=_macro_observations(),
        collection_runs=_collection_runs(),
        news_pages=_news_pages(),
        news_articles=_news_articles(),
        sentiment_lexicon=LEXICON,
        sentiment_history=_sentiment_history(),
        forecast_archive=_forecast_archive(),
    )


def _price_bars() -> list:
    return [
        *make_nightly_bars("LONG", "2022-11-01", random_walk(1, 950)),
        *make_nightly_bars("exactly 829", "2023-02-01", random_walk(2, 829).round(1)),
        *make_nightly_bars('Ü,"514"/=', "2024-06-03", random_walk(3, 514, start=1e-3))
        * 2,
        *make_nightly_bars("513", "2024-06-03", random_walk(4, 513, start=1e5)),
        *make_nightly_bars("FLAT", "2024-12-02", [7.1] * 300),
        *make_nightly_bars("", "2005-12-20", random_walk(5, 40)),
        *(
            row
            for num_rows in range(1, 6)
            for row in make_nightly_bars(
                f"{num_rows} rows", "2025-03-03", random_walk(6, num_rows)
            )
        ),
        *make_nightly_bars("UNUSABLE", "2025-03-03", [NAN, INF, -INF, 0, -1]),
        make_bar("UNUSABLE", "2025-03-10", None),
        make_bar("LONG", "2025-03-08", 90.0),
        *(
            make_bar("LONG", "2025-03-10", close, LATE_FETCHED_AT)
            for close in (91.0, 92.0, NAN)
        ),
        make_bar("LONG", "2025-03-11", 0.0, LATE_FETCHED_AT),
    ]


def _index_bars() -> list:
    return [
        *make_nightly_bars("sp500", "2022-12-01", random_walk(7, 900)),
        *make_nightly_bars("vix", "2023-06-01", random_walk(8, 700))[::3],
        make_bar("sp500", "2025-03-10", 1.0, LATE_FETCHED_AT),
        make_bar("dxy", "2025-03-10", 5.0, LATE_FETCHED_AT),
        make_bar("VIX", "2025-03-10", 5.0),
    ]


def _make_monthly_observations(series: str, start_date: str, values) -> list:
    months = pd.date_range(start_date, periods=len(values), freq="MS").date
    return [
        make_observation(series, month, value, at(str(month)) + timedelta(days=45))
        for month, value in zip(months, values)
    ]


def _core_observations() -> list:
    daily_observations = [
        make_observation(series, date, value - 100)
        for seed, series in enumerate(
            ("dxy", "real_yield_10y", "breakeven_10y", "wti_oil")
        )
        for date, value in zip(weekdays("2022-12-01", 880), random_walk(10 + seed, 880))
    ]
    cpi = _make_monthly_observations("cpi", "2021-01-01", random_walk(9, 62))
    return [
        *daily_observations,
        *(
            make_observation("dxy", "2025-03-10", value, LATE_FETCHED_AT)
            for value in (None, NAN, INF)
        ),
        make_observation("dxy", "2025-03-09", 55.0),
        make_observation("sp500", "2025-03-12", 1.0, LATE_FETCHED_AT),
        make_observation("cpi_yoy", "2025-03-12", 1.0, LATE_FETCHED_AT),
        make_observation("fed_funds", "2023-02-06", 0.0),
        make_observation("fed_funds", "2024-09-02", -0.25),
        *cpi[:30],
        *cpi[32:],
        make_observation("cpi", "2026-03-01", 130.0, LATE_FETCHED_AT),
        *_make_monthly_observations(
            "m2", "2021-11-01", [5.0, 6.0, 0.0, None, -2.0, *random_walk(14, 15)]
        ),
    ]


def _macro_observations() -> list:
    return [
        *_make_monthly_observations("steady", "2019-01-01", random_walk(15, 88)) * 2,
        *_make_monthly_observations("twin", "2019-01-01", random_walk(15, 88)),
        *_make_monthly_observations("constant", "2019-01-01", [3.0] * 88),
        *_make_monthly_observations("empty", "2024-01-01", [None, NAN, INF]),
        *_make_monthly_observations(
            "old", "2004-08-01", [1.0, 2.0, 3.0, None, 0.0, *range(1, 16)]
        ),
        *(
            make_observation("gappy", "2020-01-15", value, at("2020-01-31T23:59:59"))
            for value in (1.0, -4.0)
        ),
        make_observation("gappy", "2020-01-15", 2.0, at("2020-02-01")),
        make_observation("gappy", "2020-01-20", None, at("2020-02-01")),
        make_observation("gappy", "2019-12-31", 9.0, at("2020-05-01")),
        make_observation("gappy", "2021-06-30", 0.0, at("2021-06-01")),
    ]


def _collection_runs() -> list:
    topics = ["r&d", "&", "", "Interest Rates", "c++", "CAFÉ", "economy's"]
    return [
        (1, "economy", day("2026-01-01"), day("2026-04-30"), FETCHED_AT),
        (2, "economy", day("2026-01-20"), day("2026-03-05"), FETCHED_AT),
        (3, "economy", day("2024-01-20"), day("2024-01-10"), FETCHED_AT),
        (4, "economy", day("2023-12-31"), None, at("2024-03-01T04:59:59")),
        (5, "economy", day("2024-05-31"), None, at("2024-07-02T04:00:00")),
        *(
            (10 + n, topic, day("2024-01-06"), day("2024-02-29"), FETCHED_AT)
            for n, topic in enumerate(topics)
        ),
    ]


def _news_pages() -> list:
    valid_body = make_response_body("very good", None, "")
    malformed_docs = [
        None,
        7,
        {
            "headline": {"main": "é\n"},
            "tags": ["a", None],
            "abstract": "bad",
            "pub_date": None,
        },
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        valid_body[:-3],
        f"{valid_body} x",
        valid_body * 2,
        "{}",
        '{"response": {"docs": 1}}',
    ]
    return [
        *[page(1, "2026-01", page_number, valid_body) for page_number in range(-1, 7)]
        * 2,
        page(1, "2026-02", 0, json.dumps({"response": {"docs": malformed_docs}})),
        page(
            1,
            "2026-02",
            1,
            make_response_body("bad", pub_date="2026-03-14T23:00:00-0500"),
        ),
        page(1, "2026-02", 2, valid_body, status=500),
        page(1, "2026-02", 3, None, status=429),
        page(1, "2026-03", 0, valid_body),
        page(1, "2026-03", 1, None, status=429, topic="jobs"),
        page(1, "2026-04", 0, valid_body),
        page(
            6,
            "2026-03",
            0,
            make_response_body(*TEXTS, pub_date="2026-03-10T00:00:00+0930"),
            fetched=LATE_FETCHED_AT,
        ),
        page(6, "2026-03", 2, valid_body),
        page(6, "2026-04", 5, None, status=429),
        page(
            7,
            "2026-03",
            0,
            make_response_body("good", pub_date="2026-03-09T10:00:00+0000"),
            topic="Economy",
        ),
        *(page(20 + n, "2026-03", 0, body) for n, body in enumerate(malformed_bodies)),
    ]


def _news_articles() -> list:
    invalid_dates = [
        None,
        "",
        "2024-02-30T10:00:00+0000",
        "2024-01-08T25:00:00+0000",
        "2024-01-08T10:00:00+0000\n",
        "2024-01-",
    ]
    return [
        *[
            make_article(f"text{n}", text, f"2024-01-{5 + n:02}T23:30:00-0500")
            for n, text in enumerate(TEXTS)
        ]
        * 2,
        *(
            make_article(f"date{n}", "good economy", date, shard_id=2, tags=[])
            for n, date in enumerate(invalid_dates)
        ),
        make_article("none", None, None, shard_id=3, headline_main=""),
        make_article(
            "text3",
            "bad",
            "2025-02-03T10:00:00+0000",
            shard_id=3,
            fetched_at=LATE_FETCHED_AT,
        ),
        make_article("text4", None, shard_id=3, fetched_at=LATE_FETCHED_AT),
        make_article(
            "",
            "good",
            topic="r&d/é",
            shard_id=-4,
            headline_main=" x ",
            tags=["b", "", None, 'a,"\n'],
        ),
        make_article("prompt", "good", topic="", fetched_at=at("2024-01-09T23:59:59")),
        make_article("tardy", "bad", topic="", fetched_at=at("2024-01-10T00:00:00")),
    ]


def _sentiment_history() -> list:
    days = pd.date_range("2023-01-07", "2026-03-13", freq="3D").date
    return [
        *(
            ("economy", date, (value - 100) / 100)
            for date, value in zip(days, random_walk(16, len(days)))
        ),
        *(
            ("economy", day(date), value)
            for date, value in (("2023-01-09", NAN), ("2023-01-11", None))
        ),
        *(("calm", date, 0.0) for date in days[200:260]),
    ]


def _forecast_archive() -> list:
    days = weekdays("2025-11-20", 40)
    prices = random_walk(17, 40)
    base_forecasts = [
        ("LONG", model, date, price * (1 + bias * (n % 3 - 1)), price, FETCHED_AT)
        for model, bias in (
            ("old_news", 0.01),
            ("old_plain", 0.02),
            ("old_curve", 0.02),
        )
        for n, (date, price) in enumerate(zip(days, prices))
    ]
    predicted_actual_pairs = [
        (None, 5.0),
        (5.0, None),
        (NAN, 5.0),
        (5.0, 0.0),
        (INF, 5.0),
        (5.0, -5.0),
        (5.0, 5.0),
        (5.0, 5.0),
    ]
    standalone_forecasts = [
        ("LONG", "2025-03-09", NAN),
        ("LONG", "2020-01-01", None),
        ("LONG", "2030-01-01", None),
    ]
    standalone_forecasts += [
        ("LONG", "2025-03-10", None),
        ("LONG", "2025-03-11", INF),
        ("UNKNOWN", "2025-03-10", None),
    ]
    return [
        *base_forecasts * 2,
        *(
            ("LONG", "old_news", date, *pair, LATE_FETCHED_AT)
            for date, pair in zip(days[8:], predicted_actual_pairs)
        ),
        *(
            (
                symbol,
                "old_news",
                day(date),
                9.0,
                actual,
                LATE_FETCHED_AT + timedelta(n + 1),
            )
            for n, (symbol, date, actual) in enumerate(standalone_forecasts)
        ),
        *(
            ("FLAT", "old_curve", date, 7.0, 7.1, FETCHED_AT)
            for date in weekdays("2024-12-02", 30)
        ),
        ("UNKNOWN", "old_plain", day("2025-03-10"), None, None, FETCHED_AT),
    ]
