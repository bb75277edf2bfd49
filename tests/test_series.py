"""Tests for time series operators, calendars and joins against pandas and hand-computed results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from morrow.operators.accuracy import accuracy
from morrow.operators.calendars import (
    expand_to_daily,
    split_ranges_by_month,
    yearly_change,
)
from morrow.operators.joins import asof_join, join_signal_with_fallback
from morrow.operators.series import (
    FORECASTS,
    TRADING_DAYS,
    add_lags,
    take_last_n_rows,
    prefilter_recent_rows,
)
from morrow.operators.walk_forward import (
    is_origin,
    mark_origins,
    pack_windows,
    filter_by_min_history,
    explode_to_windows,
)
from morrow.settings import WalkForward
from morrow.sources.landed import SCHEMAS
from tests.support import (
    create_closes_df,
    day,
    make_observation,
    to_sorted_tuples,
    weekdays,
)

SERIES_SCHEMA = "ticker string, trade_date date, price double"
fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def series(span_days: int, values=st.none() | st.integers(-5, 5).map(float)):
    dates = st.integers(0, span_days).map(
        lambda offset: day("2020-01-01") + timedelta(offset)
    )
    points = st.dictionaries(
        st.tuples(st.sampled_from("AB"), dates), values, min_size=12, max_size=60
    )
    return points.map(lambda rows: [(*key, value) for key, value in rows.items()])


@fast_hypothesis_settings
@given(series(200))
def test_window_expressions_match_pandas(spark, rows):
    pdf = pd.DataFrame(sorted(rows), columns=["ticker", "trade_date", "price"]).astype(
        {"price": float}
    )
    prices = pdf.groupby("ticker").price
    cases = [
        (TRADING_DAYS.index(), prices.cumcount()),
        (TRADING_DAYS.filled("price"), prices.ffill()),
        (TRADING_DAYS.lead("price"), prices.shift(-1)),
        (F.col("price_lag_2"), prices.shift(2)),
        (
            TRADING_DAYS.rolling_mean("price", 4, min_values=2),
            prices.rolling(4, min_periods=2).mean(),
        ),
        (TRADING_DAYS.direction("price"), np.sign(prices.diff())),
        (
            TRADING_DAYS.percent_change("price", 2),
            100 * (pdf.price / prices.shift(2).replace(0, np.nan) - 1),
        ),
        (TRADING_DAYS.among_first(3), prices.cumcount() < 3),
        (TRADING_DAYS.among_last(3), prices.cumcount(ascending=False) < 3),
        (TRADING_DAYS.every_nth(2), prices.cumcount() % 2 == 0),
    ]
    lagged = add_lags(
        spark.createDataFrame(rows, SERIES_SCHEMA), TRADING_DAYS, {"price": (1, 2)}
    )
    actual = lagged.withColumns(
        {f"c{n}": column.cast("double") for n, (column, _) in enumerate(cases)}
    )
    actual = actual.toArrow().to_pandas().sort_values(TRADING_DAYS.columns)
    for n, (_, expected) in enumerate(cases):
        np.testing.assert_allclose(actual[f"c{n}"], expected.astype(float), atol=1e-12)


@fast_hypothesis_settings
@given(series(1200))
def test_yearly_change_matches_pandas(spark, rows):
    actual = yearly_change(
        spark.createDataFrame(
            [make_observation(*row) for row in rows], SCHEMAS["macro_observations"]
        )
    )
    for series_id, result in (
        actual.toArrow().to_pandas().sort_values("month_end").groupby("series_id")
    ):
        values = pd.Series(
            {pd.Timestamp(d): v for key, d, v in rows if key == series_id}, dtype=float
        ).sort_index()
        monthly = values.resample("ME").last().ffill()
        expected = (100 * (monthly / monthly.shift(12).replace(0, np.nan) - 1)).shift(1)
        assert list(result.month_end) == list(expected.index.date)
        np.testing.assert_allclose(result.yoy_lagged, expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
@settings(fast_hypothesis_settings, max_examples=3)
@given(series(30), series(30))
def test_asof_join_matches_brute_force_search(
    spark, forward, strict, left_rows, right_rows
):
    left = spark.createDataFrame(
        [row[:2] for row in left_rows] * 2 + [("C", day("2020-01-05"))],
        "ticker string, due date",
    )
    right = spark.createDataFrame(right_rows, SERIES_SCHEMA)
    rows = to_sorted_tuples(
        asof_join(left, right, TRADING_DAYS, "due", forward=forward, strict=strict)
    )
    assert len(rows) == 2 * len(left_rows) + 1
    for ticker, due, *match in rows:
        candidates_by_distance = {
            (d - due if forward else due - d).days: [d, v]
            for key, d, v in right_rows
            if key == ticker
        }
        assert match == candidates_by_distance.get(
            min((n for n in candidates_by_distance if n >= strict), default=None),
            [None, None],
        )


def test_missing_signal_falls_back_to_previous_trading_day(spark):
    signal = [
        (day("2024-01-05"), 0.1),
        (day("2024-01-07"), 0.9),
        (day("2024-01-09"), 0.3),
    ]
    signal = spark.createDataFrame(signal, "trade_date date, news double")
    panel = join_signal_with_fallback(
        create_closes_df(spark, "2024-01-04", A=[1, 2, 3, 4]), signal, TRADING_DAYS
    )
    assert [row[-1] for row in to_sorted_tuples(panel)] == [None, 0.1, 0.1, 0.3]


def test_rejects_signal_with_duplicate_dates(spark):
    signal = spark.createDataFrame(
        [(day("2024-01-05"), 0.1)] * 2, "trade_date date, news double"
    )
    with pytest.raises(Exception, match="holds a date twice: 2024-01-05"):
        join_signal_with_fallback(
            create_closes_df(spark, "2024-01-04", A=[1, 2]), signal, TRADING_DAYS
        ).collect()


def test_prefilter_keeps_rows_from_first_required_month_per_series(spark, monkeypatch):
    dates_by_ticker = {
        "daily": weekdays("2024-01-01", 45),
        "ended": [
            day("1969-06-30"),
            day("1969-07-01"),
            day("1969-07-30"),
            day("1969-07-31"),
        ],
        "repeated": [
            day("2023-01-31"),
            day("2023-06-30"),
            day("2024-01-31"),
            day("2024-02-01"),
        ]
        * 3,
        "short": [None, day("2020-01-01")],
        "undated": [None],
        None: weekdays("2024-01-31", 4),
    }
    cutoffs = {
        "daily": "2024-02-01",
        "ended": "1969-07-01",
        "repeated": "2023-06-01",
        None: "2024-02-01",
    }
    rows = [
        (ticker, trade_date, 1.0)
        for ticker, dates in dates_by_ticker.items()
        for trade_date in dates
    ]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    expected = [
        row
        for row in to_sorted_tuples(df)
        if row[0] not in cutoffs or row[1] >= day(cutoffs[row[0]])
    ]
    assert to_sorted_tuples(prefilter_recent_rows(df, TRADING_DAYS, 3)) == expected
    assert prefilter_recent_rows(df.limit(0), TRADING_DAYS, 3).isEmpty()
    monkeypatch.setattr("morrow.operators.series.SERIES_BUCKETS", 1)
    assert to_sorted_tuples(prefilter_recent_rows(df, TRADING_DAYS, 3)) == [
        row for row in to_sorted_tuples(df) if row[1] != day("1969-06-30")
    ]


@pytest.mark.parametrize(
    ("until", "days"),
    [("2024-01-10", 6), ("2024-01-06", 2), ("2024-01-01", 0), (None, 0)],
)
def test_daily_calendar_is_truncated_or_extended_to_end_date(spark, until, days):
    calendar = expand_to_daily(
        create_closes_df(spark, "2024-01-05", A=[1, 2]),
        TRADING_DAYS,
        F.lit(until).cast("date"),
    )
    assert [
        price for _, price in to_sorted_tuples(calendar, "calendar_date", "price")
    ] == [1, 1, 1, 2, 2, 2][:days]


def test_split_ranges_by_month_clips_bounds_and_drops_reversed_ranges(spark):
    date_ranges = [
        (day("2024-01-20"), day("2024-03-05")),
        (day("2024-05-20"), day("2024-05-10")),
    ]
    months = split_ranges_by_month(
        spark.createDataFrame(date_ranges, "first date, last date"),
        F.col("first"),
        F.col("last"),
    )
    expected = [
        ("2024-01-20", "2024-01-31"),
        ("2024-02-01", "2024-02-29"),
        ("2024-03-01", "2024-03-05"),
    ]
    assert to_sorted_tuples(months, "begin_date", "end_date") == [
        (day(begin), day(end)) for begin, end in expected
    ]


def test_take_last_n_rows_and_filter_by_min_history(spark):
    closes = create_closes_df(spark, A=[1, 2, 3], B=[4, 5])
    assert to_sorted_tuples(take_last_n_rows(closes, TRADING_DAYS, 2), "price") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert to_sorted_tuples(take_last_n_rows(closes, TRADING_DAYS, 1), "price") == [
        (3,),
        (5,),
    ]
    assert to_sorted_tuples(filter_by_min_history(closes, 3), "price") == [
        (1,),
        (2,),
        (3,),
    ]


def test_accuracy_counts_first_row_as_miss_and_skips_failed_fits(spark):
    days = weekdays("2025-01-01", 5)
    perfect_rows = [
        ("A", d, float(n), float(n)) for n, d in enumerate(days[:4], start=1)
    ]
    flat_price_rows = [
        ("B", d, prediction, 2.0)
        for d, prediction in zip(days, [1.0, None, 1.0, 1.0, 3.0])
    ]
    df = spark.createDataFrame(
        perfect_rows + flat_price_rows,
        "ticker string, forecast_date date, prediction double, actual double",
    )
    assert to_sorted_tuples(accuracy(df, FORECASTS)) == [
        ("A", 4, 0.0, 0.0, 75.0),
        ("B", 5, 0.5, 50.0, 50.0),
    ]


def test_windows_end_at_forecast_origin(spark):
    walk_forward = WalkForward(window=4, horizon=2)
    marked = mark_origins(create_closes_df(spark, A=range(10), B=[1]), walk_forward)
    assert to_sorted_tuples(marked.where(is_origin()), "ticker", "t", "actual") == [
        ("A", 7, 8),
        ("A", 8, 9),
    ]
    expected = [(origin, t) for origin in (7, 8) for t in range(origin - 3, origin + 1)]
    assert (
        to_sorted_tuples(explode_to_windows(marked, walk_forward), "origin_t", "t")
        == expected
    )


def test_blocks_contain_origin_windows_without_lookahead(spark):
    walk_forward = WalkForward(window=3, horizon=4, tomorrow=True)
    marked = mark_origins(create_closes_df(spark, A=range(6)), walk_forward)
    blocks = pack_windows(
        marked, walk_forward, F.array("price"), origins_per_block=2
    ).select("origins.last_price", "history")
    assert to_sorted_tuples(blocks) == [
        ([1, 2], [0, 1, 2]),
        ([3, 4], [1, 2, 3, 4]),
        ([5], [3, 4, 5]),
    ]


@pytest.mark.parametrize(
    "fields", [{"window": 0}, {"horizon": -1}, {"window": 10, "min_window": 11}]
)
def test_rejects_invalid_walk_forward_settings(fields):
    with pytest.raises(ValueError, match="min_window"):
        WalkForward(**fields)
