from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from morrow.models import correlation
from morrow.models.correlation import (
    PartnerSearchSettings,
    build_series_vectors,
    find_strongest_partners,
)
from morrow.operators.series import TRADING_DAYS
from morrow.plans.arma import (
    adf_differencing_advice,
    adf_rolling_stationarity,
    adf_window_warnings,
)
from morrow.plans.screening import lag_mutual_information
from morrow.sources.tables import load_table
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    create_closes_df,
    write_feeds,
    make_nightly_bars,
    random_walk,
    to_sorted_tuples,
    weekdays,
)

PRICES = {
    "long": random_walk(1, 900),
    "short": random_walk(2, 70),
    "flat": [5.5] * 40,
    "tiny": random_walk(3, 30),
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    bars = [
        row
        for ticker, prices in PRICES.items()
        for row in make_nightly_bars(ticker, "2020-01-01", [*prices, NAN, 0])
    ]
    return write_feeds(tmp_path_factory.mktemp("feeds"), price_bars=bars * 2)


def get_expected_adf_result(series: np.ndarray) -> list:
    lag, statistic = brute_force.dickey_fuller(series)
    return [lag, pytest.approx(statistic, rel=1e-8), statistic < -2.8616]


def test_rolling_adf_matches_per_window_regressions(spark, feeds, out):
    rows = to_sorted_tuples(adf_rolling_stationarity(spark, feeds, out.path))
    trade_dates = weekdays("2020-01-01", 900)
    for ticker, origin_date, *result in rows:
        window = PRICES[ticker][: trade_dates.index(origin_date) + 1][-504:]
        assert result == (
            [None] * 3
            if ticker == "flat"
            else get_expected_adf_result(brute_force.residuals(window))
        )
    report_df = load_table(out / "stationarity_report")
    assert to_sorted_tuples(report_df, "ticker", "windows", "not_testable") == [
        ("flat", 10, 10),
        ("long", 325, 0),
        ("short", 40, 0),
    ]
    assert sum(row.not_stationary for row in report_df.collect()) == [
        row[-1] for row in rows
    ].count(False)


def test_differencing_advice_covers_log_detrended_and_differenced_series(spark, feeds):
    rows = to_sorted_tuples(adf_differencing_advice(spark, feeds))
    assert [row[0] for row in rows] == ["flat"] * 3 + ["long"] * 3 + ["short"] * 3
    for ticker, transform, count, *result in rows:
        log_prices = np.log(PRICES[ticker])
        series = {
            "log": log_prices,
            "detrended": brute_force.residuals(PRICES[ticker]),
            "differenced": np.diff(log_prices),
        }[transform]
        assert count == len(series)
        assert result == (
            [None] * 3 if ticker == "flat" else get_expected_adf_result(series)
        )


def test_warnings_list_non_stationary_windows(spark, feeds):
    non_stationary_df = (
        adf_rolling_stationarity(spark, feeds)
        .where("NOT stationary")
        .drop("stationary")
    )
    assert not non_stationary_df.isEmpty()
    assert_same_rows(
        adf_window_warnings(spark, feeds).select(non_stationary_df.columns),
        non_stationary_df,
    )


def test_mutual_information_matches_brute_force(spark, feeds):
    rows = to_sorted_tuples(lag_mutual_information(spark, feeds))
    lag_counts = {"flat": 10, "long": 99, "short": 40}
    assert [row[:2] for row in rows] == [
        (name, lag + 1) for name, count in lag_counts.items() for lag in range(count)
    ]
    for ticker, lag, num_pairs, estimate in rows[::4]:
        prices = PRICES[ticker]
        expected = (
            None
            if ticker == "flat"
            else brute_force.mutual_information(prices[:-lag], prices[lag:])
        )
        assert (num_pairs, estimate) == (
            len(prices) - lag,
            pytest.approx(expected, abs=1e-3),
        )


@pytest.mark.parametrize("series_per_block", [4, 1000])
def test_strongest_partners_match_full_correlation_matrix(
    spark, series_per_block, monkeypatch
):
    monkeypatch.setattr("morrow.models.correlation.SERIES_PER_SQUARE", 5)
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({f"s{n:02}": random_walk(n, 80) for n in range(30)}).mask(
        rng.random((80, 30)) < 0.3
    )
    pdf["copy"], pdf["Mirror"], pdf["flat"] = pdf.s00, -pdf.s00, 0.1
    pdf["early"] = pdf.s01[:45]
    pdf["flat_early"] = [0.1] * 45 + list(random_walk(50, 35))
    pdf["rescaled"] = pdf.s02 * np.where(pdf.index < 45, 1e-4, 1e4)
    vectors = build_series_vectors(
        create_closes_df(spark, **pdf), TRADING_DAYS, "price"
    )
    actual_df = find_strongest_partners(
        vectors,
        PartnerSearchSettings(top=3, min_shared=20, series_per_block=series_per_block),
    )

    expected = []
    for name, row in pdf.corr(min_periods=20).sort_index().iterrows():
        top_partners = sorted(
            row.drop(name).dropna().items(),
            key=lambda pair: (-round(abs(pair[1]), 9), pair[0]),
        )[:3]
        for rank, (partner, value) in enumerate(top_partners, start=1):
            expected.append(
                (
                    name,
                    rank,
                    partner,
                    len(pdf[[name, partner]].dropna()),
                    pytest.approx(value, abs=1e-10),
                )
            )
    rows = to_sorted_tuples(actual_df)
    assert rows == expected
    corr_by_pair = {(name, partner): value for name, _, partner, _, value in rows}
    assert all(
        corr_by_pair.get((partner, name), value) == value
        for (name, partner), value in corr_by_pair.items()
    )


@pytest.mark.parametrize("has_candidates", [False, True])
def test_multi_pass_search_matches_single_pass(spark, has_candidates, monkeypatch):
    def make_vectors(prefix: str, count: int):
        prices = {f"{prefix}{n}": random_walk(count + n, 30) for n in range(count)}
        return build_series_vectors(
            create_closes_df(spark, **prices), TRADING_DAYS, "price"
        )

    series = make_vectors("s", 24)
    candidates = make_vectors("c", 20) if has_candidates else None
    single_pass = find_strongest_partners(
        series, PartnerSearchSettings(top=3, min_shared=20), candidates
    ).toArrow()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with patch.object(correlation, "_ranked", wraps=correlation._ranked) as ranked_spy:
        multi_pass = find_strongest_partners(
            series,
            PartnerSearchSettings(3, 20, series_per_block=4, copies_per_pass=2),
            candidates,
        )
    assert ranked_spy.call_count == 3
    assert_same_rows(multi_pass, single_pass)
