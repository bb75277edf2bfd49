import math

import numpy as np
import pytest
from morrow.plans.arma import (
    arima_selected_order_backtest,
    arma_backtest_run,
    arma_next_day_forecast,
    arma_order_search,
)
from morrow.plans.trend_sql import TREND_BACKTEST_RUN
from morrow.sources.tables import load_table
from tests import brute_force
from tests.support import (
    INF,
    assert_same_rows,
    write_feeds,
    make_nightly_bars,
    random_walk,
    run_duckdb_query,
    to_sorted_tuples,
)

PRICES = {
    "long": random_walk(1, 1200),
    "short": random_walk(2, 50),
    "flat": np.full(60, 5.5),
    "halted": np.append(random_walk(3, 20), np.full(200, 99.0)),
    "tiny": random_walk(4, 29),
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    bars = [
        row
        for ticker, prices in PRICES.items()
        for row in make_nightly_bars(ticker, "2021-01-01", [*prices, INF])
    ]
    return write_feeds(tmp_path_factory.mktemp("feeds"), price_bars=bars * 2)


def simulate_arma(ar, ma, num_rows: int, seed: int = 0) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=num_rows + 2)
    series = np.zeros(num_rows + 2)
    for t in range(2, num_rows + 2):
        series[t] = (
            shocks[t]
            + np.dot(ar, series[t - 1 :: -1][: len(ar)])
            + np.dot(ma, shocks[t - 1 :: -1][: len(ma)])
        )
    return series[2:]


def test_next_day_forecast_matches_reported_coefficients(spark, feeds, out):
    rows = {
        row.ticker: row
        for row in arma_next_day_forecast(spark, feeds, out.path).collect()
    }
    assert rows.pop("flat")[3:] == (0, 0, 0, 0, 0, 0, 0, pytest.approx(5.5))
    assert rows.keys() == {"long", "short", "halted"}
    for ticker, row in rows.items():
        residuals = brute_force.residuals(PRICES[ticker][-504:])
        coefficients = row.intercept, [row.ar1, row.ar2], [row.ma1, row.ma2]
        variance, forecast = brute_force.arma_variance_and_forecast(
            residuals, *coefficients, skip=2
        )
        assert (row.sigma2, row.residual_forecast) == pytest.approx(
            (variance, forecast), rel=1e-8, abs=1e-12
        )
        assert row.sigma2 <= brute_force.autoregression_variance(residuals, 2, skip=2)
        assert row.prediction == pytest.approx(
            row.trend_prediction * math.exp(forecast)
        )
    assert load_table(out / "coefficients").count() == 4
    assert load_table(out / "not_converged").where("converged").isEmpty()


def test_selected_order_aic_is_no_worse_than_any_ar_model(spark, feeds, out):
    rows = {
        row.ticker: row for row in arma_order_search(spark, feeds, out.path).collect()
    }
    assert rows.pop("flat")[1:] == (60, *[None] * 7)
    assert rows.keys() == {"long", "short", "halted"}
    for ticker, row in rows.items():
        residuals = brute_force.residuals(PRICES[ticker])
        variance, _ = brute_force.arma_variance_and_forecast(
            residuals, row.intercept, row.ar, row.ma, skip=10
        )
        ar_variances = [
            brute_force.autoregression_variance(residuals, order, skip=10)
            for order in range(11)
        ]
        assert (len(row.ar), len(row.ma), row.sigma2) == (
            row.p,
            row.q,
            pytest.approx(variance, rel=1e-8),
        )
        assert row.aic == pytest.approx(
            (len(residuals) - 10) * math.log(variance) + 2 * (row.p + row.q + 2)
        )
        assert (
            row.aic
            <= min((len(residuals) - 10) * np.log(ar_variances) + 2 * np.arange(2, 13))
            + 1e-6
        )
    assert (
        not load_table(out / "tried_orders")
        .where("q > 0 AND aic IS NOT NULL")
        .isEmpty()
    )


def test_order_search_finds_moving_average_terms(spark, tmp_path):
    bars = make_nightly_bars(
        "A", "2010-01-01", np.exp(simulate_arma([0.6], [0.8], 3000) / 100)
    )
    best_fit = arma_order_search(spark, write_feeds(tmp_path, price_bars=bars)).first()
    assert best_fit.q >= 1
    assert best_fit.sigma2 == pytest.approx(1e-4, rel=0.06)


def test_backtest_outperforms_trend_and_is_comparable_to_naive_baseline(
    spark, medium_feeds, out
):
    result_df = arma_backtest_run(spark, medium_feeds, out.path)
    reference_sql = f"SELECT * EXCLUDE (window_rows) FROM ({TREND_BACKTEST_RUN}) WHERE window_rows >= 30"
    trend_df = result_df.selectExpr(
        "ticker", "forecast_date", "trend_prediction AS prediction", "actual"
    )
    assert_same_rows(trend_df, run_duckdb_query(reference_sql, medium_feeds))
    pdf = load_table(out / "predictions").toArrow().to_pandas()
    errors = (
        (
            pdf[["prediction", "trend_prediction", "last_price"]].div(
                pdf.actual, axis=0
            )
            - 1
        )
        .abs()
        .median()
    )
    assert errors.prediction < min(errors.trend_prediction, 1.1 * errors.last_price)
    assert pdf.prediction.notna().all()
    assert load_table(out / "fit_report").groupBy().sum(
        "windows", "failed_fits"
    ).first() == (len(pdf), 0)
    assert not load_table(out / "accuracy").isEmpty()


def test_only_non_stationary_windows_are_differenced(spark, feeds, out):
    pdf = arima_selected_order_backtest(spark, feeds, out.path).toArrow().to_pandas()
    assert pdf.groupby("ticker").size().to_dict() == {
        "flat": 30,
        "halted": 190,
        "long": 325,
        "short": 20,
    }
    assert list(pdf.d) == [int(stationary is False) for stationary in pdf.stationary]
    assert set(pdf.d) == {0, 1}
    assert len(pdf[["ticker", "p", "q"]].drop_duplicates()) == 4
    assert (pdf.prediction / pdf.actual - 1).abs().median() < 0.01
