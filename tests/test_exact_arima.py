"""Test exact-likelihood ARIMA against a direct evaluation of the multivariate normal density."""

from itertools import product

import numpy as np
import pytest

from morrow.models.exact_arima import backtest_exact_arima
from morrow.plans.arma import arima_exact_likelihood_run
from morrow.plans.trend_sql import TREND_BACKTEST_RUN
from morrow.settings import WalkForward
from morrow.sources.tables import load_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_closes_df,
    write_feeds,
    make_nightly_bars,
    random_walk,
    run_duckdb_query,
    to_sorted_tuples,
    weekdays,
)
from tests.test_arima import simulate_arma

UNIT_ERROR_MULTIPLIERS = np.where(np.arange(300) % 97 == 50, 100, 1)
PRICES = {
    "walk": random_walk(1, 300),
    "short": random_walk(2, 32),
    "noise": np.exp(np.random.default_rng(3).normal(0, 0.01, 300)),
    "spiky": random_walk(4, 300) * UNIT_ERROR_MULTIPLIERS,
}
TRADE_DATES = weekdays("2020-01-01", 300)


def get_fits_with_residuals(spark, order: tuple[int, int, int]) -> list[tuple]:
    fits = backtest_exact_arima(
        create_closes_df(spark, **PRICES), WalkForward(window=200, horizon=2), order
    ).collect()
    assert len(fits) == 2 * len(PRICES)
    return [
        (
            fit,
            brute_force.residuals(
                PRICES[fit.ticker][: TRADE_DATES.index(fit.forecast_date)][-200:]
            ),
        )
        for fit in fits
    ]


@pytest.mark.parametrize(
    "order", [(2, 0, 2), (3, 0, 1), (0, 1, 2), (1, 2, 0), (0, 0, 0)]
)
def test_likelihood_and_forecast_match_reported_parameters(spark, order):
    for fit, residuals in get_fits_with_residuals(spark, order):
        level = sum(
            np.diff(residuals, diff_order)[-1] for diff_order in range(order[1])
        )
        series = np.diff(residuals, order[1])
        log_likelihood, forecast, std_error = brute_force.gaussian_arma(
            series, fit.mu, fit.ar, fit.ma, fit.sigma2
        )
        assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-5)
        assert (fit.residual_forecast, fit.forecast_se) == pytest.approx(
            (level + forecast, std_error), abs=1e-7
        )
        assert fit.prediction == pytest.approx(
            fit.trend_prediction * np.exp(fit.residual_forecast)
        )
        assert fit.mu == 0 or order[1] == 0


@pytest.mark.parametrize("order", [(2, 0, 2), (1, 0, 2), (2, 0, 1), (2, 0, 0)])
def test_likelihood_stays_exact_after_factors_converge(spark, order):
    prices = np.exp(0.01 * simulate_arma([0.6, -0.2], [0.3, 0.1], 601))
    (fit,) = backtest_exact_arima(
        create_closes_df(spark, A=prices), WalkForward(600, 1), order
    ).collect()
    expected = brute_force.gaussian_arma(
        brute_force.residuals(prices[:-1]), fit.mu, fit.ar, fit.ma, fit.sigma2
    )
    assert (
        fit.log_likelihood,
        fit.residual_forecast,
        fit.forecast_se,
    ) == pytest.approx(expected, abs=1e-8)


def test_likelihood_is_local_maximum_and_exceeds_pure_ar_fit(spark):
    for fit, series in get_fits_with_residuals(spark, (2, 0, 2)):
        fitted_params = np.array([fit.mu, *fit.ar, *fit.ma, fit.sigma2])
        for perturbation, sign in product(
            np.diag([series.std(), 1, 1, 1, 1, fit.sigma2]) / 1000, (1, -1)
        ):
            mu, *coefficients, sigma2 = fitted_params + sign * perturbation
            if np.abs(np.roots([1, -coefficients[0], -coefficients[1]])).max() < 1:
                log_likelihood, *_ = brute_force.gaussian_arma(
                    series, mu, coefficients[:2], coefficients[2:], sigma2
                )
                assert log_likelihood < fit.log_likelihood + 1e-3
        ar, (sum_squares,), *_ = np.linalg.lstsq(
            np.column_stack([series[1:-1], series[:-2]]), series[2:]
        )
        assert (
            brute_force.gaussian_arma(series, 0, ar, [], sum_squares / len(series))[0]
            < fit.log_likelihood
        )


def test_recovers_known_coefficients_with_calibrated_forecast_errors(spark):
    prices = np.exp(0.01 * simulate_arma([0.9, -0.4], [0.5, 0.3], 2300))
    fits = (
        backtest_exact_arima(
            create_closes_df(spark, A=prices), WalkForward(2000, 300), degree=0
        )
        .toArrow()
        .to_pandas()
    )
    assert [*fits.ar.mean(), *fits.ma.mean()] == pytest.approx(
        [0.9, -0.4, 0.5, 0.3], abs=0.08
    )
    assert (
        np.log(fits.actual / fits.prediction) / fits.forecast_se
    ).std() == pytest.approx(1, abs=0.1)


def test_window_too_short_for_order_fails_without_affecting_others(spark):
    closes_df = create_closes_df(
        spark, short=random_walk(1, 31), long=random_walk(2, 80)
    )
    fits_df = backtest_exact_arima(closes_df, WalkForward(horizon=1), (28, 0, 0))
    assert to_sorted_tuples(
        fits_df.where("prediction IS NULL"), "ticker", "outcome", "sigma2"
    ) == [("short", "failed", None)]


def test_job_retains_all_windows_and_reports_unfitted_ones(spark, tmp_path, out):
    bars = make_nightly_bars(
        "A", "2025-01-01", random_walk(1, 60)
    ) * 2 + make_nightly_bars("flat", "2025-01-01", [5.5] * 32)
    data_dir = write_feeds(
        tmp_path / "feeds",
        price_bars=bars + make_nightly_bars("tiny", "2025-01-01", random_walk(2, 30)),
    )
    result_df = arima_exact_likelihood_run(spark, data_dir, out.path)
    reference_sql = f"""SELECT ticker, forecast_date, prediction AS trend_prediction, actual
        FROM ({TREND_BACKTEST_RUN}) WHERE forecast_date >= '{weekdays("2025-01-01", 31)[-1]}'"""
    assert_same_rows(
        result_df.select("ticker", "forecast_date", "trend_prediction", "actual"),
        run_duckdb_query(reference_sql, data_dir),
    )
    assert set(
        to_sorted_tuples(result_df.where("ticker = 'flat'"), *result_df.columns[3:-1])
    ) == {(None,) * 10}
    assert result_df.dropna().count() == 30
    assert (
        to_sorted_tuples(
            load_table(out / "troubled_fits").where("outcome = 'flat'"), "ticker"
        )
        == [("flat",)] * 2
    )
    assert to_sorted_tuples(
        load_table(out / "accuracy").where("mape < 2"), "ticker", "forecasts"
    ) == [("A", 30)]
