"""ARMA jobs: stationarity tests, order selection, and forecasts of the trend residuals."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.datasets import load_research_closes
from morrow.models.arima import (
    MAX_ORDER,
    backtest_arima,
    backtest_selected_orders,
    best_orders,
    search_orders,
)
from morrow.models.diagnostics import MIN_TEST_ROWS, adf_test, rolling_adf_test
from morrow.models.studies import arima_study, exact_arima_study
from morrow.models.trend import detrend
from morrow.operators.accuracy import backtest_accuracy
from morrow.operators.series import FORECASTS, TRADING_DAYS
from morrow.session import checkpoint
from morrow.settings import (
    ARIMA_ORDER,
    NEXT_DAY_WALK_FORWARD,
    RESEARCH_WALK_FORWARD,
    EVALUATION_YEAR,
    TREND_DEGREE,
    WalkForward,
)
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save, save_tables


def adf_rolling_stationarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the trend residuals of every backtest window for stationarity.

    Writes the ``window_tests`` and a ``stationarity_report`` counting the windows that failed per ticker.
    """
    output_path = resolve_output_folder(spark, output_dir)
    adf_results = save(
        rolling_adf_test(load_research_closes(LandingZone(spark, data_dir))),
        output_path / "window_tests",
    )
    save(_build_stationarity_report(adf_results), output_path / "stationarity_report")
    return adf_results.drop("window_rows", "p_value")


def adf_window_warnings(
    spark: SparkSession, data_dir: str, *, level: float = 0.05
) -> DataFrame:
    """Return the backtest windows whose residuals may need differencing, with their ADF p-values."""
    adf_results = rolling_adf_test(load_research_closes(LandingZone(spark, data_dir)))
    return adf_results.filter(F.col("p_value") >= level).drop("stationary")


def adf_differencing_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ticker's raw, detrended and first-differenced log price for stationarity."""
    detrended = detrend(load_research_closes(LandingZone(spark, data_dir))).filter(
        F.col("window_rows") > MIN_TEST_ROWS
    )
    series_forms = {
        "log": F.col("log_price"),
        "detrended": F.col("residual"),
        "differenced": F.col("log_price") - TRADING_DAYS.lag("log_price"),
    }
    adf_results = adf_test(
        detrended.withColumns(series_forms), TRADING_DAYS, list(series_forms)
    )
    return adf_results.withColumnRenamed("column_name", "series_form").drop("p_value")


def arma_order_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Select each ticker's ARMA order by AIC on its full detrended history.

    Writes all ``tried_orders`` with their AIC or failure, and the ``chosen_orders``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    trials = save(
        search_orders(load_research_closes(LandingZone(spark, data_dir)), max_order),
        output_path / "tried_orders",
    )
    return save(best_orders(trials), output_path / "chosen_orders")


def arma_backtest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: tuple[int, int, int] = ARIMA_ORDER,
    window: int = RESEARCH_WALK_FORWARD.window,
    horizon: int = RESEARCH_WALK_FORWARD.horizon,
    degree: int = TREND_DEGREE,
    year: int = EVALUATION_YEAR,
) -> DataFrame:
    """Refit the trend at each origin, test its residuals for stationarity and add their ARIMA forecast.

    Writes the ``predictions`` with their fits, their ``accuracy`` in ``year``, and a ``fit_report``
    of non-stationary windows and failed fits. Rerunning in the same directory skips completed tickers.
    """
    output_path = resolve_output_folder(spark, output_dir)
    study = arima_study(WalkForward(window, horizon), order, degree)
    fits = study.run(
        load_research_closes(LandingZone(spark, data_dir)), output_path / "finished"
    )
    report = _build_stationarity_report(
        fits, failed_fits="prediction IS NULL", not_converged="NOT converged"
    )
    saved_tables = save_tables(
        output_path,
        predictions=fits,
        accuracy=backtest_accuracy(fits, year),
        fit_report=report,
    )
    result_cols = [
        "trend_prediction",
        "residual_forecast",
        "prediction",
        "actual",
        "stationary",
    ]
    return saved_tables["predictions"].select(*FORECASTS.columns, *result_cols)


def arima_exact_likelihood_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: tuple[int, int, int] = ARIMA_ORDER,
    window: int = RESEARCH_WALK_FORWARD.window,
    horizon: int = RESEARCH_WALK_FORWARD.horizon,
    degree: int = TREND_DEGREE,
    year: int = EVALUATION_YEAR,
) -> DataFrame:
    """Fit every backtest window's residuals by exact likelihood, and forecast the next close with a standard error.

    ``forecast_se`` is the standard error of the log price. Writes all ``models`` with their likelihood and forecast,
    the ``troubled_fits`` that were flat, failed or did not converge, and the ``accuracy`` in ``year``. Rerunning in
    the same directory skips completed tickers.
    """
    output_path = resolve_output_folder(spark, output_dir)
    study = exact_arima_study(WalkForward(window, horizon), order, degree)
    fits = study.run(
        load_research_closes(LandingZone(spark, data_dir)), output_path / "finished"
    )
    unconverged_fits = fits.filter("outcome != 'converged'").select(
        *FORECASTS.columns, "window_rows", "outcome"
    )
    models = save_tables(
        output_path,
        models=fits,
        troubled_fits=unconverged_fits,
        accuracy=backtest_accuracy(fits, year),
    )["models"]
    result_cols = [
        "sigma2",
        "log_likelihood",
        "residual_forecast",
        "forecast_se",
        "prediction",
        "actual",
    ]
    return models.selectExpr(
        *FORECASTS.columns,
        "trend_prediction",
        "mu",
        *_coefficient_columns(order),
        *result_cols,
    )


def arma_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: tuple[int, int, int] = ARIMA_ORDER,
    window: int = NEXT_DAY_WALK_FORWARD.window,
    degree: int = TREND_DEGREE,
) -> DataFrame:
    """Fit trend plus ARMA on each ticker's latest window and forecast the next close.

    Writes the ``coefficients`` with the forecasts, and any failed or unconverged fits to ``not_converged``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    closes = load_research_closes(LandingZone(spark, data_dir))
    fits = save(
        backtest_arima(
            closes, replace(NEXT_DAY_WALK_FORWARD, window=window), order, degree
        ),
        output_path / "coefficients",
    )
    save(
        fits.filter("NOT converged OR prediction IS NULL"),
        output_path / "not_converged",
    )
    return fits.selectExpr(
        *FORECASTS.columns,
        "trend_prediction",
        "intercept",
        *_coefficient_columns(order),
        "sigma2",
        "residual_forecast",
        "prediction",
    )


def arima_selected_order_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = RESEARCH_WALK_FORWARD.window,
    horizon: int = RESEARCH_WALK_FORWARD.horizon,
    year: int = EVALUATION_YEAR,
) -> DataFrame:
    """Backtest each ticker with its own ARMA order, selected using only data up to its first origin.

    Windows with non-stationary residuals are differenced once, as recorded in ``d``. Writes the
    ``predictions`` and their ``accuracy`` in ``year``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    closes = checkpoint(load_research_closes(LandingZone(spark, data_dir)))
    forecasts = backtest_selected_orders(closes, WalkForward(window, horizon)).select(
        *FORECASTS.columns,
        "origin_date",
        "p",
        "d",
        "q",
        "stationary",
        "trend_prediction",
        "prediction",
        "actual",
    )
    predictions = save(forecasts, output_path / "predictions")
    save(backtest_accuracy(predictions, year), output_path / "accuracy")
    return predictions


def _coefficient_columns(order: tuple[int, int, int]) -> list[str]:
    """Return SQL expressions that expand the ``ar`` and ``ma`` arrays into columns ``ar1``, ``ar2`` and so on."""
    p, _, q = order
    return [
        f"{term}[{lag}] AS {term}{lag + 1}"
        for term, num_lags in (("ar", p), ("ma", q))
        for lag in range(num_lags)
    ]


def _build_stationarity_report(
    windows: DataFrame, **extra_conditions: str
) -> DataFrame:
    conditions = {
        "windows": "true",
        "not_stationary": "NOT stationary",
        "not_testable": "stationary IS NULL",
        **extra_conditions,
    }
    return windows.groupBy("ticker").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
