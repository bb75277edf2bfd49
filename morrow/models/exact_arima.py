"""Trend plus ARIMA fitted by exact likelihood, which assumes no presample values and gives forecast standard errors."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.functions.numbers import is_valid_price
from morrow.jvm import JavaFunctions
from morrow.models.diagnostics import pack_log_prices
from morrow.models.fitting import fit_windows, repartition_by_fits
from morrow.models.kernels.residuals import split_trend, varies
from morrow.settings import (
    ARIMA_ORDER,
    RESEARCH_WALK_FORWARD,
    TREND_DEGREE,
    WalkForward,
)

_MODEL_SCHEMA = """mu double, ar array<double>, ma array<double>, sigma2 double, log_likelihood double,
    residual_forecast double, forecast_se double, converged boolean"""
EXACT_ARIMA_FORECAST_SCHEMA = f"""ticker string, origin_date date, forecast_date date, window_rows int,
    trend_prediction double, {_MODEL_SCHEMA}, outcome string, prediction double, actual double"""

_FIT_UDF_NAME = "morrow_fit_exact_arma"
_KERNEL = JavaFunctions(
    "morrow.models.kernels.ExactArma",
    {_FIT_UDF_NAME: ("Fit", f"struct<{_MODEL_SCHEMA}>")},
)


def backtest_exact_arima(
    closes: DataFrame,
    walk: WalkForward = RESEARCH_WALK_FORWARD,
    order: tuple[int, int, int] = ARIMA_ORDER,
    degree: int = TREND_DEGREE,
) -> DataFrame:
    """Refit the trend and a Gaussian ARIMA on its log residuals at every forecast origin.

    The result follows ``EXACT_ARIMA_FORECAST_SCHEMA``. ``log_likelihood`` covers the full window and is a local
    maximum, no lower than that of the best pure AR model. ``residual_forecast`` and ``forecast_se`` are the mean and
    standard deviation of the next residual, conditional on the window. A differenced series is fitted without a mean
    term, so its ``mu`` is 0.

    ``outcome`` is 'converged', 'not_converged', 'flat' (constant residuals) or 'failed'. For the last two, the model
    columns and ``prediction`` are null.
    """
    p, d, q = order
    if min(order) < 0:
        raise ValueError(f"an order cannot be negative, got {order}")
    _KERNEL.register(closes.sparkSession)
    blocks = repartition_by_fits(
        pack_log_prices(closes, walk), F.size("origins"), fewest=50, most=1_000
    )
    result_ddl = (
        "trend_prediction double, series array<double>, level double, flat boolean"
    )
    windows = fit_windows(
        blocks,
        partial(_differenced_residuals, d=d, degree=degree),
        result_ddl,
        (walk.window, 1),
        256,
    )

    series = F.when(~F.col("flat"), F.array_compact("series"))
    model = F.call_function(
        _FIT_UDF_NAME, F.struct(series, F.lit(p), F.lit(q), F.lit(d == 0))
    )
    # The explode blocks predicate pushdown, which would otherwise evaluate the UDF and fit the model twice.
    fitted = windows.withColumn("model", F.explode(F.array(model)))
    forecast = F.col("level") + F.col("model.residual_forecast")
    convergence_status = F.when(F.col("model.converged"), "converged").otherwise(
        "not_converged"
    )
    outcome = (
        F.when(F.col("flat"), "flat")
        .when(F.isnull("model"), "failed")
        .otherwise(convergence_status)
    )
    return (
        fitted.withColumn("prediction", F.col("trend_prediction") * F.exp(forecast))
        .withColumn(
            "prediction", F.when(is_valid_price("prediction"), F.col("prediction"))
        )
        .withColumn(
            "model",
            F.when(
                F.isnotnull("prediction"),
                F.col("model").withField("residual_forecast", forecast),
            ),
        )
        .select("*", "model.*", outcome.alias("outcome"))
        .drop("series", "level", "flat", "model")
    )


def _differenced_residuals(windows: np.ndarray, d: int, degree: int) -> dict:
    """Detrend and difference each window. Adding ``level`` to a forecast of ``series`` gives the residual forecast."""
    residuals, log_trend = split_trend(windows[..., 0], degree)
    level = sum(
        (np.diff(residuals, diff_order)[:, -1] for diff_order in range(d)),
        np.zeros(len(windows)),
    )
    differences = np.diff(residuals, d)
    return {
        "trend_prediction": np.exp(log_trend),
        "series": differences,
        "level": level,
        "flat": ~varies(residuals),
    }
