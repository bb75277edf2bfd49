"""Jobs for the baseline model: a polynomial trend of log price, refitted daily."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.datasets import load_research_closes
from morrow.models.trend import (
    backtest_trend,
    detrend,
    fit_trends,
    forecast_trends,
    rolling_trends,
    trend_prediction,
)
from morrow.operators.accuracy import (
    backtest_accuracy,
    forecast_error,
    absolute_percent_error,
    rank_by_mape,
)
from morrow.operators.walk_forward import find_short_histories
from morrow.settings import (
    RESEARCH_WALK_FORWARD,
    EVALUATION_YEAR,
    TRADING_DAYS_PER_YEAR,
    TREND_DEGREE,
    WalkForward,
)
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save, save_tables

# Require a minimum window: high-degree fits on few closes extrapolate poorly and would dominate the comparison.
SWEEP_WALK = WalkForward(min_window=30)


def trend_backtest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = RESEARCH_WALK_FORWARD.window,
    horizon: int = RESEARCH_WALK_FORWARD.horizon,
    degree: int = TREND_DEGREE,
    year: int = EVALUATION_YEAR,
) -> DataFrame:
    """Run a walk-forward backtest over ``horizon`` days, refitting on ``window`` closes to predict the next close.

    Writes ``predictions``, their ``accuracy`` in ``year``, and ``short_histories`` (tickers with too few closes).
    """
    landing_zone = LandingZone(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    closes = load_research_closes(landing_zone)
    predictions = save_tables(
        output_folder,
        predictions=backtest_trend(closes, WalkForward(window, horizon), degree),
        short_histories=find_short_histories(
            closes, landing_zone["price_bars"], degree + 2
        ),
    )["predictions"]
    save(backtest_accuracy(predictions, year), output_folder / "accuracy")
    return predictions


def trend_backtest_metrics(
    spark: SparkSession, data_dir: str, *, year: int = EVALUATION_YEAR
) -> DataFrame:
    """Compute the MAPE and directional accuracy of the rolling trend backtest for ``year``."""
    return backtest_accuracy(
        backtest_trend(load_research_closes(LandingZone(spark, data_dir))), year
    )


def trend_errors_last_year(
    spark: SparkSession, data_dir: str, *, days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return walk-forward forecast errors (actual minus prediction) for each ticker's last ``days`` trading days."""
    predictions = backtest_trend(
        load_research_closes(LandingZone(spark, data_dir)), WalkForward(horizon=days)
    )
    return predictions.select(
        "ticker", "forecast_date", "actual", forecast_error().alias("forecast_error")
    )


def trend_degree_sweep(
    spark: SparkSession, data_dir: str, *, max_degree: int = 4
) -> DataFrame:
    """Backtest degrees 1 to ``max_degree`` using one fit per forecast origin, and flag each ticker's best by MAPE."""
    predictions_by_degree = [
        F.struct(
            F.lit(degree).alias("degree"), trend_prediction(degree).alias("prediction")
        )
        for degree in range(1, max_degree + 1)
    ]
    return (
        rolling_trends(
            load_research_closes(LandingZone(spark, data_dir)), SWEEP_WALK, max_degree
        )
        .select("ticker", "actual", F.inline(F.array(*predictions_by_degree)))
        .groupBy("ticker", "degree")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(absolute_percent_error()).alias("mape"),
        )
        .withColumn("is_best", rank_by_mape("degree", decimals=6) == 1)
    )


def trend_detrend_full_history(
    spark: SparkSession, data_dir: str, *, degree: int = TREND_DEGREE
) -> DataFrame:
    """Decompose each ticker's full log-price history into a trend and residuals."""
    detrended = detrend(load_research_closes(LandingZone(spark, data_dir)), degree)
    return detrended.select(
        "ticker", "trade_date", "t", "log_price", "trend", "residual"
    )


def trend_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = RESEARCH_WALK_FORWARD.window,
    degree: int = TREND_DEGREE,
) -> DataFrame:
    """Write each ticker's latest fit to ``trends`` and forecast the next business day's close from that table."""
    fitted_trends = fit_trends(
        load_research_closes(LandingZone(spark, data_dir)), window, degree
    )
    return forecast_trends(
        save(fitted_trends, resolve_output_folder(spark, output_dir) / "trends"), degree
    )
