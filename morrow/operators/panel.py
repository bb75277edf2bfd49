"""Build the panel: prices, daily regressors and monthly macro changes aligned to each ticker's trading days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.functions.numbers import finite_or_null
from morrow.operators.calendars import compute_daily_yoy_change
from morrow.operators.joins import pivot_series, join_signal_with_fallback
from morrow.operators.series import OBSERVATIONS, TRADING_DAYS, filter_since
from morrow.operators.versions import closes, filter_valid_bars
from morrow.settings import REGRESSORS, Regressors


def select_regressor_observations(
    index_bars: DataFrame,
    core_observations: DataFrame,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Union all ingested versions of the regressors' series and valid index closes, in the observation schema."""
    core = core_observations.filter(
        F.col("series_id").isin(*regressors.daily, *regressors.monthly)
    )
    bars = filter_valid_bars(index_bars).filter(
        F.col("ticker").isin(*regressors.indices)
    )
    indices = bars.withColumnsRenamed(
        {"ticker": "series_id", "trade_date": "obs_date", "close_price": "obs_value"}
    )
    return core.withColumn("obs_value", finite_or_null("obs_value")).unionByName(
        indices
    )


def get_last_trading_day(bars: DataFrame, start: date | None = None) -> Column:
    """Return a scalar subquery for the latest date, on or after ``start``, on which any ticker has a close."""
    return filter_valid_bars(bars, start).agg(F.max("trade_date")).scalar()


def build_daily_regressors(
    observations: DataFrame,
    start: date,
    end_date: Column,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Build one row per ``trade_date`` from ``start``, with one column per regressor.

    Daily series have values on their observation dates only. Monthly changes are forward-filled to every
    day up to ``end_date``, so they carry over weekends and from before ``start``.
    """
    yoy_changes = compute_daily_yoy_change(
        observations.filter(F.col("series_id").isin(*regressors.monthly)), end_date
    ).select(
        F.concat("series_id", F.lit("_yoy")).alias("series_id"),
        F.col("calendar_date").alias("obs_date"),
        F.col("filled_yoy").alias("obs_value"),
    )
    daily = filter_since(
        observations.unionByName(yoy_changes, allowMissingColumns=True),
        OBSERVATIONS,
        start,
    )
    return pivot_series(daily, regressors.columns).withColumnRenamed(
        "obs_date", "trade_date"
    )


def build_panel(
    bars: DataFrame,
    observations: DataFrame,
    start: date,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Build one row per close from ``start``, with the regressors forward-filled within each ticker.

    The start date filter and the join to trading days run before the fill, so daily values from before
    ``start``, or from days on which the ticker did not trade, are never used.
    """
    daily_regressors = build_daily_regressors(
        observations, start, get_last_trading_day(bars, start), regressors
    )
    return join_signal_with_fallback(
        closes(bars, start), daily_regressors, TRADING_DAYS
    )


def join_sentiment(panel: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add one topic's daily ``sentiment``. A Monday without news is filled with Friday's value, not Sunday's."""
    return join_signal_with_fallback(
        panel,
        sentiment.select(F.col("news_date").alias("trade_date"), "sentiment"),
        TRADING_DAYS,
    )
