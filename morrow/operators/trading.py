"""Backtest a daily long/short strategy driven by forecasts, ignoring transaction costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.functions.numbers import direction
from morrow.operators.series import MODEL_FORECASTS, TRADING_DAYS


def simulate_trades(predictions: DataFrame, closes: DataFrame) -> DataFrame:
    """Simulate a trade for each ``prediction`` whose date has both a close and a previous close.

    Expects one prediction per ticker, model and date. ``position`` is 1, -1 or 0 when the prediction is above, below
    or equal to ``previous_close``. ``equity`` starts at 1 and includes the day's ``market_return``; ``hold_equity``
    is the long-only benchmark over the same days. Equity that reaches zero stays at zero. ``drawdown`` is the
    fraction lost since peak equity. No row depends on later dates.
    """
    previous_close = TRADING_DAYS.lag("price").alias("previous_close")
    prices = closes.select(
        "ticker", F.col("trade_date").alias("forecast_date"), "price", previous_close
    ).dropna()
    positions = predictions.join(prices, ["ticker", "forecast_date"]).select(
        *MODEL_FORECASTS.columns,
        "prediction",
        "previous_close",
        direction(F.col("prediction"), F.col("previous_close")).alias("position"),
        (F.col("price") / F.col("previous_close") - 1).alias("market_return"),
    )
    market_return = F.col("market_return")
    equity_curves = positions.withColumns(
        {
            "equity": _compound_returns(F.col("position") * market_return),
            "hold_equity": _compound_returns(market_return),
        }
    )
    peak_equity = F.greatest(F.max("equity").over(MODEL_FORECASTS.so_far), F.lit(1.0))
    return equity_curves.withColumn("drawdown", 1 - F.col("equity") / peak_equity)


def summarise_trades(trades: DataFrame) -> DataFrame:
    """Aggregate ``simulate_trades`` output per ticker and model: final equities, maximum drawdown and winning days."""
    final_equities = (
        F.max_by(name, "forecast_date").alias(name)
        for name in ("equity", "hold_equity")
    )
    return trades.groupBy(*MODEL_FORECASTS.keys).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("position") * F.col("market_return") > 0).alias(
            "winning_days"
        ),
        *final_equities,
        F.max("drawdown").alias("max_drawdown"),
    )


def _compound_returns(returns: Column) -> Column:
    expanding_window = MODEL_FORECASTS.so_far
    return F.when(
        F.min(returns).over(expanding_window) > -1,
        F.product(1 + returns).over(expanding_window),
    ).otherwise(0.0)
