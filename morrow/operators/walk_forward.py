"""Walk-forward evaluation on DataFrames: forecast origins, their training windows, and the subsequent closes.

Origins are independent, so a backtest needs no loop. Each origin is a row, and its window is either
exploded into rows (``explode_to_windows``) or packed into compact blocks for fitting (``pack_windows``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.functions.dates import next_business_day
from morrow.operators.series import TRADING_DAYS, collect_sorted_array
from morrow.settings import WalkForward

ORIGIN_FIELDS = ("origin_date", "last_price", "forecast_date", "actual", "window_rows")


class ShortHistoryError(ValueError):
    """Raised in strict mode when a ticker has fewer rows than the job requires."""


def find_short_histories(df: DataFrame, tickers: DataFrame, min_rows: int) -> DataFrame:
    """Return the tickers with fewer than ``min_rows`` rows in ``df``, or none, with required and actual row counts."""
    row_markers = df.select("ticker", F.lit(1).alias("found")).unionByName(
        tickers.select("ticker"), True
    )
    counts = row_markers.groupBy("ticker").agg(
        F.lit(min_rows).alias("rows_needed"), F.count("found").alias("rows_found")
    )
    return counts.filter(F.col("rows_found") < min_rows)


def raise_on_short_histories(short_histories: DataFrame) -> None:
    """Raise ``ShortHistoryError`` if ``short_histories`` is not empty."""
    for row in short_histories.orderBy("ticker", "rows_needed").take(1):
        raise ShortHistoryError(
            f"{row.ticker} needs {row.rows_needed} rows, found {row.rows_found}"
        )


def filter_by_min_history(df: DataFrame, min_rows: int) -> DataFrame:
    """Keep only the tickers that have at least ``min_rows`` rows."""
    return (
        df.withColumn("enough", TRADING_DAYS.length() >= min_rows)
        .filter("enough")
        .drop("enough")
    )


def mark_origins(df: DataFrame, walk_forward: WalkForward) -> DataFrame:
    """Add the origin range, ``first_origin`` to ``last_origin``, and the row index ``t`` if it is missing.

    Every row also gets the ``ORIGIN_FIELDS``: the inputs to a forecast made at that row, and the next
    row's date and price. For the last row, the forecast date is the next business day and ``actual`` is null.
    """
    indexed = df if "t" in df.columns else df.withColumn("t", TRADING_DAYS.index())
    last_index = F.max("t").over(TRADING_DAYS.whole)
    with_origins = indexed.withColumns(
        {
            "first_origin": F.greatest(
                last_index - walk_forward.horizon, F.lit(walk_forward.min_window - 1)
            ),
            "last_origin": last_index if walk_forward.tomorrow else last_index - 1,
            "origin_date": F.col("trade_date"),
            "last_price": F.col("price"),
            "forecast_date": F.coalesce(
                TRADING_DAYS.lead("trade_date"), next_business_day("trade_date")
            ),
            "actual": TRADING_DAYS.lead("price"),
            "window_rows": F.expr(f"int(least(t + 1, {walk_forward.window}))"),
        }
    )
    return with_origins.filter("first_origin <= last_origin AND t <= last_origin")


def is_origin() -> Column:
    """Return whether a row of ``mark_origins`` output is a forecast origin."""
    return F.expr("t >= first_origin")


def explode_to_windows(
    with_origins: DataFrame, walk_forward: WalkForward, origins_per_block: int = 1
) -> DataFrame:
    """Emit each row once per ``origin_t`` whose window contains it, without a join or a shuffle.

    With blocks of several consecutive origins, a row is emitted once per block, and ``origin_t``
    is the block's first origin.
    """
    first_block_sql = f"first_origin + (greatest(t - first_origin, 0) DIV {origins_per_block}) * {origins_per_block}"
    origins = F.expr(
        f"sequence({first_block_sql}, least(t + {walk_forward.window - 1}, last_origin), {origins_per_block})"
    )
    return with_origins.filter(f"t > first_origin - {walk_forward.window}").withColumn(
        "origin_t", F.explode(origins)
    )


def pack_windows(
    with_origins: DataFrame,
    walk_forward: WalkForward,
    values: Column,
    origins_per_block: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ticker and block of consecutive origins, with row size bounded by the settings alone.

    ``history`` concatenates the ``values`` arrays of the rows up to the block's last origin.
    ``origins`` holds each origin's ``ORIGIN_FIELDS`` and ``carry`` columns. Adjacent windows
    overlap almost entirely, so a block transfers about as many rows as a single window.
    """
    exploded = explode_to_windows(
        with_origins.withColumn("values", values), walk_forward, origins_per_block
    )
    exploded = exploded.filter(f"t < origin_t + {origins_per_block}")
    origin = F.when(F.expr("t >= origin_t"), F.struct(*ORIGIN_FIELDS, *carry))
    history = F.flatten(collect_sorted_array("values", "t"))
    origins = F.sort_array(F.collect_list(origin))
    blocks = exploded.groupBy("ticker", "origin_t").agg(
        history.alias("history"), origins.alias("origins")
    )
    return blocks.drop("origin_t")
