"""Deduplicate landed rows, which include duplicates and corrections, to one current row per key.

Each rule is an aggregation, so duplicates are combined before the shuffle and a skewed ticker is
distributed across its dates. Each can be reapplied to its own output plus new rows, which is how
stored tables are upserted: merges are idempotent and independent of batch order.
"""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.functions.numbers import (
    finite_or_null,
    is_finite,
    is_valid_price,
    invalid_price_reason,
)
from morrow.operators.series import (
    MODEL_FORECASTS,
    OBSERVATIONS,
    TRADING_DAYS,
    filter_since,
)


def last_fetched(value_col: str, condition: Column) -> Column:
    """Aggregate to a struct of ``fetched_at`` and ``value_col`` from the latest row matching ``condition``.

    Ties are broken by the greatest value.
    """
    return F.max(F.when(condition, F.expr(f"struct(fetched_at, {value_col})")))


def filter_valid_bars(bars: DataFrame, start: date | None = None) -> DataFrame:
    """Return the bars on or after ``start`` whose close is finite and positive."""
    valid_bars = filter_since(bars, TRADING_DAYS, start).filter(
        is_valid_price("close_price")
    )
    return valid_bars.select(*TRADING_DAYS.columns, "close_price", "fetched_at")


def rejected_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with an invalid close, each with its rejection ``reason``."""
    return bars.withColumn("reason", invalid_price_reason("close_price")).filter(
        F.isnotnull("reason")
    )


def newest_bars(usable: DataFrame, *also: Column) -> DataFrame:
    """Deduplicate ``filter_valid_bars`` output to the latest bar per ticker and date, plus any extra aggregates."""
    latest = F.max(F.struct("fetched_at", "close_price"))
    return usable.groupBy(*TRADING_DAYS.columns).agg(
        latest["close_price"].alias("close_price"),
        latest["fetched_at"].alias("fetched_at"),
        *also,
    )


def select_closes(latest_bars: DataFrame) -> DataFrame:
    """Project ``newest_bars`` output to the schema used by panels and models: ``ticker``, ``trade_date``, ``price``."""
    return latest_bars.select(
        *TRADING_DAYS.columns, F.col("close_price").alias("price")
    )


def closes(bars: DataFrame, start: date | None = None) -> DataFrame:
    """Return the closing ``price`` per ticker and date from ``start``.

    A failed refetch never overwrites a valid close.
    """
    return select_closes(newest_bars(filter_valid_bars(bars, start)))


def newest_observations(observations: DataFrame, *also: Column) -> DataFrame:
    """Return the latest finite value per series and date, or null if there is none, plus any extra aggregates."""
    latest = last_fetched("obs_value", is_finite("obs_value"))
    return observations.groupBy(*OBSERVATIONS.columns).agg(
        latest["obs_value"].alias("obs_value"),
        latest["fetched_at"].alias("fetched_at"),
        *also,
    )


def get_latest_articles(articles: DataFrame, *also: Column) -> DataFrame:
    """Return the last-fetched version of each article per topic, plus any extra aggregates."""
    fields = ("shard_id", "abstract", "pub_date", "fetched_at")
    return articles.groupBy("topic", "article_id").agg(
        *(F.max_by(f, "fetched_at").alias(f) for f in fields), *also
    )


def newest_forecasts(published: DataFrame) -> DataFrame:
    """Return the latest published row per ticker, model and date, with non-finite values replaced by null."""
    return published.groupBy(*MODEL_FORECASTS.columns).agg(
        *(
            F.max_by(finite_or_null(name), "published_at").alias(name)
            for name in ("prediction", "actual")
        ),
        F.max("published_at").alias("published_at"),
    )


def get_first_predictions(published: DataFrame) -> DataFrame:
    """Return the earliest finite ``prediction`` per ticker, model and date, which is the one a user could act on."""
    valid_forecasts = published.filter(is_finite("prediction"))
    return valid_forecasts.groupBy(*MODEL_FORECASTS.columns).agg(
        F.min_by("prediction", "published_at").alias("prediction")
    )


def split_into_batches(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by arrival time: before the first cutoff, between consecutive cutoffs, and from the last onwards."""
    batches = []
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch = df.filter(F.col(arrival_col) >= start) if start else df
        batches.append(batch.filter(F.col(arrival_col) < end) if end else batch)
    return batches
