"""Jobs over published forecast files: the dashboard feed, a persistent history table, and accuracy reports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from morrow.functions.dates import is_in_period, month_start
from morrow.functions.numbers import is_finite, is_valid_price
from morrow.operators.accuracy import (
    accuracy,
    forecast_error,
    absolute_percent_error,
    rank_by_mape,
    get_scorable_forecasts,
)
from morrow.operators.joins import asof_join
from morrow.operators.profile import value_range
from morrow.operators.series import (
    MODEL_FORECASTS,
    TRADING_DAYS,
    SeriesSpec,
    add_trailing_aggregate,
)
from morrow.operators.significance import DEPENDENT_DAYS, gaps_to_best
from morrow.operators.trading import simulate_trades, summarise_trades
from morrow.operators.versions import (
    closes,
    get_first_predictions,
    newest_forecasts,
    split_into_batches,
)
from morrow.session import checkpoint
from morrow.settings import (
    EVALUATION_YEAR,
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_YEAR,
)
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import KeyedTable, save

PUBLICATION_CUTOFFS = (
    datetime(2026, 4, 1, tzinfo=UTC),
    datetime(2026, 6, 24, tzinfo=UTC),
)
# Tolerance within which two percentage errors count as a tie.
DRAW = 1e-9
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
# Lower bound on a model's past error in a blend, so that zero error still gives a finite weight.
LEAST_ERROR = 1e-9


def forecast_dashboard_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard ``feed``: each model's latest file with its axis range, tick flags and next-day flag.

    The output is range-partitioned and sorted by ticker, so a filter on one ticker skips the other files.
    """
    published = LandingZone(spark, data_dir)["forecast_archive"]
    latest_file_keys = published.groupBy(*MODEL_FORECASTS.keys).agg(
        F.max("published_at").alias("published_at")
    )
    # Spark broadcasts these keys if their runtime size allows, and otherwise falls back to a shuffle join.
    latest_forecasts = newest_forecasts(
        published.join(latest_file_keys, latest_file_keys.columns, "semi")
    )
    axis_min, axis_max = value_range(MODEL_FORECASTS, "prediction", "actual")
    feed = latest_forecasts.repartitionByRange("ticker").select(
        *MODEL_FORECASTS.columns,
        "prediction",
        "actual",
        axis_min.alias("axis_min"),
        axis_max.alias("axis_max"),
        MODEL_FORECASTS.every_nth(2).alias("is_tick"),
        MODEL_FORECASTS.among_last(1).alias("is_tomorrow"),
    )
    return save(
        feed.sortWithinPartitions(*MODEL_FORECASTS.columns),
        resolve_output_folder(spark, output_dir) / "feed",
    )


def forecast_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = PUBLICATION_CUTOFFS,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert overlapping files into the ``history`` table, in batches split at ``cutoffs``, and return it.

    Each date keeps its first and latest finite prediction. The deduplicated ``publications`` are also
    stored, and a batch's dates are recomputed from them, so replaying a batch never double-counts a file.
    """
    published = LandingZone(spark, data_dir)["forecast_archive"]
    output_path = resolve_output_folder(spark, output_dir)
    publications = KeyedTable(
        output_path / "publications",
        published.schema,
        ("ticker",),
        "forecast_date",
        buckets,
    )
    history = KeyedTable(
        output_path / "history",
        _aggregate_publications(published).schema,
        ("ticker",),
        "forecast_date",
        buckets,
    )
    for batch in split_into_batches(published, "published_at", cutoffs):
        publications.merge(
            batch,
            lambda df: df.dropDuplicates([*MODEL_FORECASTS.columns, "published_at"]),
        )
        affected_keys = checkpoint(batch.select(MODEL_FORECASTS.columns).distinct())
        history.replace(
            affected_keys, _aggregate_publications(publications.rows_of(affected_keys))
        )
    return history.read()


def model_comparison_report(
    spark: SparkSession, data_dir: str, *, year: int = EVALUATION_YEAR
) -> DataFrame:
    """Rank the archived models for each ticker by their MAPE in ``year``."""
    metrics = accuracy(
        _load_scored_forecasts(spark, data_dir).filter(
            is_in_period("forecast_date", year)
        ),
        MODEL_FORECASTS,
    )
    return metrics.drop("mean_error").withColumn(
        "mape_rank", rank_by_mape("model_name")
    )


def model_significance_report(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = EVALUATION_YEAR,
    dependent_days: int = DEPENDENT_DAYS,
) -> DataFrame:
    """Test whether each archived model is significantly worse than its ticker's best model in ``year``."""
    return gaps_to_best(
        _load_scored_forecasts(spark, data_dir).filter(
            is_in_period("forecast_date", year)
        ),
        dependent_days,
    )


def forecast_monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived model's monthly error, bias and directional accuracy."""
    scored = _load_scored_forecasts(spark, data_dir).withColumn(
        "month_start", month_start("forecast_date")
    )
    return accuracy(
        scored, SeriesSpec((*MODEL_FORECASTS.keys, "month_start"), "forecast_date")
    )


def sentiment_ablation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    with_news: str = "old_news",
    without_news: str = "old_plain",
    year: int = EVALUATION_YEAR,
) -> DataFrame:
    """Compare archived models with and without sentiment per ticker, on the days where both have a scored forecast."""
    errors = [
        F.max(F.when(F.col("model_name") == model, absolute_percent_error())).alias(
            name
        )
        for name, model in (("error_with", with_news), ("error_without", without_news))
    ]
    return (
        _load_scored_forecasts(spark, data_dir)
        .filter(
            is_in_period("forecast_date", year)
            & F.col("model_name").isin(with_news, without_news)
        )
        .groupBy("ticker", "forecast_date")
        .agg(*errors)
        .dropna()
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS paired_days"),
            F.expr("avg(error_with) AS mape_with"),
            F.expr("avg(error_without) AS mape_without"),
            F.expr("avg(error_without) - avg(error_with) AS mape_gain"),
            F.expr(f"count_if(error_without - error_with > {DRAW}) AS days_better"),
            F.expr(f"count_if(error_with - error_without > {DRAW}) AS days_worse"),
        )
    )


def forecast_period_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = EVALUATION_YEAR,
    days: int = TRADING_DAYS_PER_MONTH,
) -> DataFrame:
    """Extract two views of the archived results: December of ``year``, and each model's last ``days`` scored days."""
    view_filters = {
        "december": is_in_period("forecast_date", year, 12),
        f"last_{days}": MODEL_FORECASTS.among_last(days),
    }
    tagged = _load_scored_forecasts(spark, data_dir).withColumn(
        "views",
        F.array(*(F.when(condition, name) for name, condition in view_filters.items())),
    )
    return tagged.select(
        F.explode(F.array_compact("views")).alias("view_name"),
        *MODEL_FORECASTS.columns,
        "prediction",
        "actual",
        forecast_error().alias("forecast_error"),
    )


def forecast_vs_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived model with a naive baseline that predicts the previous close."""
    prices = closes(LandingZone(spark, data_dir)["price_bars"])
    return (
        asof_join(
            _load_scored_forecasts(spark, data_dir),
            prices,
            TRADING_DAYS,
            "forecast_date",
            strict=True,
        )
        .filter(F.isnotnull("price"))
        .groupBy(*MODEL_FORECASTS.keys)
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(absolute_percent_error()).alias("model_mape"),
            F.avg(absolute_percent_error("price")).alias("naive_mape"),
        )
        .withColumn("error_ratio", F.try_divide("model_mape", "naive_mape"))
    )


def forecast_trading_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest daily trading on each archived model's forecasts against a buy-and-hold benchmark.

    Each day is traded on the first forecast published for it and settled against the latest version of the closes.
    Writes the ``trades`` and their ``outcomes`` per ticker and model.
    """
    landing_zone = LandingZone(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    simulated_trades = simulate_trades(
        get_first_predictions(landing_zone["forecast_archive"]),
        closes(landing_zone["price_bars"]),
    )
    trades = save(simulated_trades, output_path / "trades")
    save(summarise_trades(trades), output_path / "outcomes")
    return trades


def live_forecast_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published next-day forecast to the first close on or after its forecast date.

    The ``outcome`` is 'on_day', 'moved' if the forecast date turned out to be a holiday, or 'pending'.
    """
    landing_zone = LandingZone(spark, data_dir)
    live_forecasts = (
        landing_zone["forecast_archive"]
        .groupBy(*MODEL_FORECASTS.keys, "published_at")
        .agg(
            *(
                F.max_by(name, "forecast_date").alias(name)
                for name in ("forecast_date", "prediction", "actual")
            )
        )
        .filter(is_finite("prediction") & (F.isnull("actual") | F.isnan("actual")))
        .drop("actual")
    )
    outcome = F.when(F.isnull("trade_date"), "pending").when(
        F.expr("trade_date > forecast_date"), "moved"
    )
    return asof_join(
        live_forecasts,
        closes(landing_zone["price_bars"]),
        TRADING_DAYS,
        "forecast_date",
        forward=True,
    ).select(
        *live_forecasts.columns,
        outcome.otherwise("on_day").alias("outcome"),
        F.col("trade_date").alias("settled_date"),
        F.col("price").alias("settled_price"),
        absolute_percent_error(actual="price").alias("error_pct"),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 percentage error per archived model and month, across all tickers."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        absolute_percent_error(), list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        _load_scored_forecasts(spark, data_dir)
        .groupBy("model_name", month_start("forecast_date").alias("month_start"))
        .agg(
            F.count("*").alias("forecasts"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        )
    )


def forecast_error_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 90,
    misses: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute each archived forecast's prediction interval from past errors, and flag whether it covers the close.

    The ``margin`` is a quantile of the model's last ``misses`` relative errors, taken one rank higher
    than usual so that the next error is covered ``percent`` percent of the time (split conformal
    prediction). The interval is null if there are too few errors for that rank.
    """

    def calibrate_margin(window: WindowSpec) -> Column:
        count = F.count("miss").over(window).cast("int")
        rank = F.ceil(percent * (count + 1) / 100).cast("int")
        margin = F.get(F.sort_array(F.collect_list("miss").over(window)), rank - 1)
        return F.struct(count.alias("rows"), margin.alias("margin"))

    prediction = F.col("prediction")
    margin = F.col("earlier.margin")
    forecasts = (
        newest_forecasts(LandingZone(spark, data_dir)["forecast_archive"])
        .filter(is_valid_price("prediction"))
        .withColumn("actual", F.when(is_valid_price("actual"), F.col("actual")))
        .withColumn("miss", F.abs(forecast_error()) / prediction)
    )
    return add_trailing_aggregate(
        forecasts, MODEL_FORECASTS, "miss", misses, calibrate_margin
    ).select(
        *MODEL_FORECASTS.columns,
        "prediction",
        "actual",
        F.coalesce("earlier.rows", F.lit(0)).alias("history_rows"),
        margin,
        (prediction * (1 - margin)).alias("band_low"),
        (prediction * (1 + margin)).alias("band_high"),
        (F.col("miss") <= margin + DRAW).alias("covered"),
    )


def forecast_model_blend(
    spark: SparkSession, data_dir: str, *, days: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Blend the archived models into one forecast per ticker and day, weighted by their recent accuracy.

    A model's weight is the inverse of its mean relative error over its last ``days`` scored days before
    the forecast. Models with no earlier scored day are excluded.
    """
    latest_forecasts = newest_forecasts(
        LandingZone(spark, data_dir)["forecast_archive"]
    ).withColumn("error", absolute_percent_error() / 100)
    with_trailing_error = add_trailing_aggregate(
        latest_forecasts, MODEL_FORECASTS, "error", days, F.avg("error").over
    )
    ensemble_members = with_trailing_error.filter(
        F.isnotnull("prediction") & F.isnotnull("earlier")
    )
    weight = 1 / F.greatest("earlier", F.lit(LEAST_ERROR))
    weighted_mean = F.try_divide(F.sum(weight * F.col("prediction")), F.sum(weight))
    return ensemble_members.groupBy("ticker", "forecast_date").agg(
        F.count("*").cast("int").alias("members"),
        F.greatest(
            F.min("prediction"), F.least(F.max("prediction"), weighted_mean)
        ).alias("prediction"),
        F.max(F.when(F.isnotnull("error"), F.struct("published_at", "actual")))[
            "actual"
        ].alias("actual"),
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_scorable_forecasts(LandingZone(spark, data_dir)["forecast_archive"])


def _aggregate_publications(publications: DataFrame) -> DataFrame:
    published_at_if_finite = {
        name: F.when(is_finite(name), F.col("published_at"))
        for name in ("prediction", "actual")
    }
    return publications.groupBy(*MODEL_FORECASTS.columns).agg(
        F.min_by("prediction", published_at_if_finite["prediction"]).alias(
            "first_prediction"
        ),
        *(
            F.max_by(name, published_at).alias(name)
            for name, published_at in published_at_if_finite.items()
        ),
        F.count("*").alias("files"),
    )
