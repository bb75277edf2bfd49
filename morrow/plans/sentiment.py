"""Jobs that compute and audit a daily news sentiment signal."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrow.datasets import load_production_closes, build_refreshed_sentiment
from morrow.functions.dates import to_local_date, month_start
from morrow.functions.numbers import is_finite
from morrow.operators.articles import rejected_articles, usable_articles
from morrow.operators.calendars import expand_to_daily
from morrow.operators.joins import join_signal_with_fallback
from morrow.operators.lexicon import match_lexicon
from morrow.operators.panel import get_last_trading_day
from morrow.operators.sentiment import (
    daily_sentiment,
    mean_score,
    score_sentiment,
    scored_articles,
)
from morrow.operators.series import NEWS_DAYS, TRADING_DAYS, sort_within_series
from morrow.plans import collection
from morrow.session import run_concurrently
from morrow.settings import NEWS_TOPIC, PRODUCTION_START
from morrow.sources.csv_files import read_shards, write_sentiment
from morrow.sources.folders import require_current_version, resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save, save_tables

# Each day's news is scored the next morning; articles fetched later are late arrivals that revise the score.
ON_TIME_DAYS = 1


def article_sentiment_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the sentiment of each abstract from -1 to 1 and write the result to ``scored_articles``."""
    landing_zone = LandingZone(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    articles = landing_zone["news_articles"].filter(F.isnotnull("abstract"))
    scored = score_sentiment(articles, "abstract", landing_zone["sentiment_lexicon"])
    return save(
        scored.select("article_id", "topic", "shard_id", "score"),
        output_folder / "scored_articles",
    )


def news_sentiment_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, rows: int = 30
) -> DataFrame:
    """Compute each topic's daily mean sentiment and its rolling mean over ``rows`` rows from the article shards.

    Writes ``daily_sentiment``, one CSV with row numbers per topic under ``sentiment_csv``,
    ``rejected_articles`` and ``rejection_counts``.
    """
    landing_zone = LandingZone(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    articles = landing_zone["news_articles"]
    daily = daily_sentiment(articles, landing_zone["sentiment_lexicon"]).select(
        *NEWS_DAYS.columns,
        NEWS_DAYS.index().alias("row_no"),
        "articles",
        "sentiment",
        NEWS_DAYS.rolling_mean("sentiment", rows).alias(f"sentiment_{rows}"),
    )
    daily, rejected = save_tables(
        output_folder,
        daily_sentiment=daily,
        rejected_articles=rejected_articles(articles),
    ).values()
    writes = [
        partial(write_sentiment, daily, output_folder / "sentiment_csv"),
        partial(
            save, rejected.groupBy("reason").count(), output_folder / "rejection_counts"
        ),
    ]
    run_concurrently(spark, writes)
    return daily


def collected_sentiment_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a sentiment history from scratch by ingesting the raw pages into CSV shards and scoring the shards.

    Writes all outputs of ``article_collection_run``, plus ``daily_sentiment``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    collection.article_collection_run(spark, data_dir, output_folder.path)
    articles = read_shards(
        require_current_version(output_folder / "shards").folder,
        "topic string, abstract string, pub_date string",
    )
    return save(
        daily_sentiment(articles, LandingZone(spark, data_dir)["sentiment_lexicon"]),
        output_folder / "daily_sentiment",
    )


def sentiment_history_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the news collected since the history snapshot and append its daily means to a copy of the snapshot.

    Writes the combined ``sentiment``, sorted by date within each topic, and ``clashes``, the dates in both sources.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    combined = save(
        sort_within_series(
            build_refreshed_sentiment(LandingZone(spark, data_dir)), NEWS_DAYS
        ),
        output_folder / "sentiment",
    )
    save(combined.filter("clash").drop("clash"), output_folder / "clashes")
    return combined


def daily_sentiment_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sentiment before and after deduplicating overlapping shards to each article's latest version."""
    landing_zone = LandingZone(spark, data_dir)
    versions = (
        scored_articles(
            landing_zone["news_articles"], landing_zone["sentiment_lexicon"]
        )
        .groupBy(*NEWS_DAYS.columns, "article_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum("points").alias("points"),
            F.max("fetched_at").alias("fetched_at"),
            F.max_by("points", "fetched_at").alias("newest_points"),
        )
    )
    is_latest = (
        F.row_number().over(
            Window.partitionBy("topic", "article_id").orderBy(F.desc("fetched_at"))
        )
        == 1
    )
    return (
        versions.withColumn("kept_points", F.when(is_latest, F.col("newest_points")))
        .groupBy(*NEWS_DAYS.columns)
        .agg(
            F.sum("rows").alias("all_rows"),
            mean_score(F.sum("points"), F.sum("rows")).alias("all_sentiment"),
            F.count("kept_points").alias("unique_articles"),
            mean_score(F.sum("kept_points"), F.count("kept_points")).alias(
                "unique_sentiment"
            ),
        )
    )


def sentiment_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose sentiment was revised by late-arriving articles, fetched after the next day's run."""
    landing_zone = LandingZone(spark, data_dir)
    on_time_points = F.when(F.col("delay") <= ON_TIME_DAYS, F.col("points"))
    return (
        scored_articles(
            landing_zone["news_articles"], landing_zone["sentiment_lexicon"]
        )
        .withColumn("delay", F.datediff(to_local_date("fetched_at"), "news_date"))
        .groupBy(*NEWS_DAYS.columns)
        .agg(
            F.count("*").alias("articles"),
            F.count_if(on_time_points.isNull()).alias("late_articles"),
            F.max("delay").alias("max_delay_days"),
            mean_score(F.sum(on_time_points), F.count(on_time_points)).alias(
                "early_sentiment"
            ),
            mean_score(F.sum("points"), F.count("*")).alias("final_sentiment"),
        )
        .filter("late_articles > 0")
    )


def sentiment_lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lexicon coverage by topic and month, since unmatched abstracts bias mean sentiment toward zero."""
    landing_zone = LandingZone(spark, data_dir)
    return (
        match_lexicon(
            usable_articles(landing_zone["news_articles"]),
            "abstract",
            landing_zone["sentiment_lexicon"],
        )
        .withColumn(
            "valence_tokens", F.expr("size(filter(matches, m -> m.kind = 'valence'))")
        )
        .groupBy("topic", month_start("news_date").alias("month_start"))
        .agg(
            F.count("*").alias("articles"),
            F.sum("token_count").alias("tokens"),
            F.sum("valence_tokens").alias("valence_tokens"),
            F.count_if(F.col("valence_tokens") == 0).alias("unmatched_articles"),
        )
    )


def sentiment_asof_trading_days(
    spark: SparkSession, data_dir: str, *, topic: str = NEWS_TOPIC
) -> DataFrame:
    """As-of join stored sentiment to each close, including weekend news, alongside the panel's same-day join result."""
    landing_zone = LandingZone(spark, data_dir)
    signals = landing_zone["sentiment_history"].filter(
        (F.col("topic") == topic) & is_finite("sentiment")
    )
    last_trading_day = get_last_trading_day(
        landing_zone["price_bars"], PRODUCTION_START
    )
    daily_signals = expand_to_daily(
        signals, NEWS_DAYS, until=last_trading_day
    ).selectExpr(
        "calendar_date AS trade_date",
        "news_date AS asof_date",
        "sentiment AS asof_sentiment",
        "if(calendar_date = news_date, sentiment, NULL) AS filled_sentiment",
    )
    return join_signal_with_fallback(
        load_production_closes(landing_zone).drop("price"), daily_signals, TRADING_DAYS
    )
