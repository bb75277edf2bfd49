"""Streaming jobs for news search pages and articles. No watermark is set, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.operators.pages import (
    MONTH_STATUS_COLUMNS,
    PAGE_KEY_COLUMNS,
    extract_committed_articles,
    parse_pages,
    summarise_pagination,
)
from morrow.operators.sentiment import (
    add_daily_means,
    aggregate_daily_totals,
    scored_articles,
)
from morrow.operators.series import NEWS_DAYS
from morrow.session import checkpoint, run_concurrently
from morrow.sources.folders import Folder, resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import KeyedTable, create_empty_df
from morrow.streaming.inbox import arriving, drain, replay

_DAILY = (
    "topic string, news_date date, articles bigint, points bigint, sentiment double"
)


def follow_daily_sentiment(inbox: Folder, out: Folder, lexicon: DataFrame) -> DataFrame:
    """Score each micro-batch of articles and merge its daily totals into ``daily_sentiment``.

    The table stores counts and sums alongside the means, so articles never need rescoring. It also
    records the last merged batch ID, so a batch replayed after a restart is not double-counted.
    """
    daily_table = KeyedTable(
        out / "daily_sentiment", _DAILY, NEWS_DAYS.keys, "news_date"
    )

    def combine_totals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("articles", "points"))
        return add_daily_means(df.groupBy(*NEWS_DAYS.columns).agg(*sums))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_table.merge(
            checkpoint(
                add_daily_means(aggregate_daily_totals(scored_articles(batch, lexicon)))
            ),
            combine_totals,
            batch_id,
        )

    drain(
        arriving(inbox, "news_articles").select("topic", "abstract", "pub_date"),
        process_batch,
        out,
    )
    return daily_table.read().drop("points")


def follow_collection(inbox: Folder, out: Folder) -> DataFrame:
    """Update ``month_status`` and the committed ``articles`` for the collection runs in each micro-batch.

    Response bodies are parsed on arrival and stored in ``pages``, so reprocessing a run does not parse them again.
    """
    page_stream = arriving(inbox, "news_pages")
    empty_pages = parse_pages(create_empty_df(out.spark, page_stream.schema)).drop(
        "landed"
    )
    empty_months = summarise_pagination(empty_pages)
    pages_table = KeyedTable(out / "pages", empty_pages.schema, ("run_id",))
    status_table = KeyedTable(
        out / "month_status",
        empty_months.select(MONTH_STATUS_COLUMNS).schema,
        ("run_id",),
    )
    articles_table = KeyedTable(
        out / "articles", extract_committed_articles(empty_months).schema, ("run_id",)
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        run_ids = checkpoint(batch.select("run_id").distinct())
        pages_table.merge(
            parse_pages(batch), lambda df: df.dropDuplicates(PAGE_KEY_COLUMNS)
        )
        months = summarise_pagination(pages_table.rows_of(run_ids))
        updates = [
            (status_table, months.select(MONTH_STATUS_COLUMNS)),
            (articles_table, extract_committed_articles(months)),
        ]
        run_concurrently(
            out.spark, [partial(table.replace, run_ids, df) for table, df in updates]
        )

    drain(page_stream, process_batch, out)
    return status_table.read()


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each topic's daily sentiment as article files arrive, including late ones."""
    landing_zone = LandingZone(spark, data_dir)
    follow_fn = partial(
        follow_daily_sentiment, lexicon=landing_zone["sentiment_lexicon"]
    )
    return replay(
        follow_fn,
        landing_zone,
        ["news_articles"],
        resolve_output_folder(spark, output_dir),
    )


def stream_collection_commit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which collected months are committed as pages arrive, retracting them if a rate-limit response arrives."""
    return replay(
        follow_collection,
        LandingZone(spark, data_dir),
        ["news_pages"],
        resolve_output_folder(spark, output_dir),
    )
