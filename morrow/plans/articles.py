"""Jobs that export, merge, validate and search the stored article shards."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.functions.dates import month_start
from morrow.operators.articles import (
    REJECTION_REASONS,
    validate_articles,
    rejected_articles,
    search_articles,
    usable_articles,
)
from morrow.operators.versions import get_latest_articles, split_into_batches
from morrow.session import run_concurrently
from morrow.settings import FRESH_NEWS_START, NEWS_TOPIC
from morrow.sources.csv_files import read_shards, write_shards
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import AppendOnlyTable, save

SHARD_CUTOFFS = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2026, 3, 10, tzinfo=UTC))
# Date range covered by the frozen sentiment history.
HISTORY_FIRST_DAY = date(2023, 1, 2)
HISTORY_LAST_DAY = FRESH_NEWS_START - timedelta(days=1)
# A theta sketch keeps the 2^14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def article_shards_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the articles as CSV ``shards``, each with only the columns it has, and read them back.

    Raises ``RuntimeError`` if a shard's row count changes in the round trip.
    """
    articles = LandingZone(spark, data_dir)["news_articles"].drop("fetched_at")
    files = write_shards(
        articles,
        "shard_id",
        resolve_output_folder(spark, output_dir) / "shards",
        ("headline_main", "tags"),
    )
    reloaded = read_shards(files, articles.schema)
    row_deltas = articles.selectExpr("shard_id", "-1 AS rows").unionByName(
        reloaded.selectExpr("shard_id", "1 AS rows")
    )
    if (
        mismatch := row_deltas.groupBy("shard_id")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows != 0")
        .first()
    ):
        raise RuntimeError(
            f"shard {mismatch.shard_id} came back with {mismatch.rows:+} rows"
        )
    return reloaded


def article_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = SHARD_CUTOFFS,
    max_growth: float = 0.25,
) -> DataFrame:
    """Upsert overlapping shards into the ``articles`` table, in batches split at ``cutoffs``, and return it.

    The result holds the latest version of each article per topic. The key contains no date, so each
    batch is deduplicated and appended, and the table is compacted only once it has grown by ``max_growth``;
    ``current_articles`` deduplicates on read. The upsert is idempotent, so an interrupted job can be rerun.
    """
    articles = LandingZone(spark, data_dir)["news_articles"].selectExpr(
        "topic",
        "article_id",
        "shard_id",
        "abstract",
        "pub_date",
        "fetched_at",
        "fetched_at AS first_fetched_at",
    )
    table = AppendOnlyTable(
        resolve_output_folder(spark, output_dir) / "articles", articles.schema
    )
    for batch in split_into_batches(articles, "fetched_at", cutoffs):
        table.append(current_articles(batch))
        table.compact(current_articles, max_growth)
    return current_articles(table.read())


def current_articles(stored: DataFrame) -> DataFrame:
    """Deduplicate the article store to the latest row per topic and article, keeping the first fetch time."""
    return get_latest_articles(
        stored, F.min("first_fetched_at").alias("first_fetched_at")
    )


def article_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each shard before scoring, reporting incomplete rows, invalid dates, duplicates and its date range.

    Writes ``shard_report``, ``usable_articles`` partitioned by month, and ``rejected_articles``.
    """
    articles = LandingZone(spark, data_dir)["news_articles"]
    output_folder = resolve_output_folder(spark, output_dir)
    usable_date = F.when(F.isnull("reason"), F.col("news_date"))
    report = (
        validate_articles(articles)
        .groupBy("shard_id")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            F.count(usable_date).alias("usable_rows"),
            (F.count("*") - F.count_distinct("topic", "article_id")).alias(
                "repeated_rows"
            ),
            F.min(usable_date).alias("first_date"),
            F.max(usable_date).alias("last_date"),
        )
    )
    usable = usable_articles(articles).withColumn("month", month_start("news_date"))
    write_tasks = [
        partial(save, report, output_folder / "shard_report"),
        partial(save, usable, output_folder / "usable_articles", "month"),
        partial(save, rejected_articles(articles), output_folder / "rejected_articles"),
    ]
    return run_concurrently(spark, write_tasks)[0]


def article_keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = NEWS_TOPIC,
    first: date = HISTORY_FIRST_DAY,
    last: date = HISTORY_LAST_DAY,
) -> DataFrame:
    """Find the stored articles of any topic whose abstract mentions a keyword within a date range."""
    matches = search_articles(
        LandingZone(spark, data_dir)["news_articles"], keyword, first, last
    )
    return matches.select("article_id", "topic", "shard_id", "news_date", "abstract")


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles contributing to each topic's sentiment, by year and overall.

    Only sketches are shuffled, and the overall estimate comes from the union of the yearly sketches.
    Estimates are unaffected by duplicates and row order.
    """
    yearly_sketches = (
        usable_articles(LandingZone(spark, data_dir)["news_articles"])
        .groupBy("topic", F.substring("pub_date", 1, 4).alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("article_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("period", F.explode(F.array("year", F.lit("all"))))
        .groupBy("topic", "period")
        .agg(
            F.sum("rows").alias("usable_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "distinct_articles"
            ),
        )
    )
