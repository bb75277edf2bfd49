"""News collection jobs: request planning, response validation and tracking of pending requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrow.functions.dates import format_date_key, month_start
from morrow.operators.articles import count_daily_mentions
from morrow.operators.pages import (
    MONTH_STATUS_COLUMNS,
    PAGE_KEY_COLUMNS,
    RUN_MONTHS,
    extract_committed_articles,
    parse_pages,
    plan_monthly_requests,
    summarise_pagination,
)
from morrow.session import checkpoint, run_concurrently
from morrow.settings import DOCS_PER_PAGE, PAGES_PER_MONTH
from morrow.sources.csv_files import write_shards
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save, save_tables


def collection_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each collection run's date range into monthly requests."""
    requests = plan_monthly_requests(LandingZone(spark, data_dir)["collection_runs"])
    return requests.withColumns(
        {
            "begin_key": format_date_key("begin_date"),
            "end_key": format_date_key("end_date"),
        }
    )


def article_page_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every landed search page, so that a failure is not mistaken for the end of a month's results.

    Writes ``page_verdicts``, and ``faulty_pages`` with the raw bodies of failed and malformed pages.
    """
    page_statuses = parse_pages(LandingZone(spark, data_dir)["news_pages"]).selectExpr(
        *PAGE_KEY_COLUMNS,
        "verdict",
        "size(docs) AS docs",
        "size(filter(docs, doc -> doc.abstract IS NULL OR doc.pub_date IS NULL)) AS incomplete_docs",
        "landed",
    )
    page_statuses = checkpoint(page_statuses.dropDuplicates(PAGE_KEY_COLUMNS))
    output_folder = resolve_output_folder(spark, output_dir)
    failed_pages = page_statuses.filter("landed IS NOT NULL").select("landed.*")
    return save_tables(
        output_folder,
        page_verdicts=page_statuses.drop("landed"),
        faulty_pages=failed_pages,
    )["page_verdicts"]


def collection_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped for each collected month, and whether the month was committed."""
    return summarise_pagination(
        parse_pages(LandingZone(spark, data_dir)["news_pages"])
    ).select(MONTH_STATUS_COLUMNS)


def article_collection_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten raw search pages into articles, keeping only months that were not interrupted by a rate limit.

    Writes ``months`` with the pages read, one CSV shard per run under ``shards``,
    ``discarded_months``, and ``broken_pages`` with the bodies that could not be parsed.
    """
    pages = LandingZone(spark, data_dir)["news_pages"]
    output_folder = resolve_output_folder(spark, output_dir)
    malformed_pages = F.collect_set(
        F.when(F.col("verdict") == "broken_body", F.col("landed"))
    )
    months = save(
        summarise_pagination(parse_pages(pages), broken=malformed_pages),
        output_folder / "months",
    )
    articles = extract_committed_articles(months)
    write_tasks = [
        partial(write_shards, articles, "run_id", output_folder / "shards"),
        partial(
            save,
            months.filter("NOT committed").select(MONTH_STATUS_COLUMNS),
            output_folder / "discarded_months",
        ),
        partial(
            save, months.select(F.inline("broken")), output_folder / "broken_pages"
        ),
    ]
    run_concurrently(spark, write_tasks)
    return articles


def collection_resume_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``open_requests``, the monthly requests that a restarted collector still has to make.

    A request is complete once any run has fully paginated and committed a date range that
    contains it, for the same topic.
    """
    months = collection_month_status(spark, data_dir).selectExpr(
        *RUN_MONTHS.columns,
        "committed AND stop_reason IN ('cap', 'no_docs') AS complete",
    )
    requests = (
        plan_monthly_requests(LandingZone(spark, data_dir)["collection_runs"])
        .join(months, RUN_MONTHS.columns, "left")
        .groupBy("topic", "begin_date", "end_date")
        .agg(
            F.count("*").alias("waiting_runs"),
            F.min("run_id").alias("first_run_id"),
            F.bool_or("complete").alias("complete"),
        )
    )
    # Requests never cross a month boundary, so a running maximum within each month avoids a self-join.
    month_window = Window.partitionBy("topic", month_start("begin_date")).orderBy(
        "begin_date"
    )
    covered_until = F.max(F.when(F.col("complete"), F.col("end_date"))).over(
        month_window
    )
    open_requests = requests.withColumn(
        "covered", covered_until >= F.col("end_date")
    ).filter("covered IS NOT TRUE")
    return save(
        open_requests.drop("complete", "covered"),
        resolve_output_folder(spark, output_dir) / "open_requests",
    )


def collection_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored articles matching each planned request, and how many exceed the pagination limit."""
    landing_zone = LandingZone(spark, data_dir)
    runs = landing_zone["collection_runs"]
    mentions_by_month = (
        count_daily_mentions(landing_zone["news_articles"], runs)
        .groupBy("topic", month_start("news_date").alias("month"))
        .agg(F.collect_list(F.struct("news_date", "matches")).alias("days"))
    )
    days_in_range = "filter(days, day -> day.news_date BETWEEN begin_date AND end_date)"
    match_count = F.expr(
        f"coalesce(aggregate({days_in_range}, 0L, (total, day) -> total + day.matches), 0)"
    )
    return (
        plan_monthly_requests(runs)
        .withColumn("month", month_start("begin_date"))
        .join(mentions_by_month, ["topic", "month"], "left")
        .select(*RUN_MONTHS.columns, "topic", match_count.alias("matches"))
        .withColumn(
            "beyond_cap",
            F.greatest(F.col("matches") - PAGES_PER_MONTH * DOCS_PER_PAGE, F.lit(0)),
        )
    )
