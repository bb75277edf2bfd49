"""Jobs that build and audit the panel datasets used by the models."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from morrow.datasets import (
    build_numeric_panel,
    build_production_panel,
    build_research_sentiment,
)
from morrow.operators.calendars import expand_to_daily
from morrow.operators.joins import pivot_series, join_by_date
from morrow.operators.panel import join_sentiment, select_regressor_observations
from morrow.operators.profile import (
    Counted,
    changed_values,
    null_counts,
    refuse_repeated_dates,
    row_counts,
)
from morrow.operators.series import TRADING_DAYS, filter_since
from morrow.operators.versions import closes, rejected_bars
from morrow.session import run_concurrently
from morrow.settings import PRODUCTION_START, REGRESSORS, RESEARCH_START, Regressors
from morrow.sources.csv_files import (
    read_dated_csv,
    read_sentiment,
    write_dated_csv,
    write_sentiment,
)
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save, save_tables

EARLIER_RUN = datetime(2026, 6, 10, tzinfo=UTC)


def daily_series_align(
    spark: SparkSession, data_dir: str, *, regressors: Regressors = REGRESSORS
) -> DataFrame:
    """Align each ticker with the daily regressors by date, without forward-filling, to show where calendars differ."""
    landing_zone = LandingZone(spark, data_dir)
    regressor_names = [*regressors.daily, *regressors.indices]
    pivoted = pivot_series(
        select_regressor_observations(
            landing_zone["index_bars"], landing_zone["core_observations"], regressors
        ),
        regressor_names,
    )
    daily_prices = expand_to_daily(
        closes(landing_zone["price_bars"]), TRADING_DAYS
    ).selectExpr(
        "ticker",
        "calendar_date",
        "if(calendar_date = trade_date, price, NULL) AS price",
    )
    aligned = join_by_date(
        daily_prices,
        pivoted.withColumnRenamed("obs_date", "calendar_date"),
        "calendar_date",
    )
    return aligned.dropna(how="all", subset=["price", *regressor_names])


def research_panel_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = RESEARCH_START,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Join prices, daily regressors and lagged year-over-year changes on each ticker's trading days from ``start``.

    Writes the ``panel``, its ``null_counts``, and ``rejected_bars`` with the invalid price and index bars.
    """
    landing_zone = LandingZone(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    rejected = rejected_bars(filter_since(landing_zone.all_bars(), TRADING_DAYS, start))
    panel = save_tables(
        output_folder,
        panel=build_numeric_panel(landing_zone, start, regressors),
        rejected_bars=rejected,
    )["panel"]
    save(null_counts(panel, TRADING_DAYS), output_folder / "null_counts")
    return panel


def production_panel_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Write the daily job's ``panel`` of prices, regressors and news sentiment, failing on duplicate dates."""
    panel = refuse_repeated_dates(
        build_production_panel(LandingZone(spark, data_dir), regressors), TRADING_DAYS
    )
    return save(panel, resolve_output_folder(spark, output_dir) / "panel")


def research_dataset_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Build the research dataset: export ``panel_csv`` and ``sentiment_csv``, then join the files by date.

    Writes the joined ``dataset`` and the ``row_counts`` before and after the join. Fails if a
    sentiment file contains duplicate dates.
    """
    landing_zone = LandingZone(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    panel = build_numeric_panel(landing_zone, RESEARCH_START, regressors)
    write_tasks = [
        partial(write_dated_csv, panel, TRADING_DAYS, output_folder / "panel_csv"),
        partial(
            write_sentiment,
            build_research_sentiment(landing_zone, regressors.topic),
            output_folder / "sentiment_csv",
        ),
    ]
    panel_files, sentiment_files = run_concurrently(spark, write_tasks)
    panel = read_dated_csv(panel_files, panel.schema)
    sentiment = read_sentiment(sentiment_files)
    # The forward fill needs this shuffle anyway. Repartitioning here puts both row counts in the write stage.
    before_join = Counted(panel.repartition(*TRADING_DAYS.keys))
    after_join = Counted(join_sentiment(before_join.rows, sentiment))
    dataset = save(after_join.rows, output_folder / "dataset")
    save(
        row_counts(panel=before_join, sentiment=sentiment, dataset=after_join),
        output_folder / "row_counts",
    )
    return dataset


def panel_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the remaining nulls in the production panel per ticker and column."""
    return null_counts(
        build_production_panel(LandingZone(spark, data_dir)), TRADING_DAYS
    )


def panel_revision_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_run: datetime = EARLIER_RUN,
    start: date = PRODUCTION_START,
) -> DataFrame:
    """List the panel values changed since ``earlier_run`` by corrections, late-arriving rows or new monthly releases."""
    old_panel, new_panel = (
        build_numeric_panel(LandingZone(spark, data_dir, cutoff), start)
        for cutoff in (earlier_run, None)
    )
    return changed_values(old_panel, new_panel, TRADING_DAYS)
