"""Macro series jobs: latest values, month-end resampling, lagged year-over-year changes and point-in-time audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.functions.numbers import finite_or_null
from morrow.operators.calendars import (
    compute_daily_yoy_change,
    get_month_end_snapshots,
    resample_to_month_end,
    yearly_change,
)
from morrow.operators.panel import get_last_trading_day
from morrow.operators.series import MONTHS, OBSERVATIONS, filter_since
from morrow.operators.versions import newest_observations
from morrow.settings import DAILY_SERIES, HISTORY_START, MONTHLY_SERIES
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save_tables


def observations_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = HISTORY_START,
    core_series: Sequence[str] = (*DAILY_SERIES, *MONTHLY_SERIES),
) -> DataFrame:
    """Load ``core_series`` and all other macro series from ``start``, keeping the latest value per series and date.

    Writes ``observations``, which flags ``revised`` values, and ``absent_series``, which lists the
    requested core series that have no rows.
    """
    landing_zone = LandingZone(spark, data_dir)
    core = filter_since(landing_zone["core_observations"], OBSERVATIONS, start).filter(
        F.col("series_id").isin(*core_series)
    )
    macro = filter_since(landing_zone["macro_observations"], OBSERVATIONS, start)

    def get_latest_values(rows: DataFrame, feed: str) -> DataFrame:
        is_revised = ~F.equal_null(
            F.min(finite_or_null("obs_value")), F.max(finite_or_null("obs_value"))
        )
        latest = newest_observations(rows, is_revised.alias("revised"))
        return latest.select(
            F.lit(feed).alias("feed"), *OBSERVATIONS.columns, "obs_value", "revised"
        )

    requested_series = spark.tvf.explode(
        F.lit(list(core_series)).cast("array<string>")
    ).toDF("series_id")
    return save_tables(
        resolve_output_folder(spark, output_dir),
        observations=get_latest_values(core, "core").unionByName(
            get_latest_values(macro, "macro")
        ),
        absent_series=requested_series.join(
            core.select("series_id").distinct(), "series_id", "anti"
        ),
    )["observations"]


def month_end_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample macro series of any frequency to one value per month, with nulls for months without data."""
    return resample_to_month_end(LandingZone(spark, data_dir)["macro_observations"])


def macro_yoy_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes of macro series, lagged by one month to avoid look-ahead bias."""
    return yearly_change(LandingZone(spark, data_dir)["macro_observations"])


def macro_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the lagged year-over-year changes onto a daily calendar that ends on the last trading day."""
    landing_zone = LandingZone(spark, data_dir)
    return compute_daily_yoy_change(
        landing_zone["macro_observations"],
        get_last_trading_day(landing_zone["price_bars"]),
    )


def macro_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit look-ahead bias by comparing each series' value as of every month end with its final revised value."""
    observations = LandingZone(spark, data_dir)["macro_observations"]
    final_values = newest_observations(observations).withColumnsRenamed(
        {"obs_date": "known_date", "obs_value": "final_value"}
    )
    age_days = F.datediff("month_end", "known_date").alias("age_days")
    snapshots = get_month_end_snapshots(observations).join(
        final_values, ["series_id", "known_date"]
    )
    return snapshots.select(
        *MONTHS.columns, "known_date", "known_value", "final_value", age_days
    )


def series_rolling_mean(
    spark: SparkSession, data_dir: str, *, rows: int = 30
) -> DataFrame:
    """Compute each macro series' rolling mean over ``rows`` rows; null values count towards the window size."""
    return newest_observations(
        LandingZone(spark, data_dir)["macro_observations"]
    ).select(
        *OBSERVATIONS.columns,
        "obs_value",
        F.count("obs_value")
        .over(OBSERVATIONS.trailing(rows))
        .cast("int")
        .alias("frame_values"),
        OBSERVATIONS.rolling_mean("obs_value", rows).alias(f"mean_{rows}"),
    )
