"""Resample time series to month-end or daily frequency and compute year-over-year changes.

Gaps are filled by exploding each row up to the next one, which avoids joining a calendar table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.functions.dates import (
    explode_date_range,
    to_local_date,
    explode_month_range,
)
from morrow.functions.numbers import is_finite
from morrow.operators.series import MONTHS, OBSERVATIONS, SeriesSpec, filter_since
from morrow.settings import HISTORY_START

MONTHS_PER_YEAR = 12


def expand_to_daily(
    df: DataFrame, spec: SeriesSpec, until: Column | None = None
) -> DataFrame:
    """Upsample to one row per ``calendar_date`` by repeating each row until the next one in its series.

    Each series ends at its last row, or is truncated or extended to the date ``until`` if given.
    """
    valid_from = F.col(spec.time)
    day_before_next = F.date_sub(spec.lead(spec.time), 1)
    valid_to = (
        F.coalesce(day_before_next, valid_from)
        if until is None
        else F.when(day_before_next < until, day_before_next).otherwise(until)
    )
    ranges = df.withColumn("held_until", valid_to)
    return ranges.withColumn(
        "calendar_date", explode_date_range(valid_from, F.col("held_until"))
    ).drop("held_until")


def fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Forward-fill missing months from the previous month-end row, flagging the added rows as ``carried``."""
    month_end = F.col("month_end")
    ranges = monthly.withColumn(
        "held_until",
        F.coalesce(F.last_day(F.add_months(MONTHS.lead(month_end), -1)), month_end),
    )
    months = ranges.withColumn(
        "month", explode_month_range(month_end, F.col("held_until"))
    )
    months = months.withColumns(
        {"carried": F.col("month") > month_end, "month_end": F.last_day("month")}
    )
    return months.drop("held_until", "month")


def split_ranges_by_month(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Split each inclusive date range into one row per month, with clipped bounds ``begin_date`` and ``end_date``."""
    months = df.withColumn("month", explode_month_range(start, end))
    bounds = {
        "begin_date": F.greatest("month", start),
        "end_date": F.least(F.last_day("month"), end),
    }
    return months.withColumns(bounds).drop("month")


def resample_to_month_end(observations: DataFrame) -> DataFrame:
    """Return ``last_value`` and its ``last_date`` per series and month. Both are null in a month without a value."""
    monthly = _get_latest_per_month(observations, F.col("obs_date"))
    observed = F.when(~F.col("carried"), F.col("latest"))
    return fill_missing_months(monthly).select(
        *MONTHS.columns,
        observed["obs_date"].alias("last_date"),
        observed["obs_value"].alias("last_value")
    )


def yearly_change(observations: DataFrame) -> DataFrame:
    """Compute forward-filled month-end values, their year-over-year percent change, and its one-month lag.

    The lag models the publication delay. It adds no row, so the latest change is not used until
    another month of data arrives.
    """
    return (
        resample_to_month_end(filter_since(observations, OBSERVATIONS, HISTORY_START))
        .select(*MONTHS.columns, MONTHS.filled("last_value").alias("month_value"))
        .withColumn("yoy", MONTHS.percent_change("month_value", MONTHS_PER_YEAR))
        .withColumn("yoy_lagged", MONTHS.lag("yoy"))
    )


def compute_daily_yoy_change(observations: DataFrame, end_date: Column) -> DataFrame:
    """Return the lagged year-over-year change for each day up to ``end_date``, both as-of and forward-filled."""
    monthly = yearly_change(observations).select(
        *MONTHS.columns,
        F.col("yoy_lagged").alias("asof_yoy"),
        MONTHS.filled("yoy_lagged").alias("filled_yoy")
    )
    daily = expand_to_daily(monthly, MONTHS, until=end_date)
    return daily.select(
        "series_id", "calendar_date", "month_end", "asof_yoy", "filled_yoy"
    )


def get_month_end_snapshots(observations: DataFrame) -> DataFrame:
    """Return point-in-time snapshots: the latest-dated value fetched by each month end, in the version current then."""
    monthly = _get_latest_per_month(
        observations.filter(is_finite("obs_value")), to_local_date("fetched_at")
    )
    snapshots = monthly.withColumn("latest", F.max("latest").over(MONTHS.so_far))
    return fill_missing_months(snapshots).select(
        *MONTHS.columns,
        F.col("latest.obs_date").alias("known_date"),
        F.col("latest.obs_value").alias("known_value")
    )


def _get_latest_per_month(observations: DataFrame, date_col: Column) -> DataFrame:
    """Select each month's latest date with a finite value, and that date's latest version, in one aggregation."""
    version = F.when(
        is_finite("obs_value"), F.struct("obs_date", "fetched_at", "obs_value")
    )
    return observations.groupBy(
        "series_id", F.last_day(date_col).alias("month_end")
    ).agg(F.max(version).alias("latest"))
