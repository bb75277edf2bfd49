"""Time series joins: aligning series by date, joining a shared signal, and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrow.operators.series import (
    SeriesSpec,
    forward_fill,
    sort_within_series,
    get_value_columns,
)
from morrow.operators.versions import last_fetched


def pivot_series(observations: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Pivot to one column per series and one row per ``obs_date`` on which any of them has a value.

    A single aggregation both deduplicates to the latest version and replaces a full outer join of the series.
    """
    non_null = observations.filter(
        F.col("series_id").isin(*series_ids) & F.isnotnull("obs_value")
    )
    latest_versions = [
        last_fetched("obs_value", F.col("series_id") == name).alias(name)
        for name in series_ids
    ]
    value_exprs = [f"`{name}`.obs_value AS `{name}`" for name in series_ids]
    return (
        non_null.groupBy("obs_date")
        .agg(*latest_versions)
        .selectExpr("obs_date", *value_exprs)
    )


def join_by_date(df: DataFrame, signal: DataFrame, date_col: str) -> DataFrame:
    """Left-join a signal shared by all series. A duplicate date in the signal fails the job to prevent row fan-out."""
    columns = [name for name in signal.columns if name != date_col]
    duplicate_error = (
        f"raise_error(concat('the signal holds a date twice: ', `{date_col}`))"
    )
    value_exprs = [
        F.expr(f"if(count(*) > 1, {duplicate_error}, max(`{name}`)) AS `{name}`")
        for name in columns
    ]
    # Safe to broadcast: grouping by date limits this side to 366 rows a year, regardless of the source feeds' size.
    by_date = F.broadcast(signal.groupBy(date_col).agg(*value_exprs))
    return df.join(by_date, date_col, "left").select(*df.columns, *columns)


def join_signal_with_fallback(
    df: DataFrame, signal: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Join a shared signal on the exact date, then forward-fill its columns within each series.

    Signal values on dates missing from a series are ignored; use ``asof_join`` to keep them.
    """
    # Shuffle and sort before the join, while the rows are still narrow.
    joined = join_by_date(sort_within_series(df, spec), signal, spec.time)
    return forward_fill(joined, spec, get_value_columns(signal, spec))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    spec: SeriesSpec,
    on: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest row of its ``right`` series at or before the date in ``on``.

    ``forward`` takes the earliest row at or after that date instead, and ``strict`` excludes exact
    matches. Unmatched left rows get nulls. Only the left side's distinct keys and dates enter the
    window, so the rows of a skewed key stay distributed across the cluster.
    """
    right_columns = [name for name in right.columns if name not in spec.keys]
    lookup_keys = (
        left.select(*spec.keys, on).distinct().withColumn("asked", F.lit(True))
    )
    candidates = right.select(
        *spec.keys,
        F.col(spec.time).alias(on),
        F.lit(False).alias("asked"),
        F.struct(*right_columns).alias("match"),
    )
    sort_order = [
        F.desc(on) if forward else F.asc(on),
        F.desc("asked") if strict else F.asc("asked"),
    ]
    window = (
        Window.partitionBy(*spec.keys)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        candidates.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("match", F.last("match", ignorenulls=True).over(window))
        .filter("asked")
        .select(*spec.keys, on, "match.*")
    )
    return left.join(matches, [*spec.keys, on], "left").select(
        *left.columns, *right_columns
    )
