"""Window operations over many time series at once. All window frames are measured in rows, not days.

Inputs must already be deduplicated to one row per series and date (see ``morrow.operators.versions``).
This makes it safe to partition a window by series: however many versions of a hot key were ingested,
its partition size is bounded by the number of dates.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from morrow.functions.dates import month_start
from morrow.functions.numbers import direction

# ``prefilter_recent_rows`` broadcasts at most this many dates, regardless of the number of series.
SERIES_BUCKETS = 1 << 18


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys and time column of a set of series, with methods that build window expressions."""

    keys: tuple[str, ...]
    time: str

    @property
    def columns(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @cached_property
    def ordered(self) -> WindowSpec:
        """A window partitioned by series and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @cached_property
    def so_far(self) -> WindowSpec:
        """An expanding window from the start of the series to the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def whole(self) -> WindowSpec:
        """An unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a rolling window of the current row and up to ``window_size - 1`` preceding rows."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def over(self, function_sql: str) -> str:
        """Return SQL for a window function over ``ordered``. For many columns, SQL text is much faster to build."""
        return f"{function_sql} OVER (PARTITION BY {', '.join(f'`{key}`' for key in self.keys)} ORDER BY `{self.time}`)"

    def index(self) -> Column:
        """Return the zero-based row number within the series."""
        return F.expr(f"{self.over('row_number()')} - 1L")

    def length(self) -> Column:
        """Return the number of rows in the series."""
        return F.count("*").over(self.whole)

    def lag(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier."""
        return F.lag(column, offset).over(self.ordered)

    def lead(self, column: Column | str) -> Column:
        """Return the next row's value."""
        return F.lead(column).over(self.ordered)

    def filled(self, column: Column | str) -> Column:
        """Forward-fill the column with its last non-null value, with no limit on the gap."""
        return F.last(column, ignorenulls=True).over(self.so_far)

    def percent_change(self, column: str, offset: int) -> Column:
        """Return the percent change from ``offset`` rows earlier, or null if that value is null or 0."""
        return 100 * (F.try_divide(column, self.lag(column, offset)) - 1)

    def rolling_mean(
        self, column: str, window_size: int = 30, min_values: int = 1
    ) -> Column:
        """Return the mean over the trailing window, or null if it has fewer than ``min_values`` non-null values."""
        window = self.trailing(window_size)
        return F.when(
            F.count(column).over(window) >= min_values, F.avg(column).over(window)
        )

    def direction(self, column: str, flat_tolerance: float = 0.0) -> Column:
        """Return the sign of the change from the previous row (1, 0 or -1), or null for the first row."""
        return direction(F.col(column), self.lag(column), flat_tolerance)

    def among_first(self, n: int) -> Column:
        """Return whether the row is one of the first ``n`` in its series."""
        return F.row_number().over(self.ordered) <= n

    def among_last(self, n: int) -> Column:
        """Return whether the row is one of the last ``n`` in its series."""
        return self.index() >= self.length() - n

    def every_nth(self, step: int) -> Column:
        """Return true for the first row and every ``step``-th row after it."""
        return self.index() % step == 0


TRADING_DAYS = SeriesSpec(("ticker",), "trade_date")
OBSERVATIONS = SeriesSpec(("series_id",), "obs_date")
MONTHS = SeriesSpec(("series_id",), "month_end")
NEWS_DAYS = SeriesSpec(("topic",), "news_date")
FORECASTS = SeriesSpec(("ticker",), "forecast_date")
MODEL_FORECASTS = SeriesSpec(("ticker", "model_name"), "forecast_date")


def get_value_columns(df: DataFrame, spec: SeriesSpec) -> list[str]:
    """Return all columns except the key and time columns, in schema order."""
    return [name for name in df.columns if name not in spec.columns]


def filter_since(df: DataFrame, spec: SeriesSpec, start: date | None) -> DataFrame:
    """Keep rows dated on or after ``start``, or all rows if ``start`` is None."""
    return df.filter(F.col(spec.time) >= start) if start else df


def forward_fill(df: DataFrame, spec: SeriesSpec, columns: Iterable[str]) -> DataFrame:
    """Forward-fill the given columns within each series. Leading nulls remain null."""
    return df.withColumns({name: spec.filled(name) for name in columns})


def add_lags(
    df: DataFrame, spec: SeriesSpec, lags: Mapping[str, Iterable[int]]
) -> DataFrame:
    """Append a ``<column>_lag_<n>`` column for each column and row offset in ``lags``."""
    lag_exprs = [
        f"{spec.over(f'lag(`{column}`, {lag})')} AS `{column}_lag_{lag}`"
        for column, offsets in lags.items()
        for lag in offsets
    ]
    return df.selectExpr("*", *lag_exprs)


def add_trailing_aggregate(
    df: DataFrame,
    spec: SeriesSpec,
    column: str,
    n: int,
    agg_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add ``earlier``: ``agg_fn`` over the last ``n`` rows with a non-null ``column``, excluding the current row."""
    non_null_spec = SeriesSpec((*spec.keys, "known"), spec.time)
    df = df.repartition(*spec.keys).withColumn("known", F.isnotnull(column))
    df = df.withColumn(
        "earlier", F.when(F.col("known"), agg_fn(non_null_spec.trailing(n)))
    )
    preceding_window = spec.ordered.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(
        "earlier", F.last("earlier", ignorenulls=True).over(preceding_window)
    ).drop("known")


def take_last_n_rows(df: DataFrame, spec: SeriesSpec, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series. Spark applies the limit to each partition before the shuffle."""
    row_number_desc = F.row_number().over(
        Window.partitionBy(*spec.keys).orderBy(F.desc(spec.time))
    )
    return (
        df.withColumn("from_end", row_number_desc)
        .filter(F.col("from_end") <= n)
        .drop("from_end")
    )


def prefilter_recent_rows(df: DataFrame, spec: SeriesSpec, n: int) -> DataFrame:
    """Return a superset of each series' last ``n`` rows, filtered by date so that older rows are never shuffled.

    ``df`` is scanned twice, first for its dates only. Spark pushes both steps down to the scan, ahead of any
    version deduplication. Series in the same hash bucket share the earliest start date that any of them needs.
    """
    date_col = F.col(spec.time)
    bucket = F.pmod(F.xxhash64(*spec.keys), F.lit(SERIES_BUCKETS))
    # Count days with a bitmask: unlike a distinct count, this shuffles one row per month instead of one per day.
    day_count = F.expr(f"bit_count(bit_or(shiftleft(1L, day(`{spec.time}`)))) AS days")
    monthly_counts = df.groupBy(*spec.keys, month_start(date_col).alias("month")).agg(
        day_count
    )
    later_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent_months = monthly_counts.withColumn(
        "later_days", F.sum("days").over(later_window)
    ).filter(F.zeroifnull("later_days") < n)
    start_dates = recent_months.groupBy(bucket.alias("series_bucket")).agg(
        F.min("month").alias("needed_from")
    )
    join_condition = (bucket == F.col("series_bucket")) & (
        date_col.isNull() | (date_col >= F.col("needed_from"))
    )
    return df.join(F.broadcast(start_dates), join_condition, "semi")


def sort_within_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Repartition by series and sort each series by time, avoiding a global sort."""
    return df.repartition(*spec.keys).sortWithinPartitions(*spec.columns)


def collect_sorted_array(column: str, order_by: str) -> Column:
    """Aggregate a series' non-null values into an array sorted by the ``order_by`` column."""
    element_sql = f"if(`{column}` IS NULL, NULL, struct(`{order_by}` AS place, `{column}` AS value))"
    return F.expr(f"sort_array(collect_list({element_sql})).value")
