"""Detect price outliers, such as bars quoted in the wrong unit, before they are used for model training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.operators.series import TRADING_DAYS
from morrow.operators.versions import last_fetched, newest_bars


@dataclass(frozen=True)
class SpikeRule:
    """Rolling median outlier rule: a spike is a price above ``median * factor`` or below ``median / factor``.

    The window covers the date's close and up to ``neighbours`` closes on each side. For an even count, the lower
    median is used. The window looks ahead, so the rule is suited to cleaning historical data; the latest closes are
    compared with earlier ones only.
    """

    neighbours: int = 5
    factor: float = 2.0

    def __post_init__(self):
        if self.neighbours < 0 or not self.factor >= 1:
            raise ValueError(f"need neighbours >= 0 and a factor >= 1, got {self}")

    def is_spike(self, price_col: str) -> Column:
        """Return whether ``price_col`` is a spike relative to the ``local_median`` column."""
        median = F.col("local_median")
        return (F.col(price_col) > median * self.factor) | (
            F.col(price_col) < median / self.factor
        )


def add_local_medians(valid_bars: DataFrame, rule: SpikeRule) -> DataFrame:
    """Return ``newest_bars`` with a ``local_median`` and a ``suspect`` flag for dates where any bar is a spike."""
    daily_bars = newest_bars(
        valid_bars,
        F.min("close_price").alias("lowest"),
        F.max("close_price").alias("highest"),
    )
    window_closes = F.collect_list("close_price").over(
        TRADING_DAYS.ordered.rowsBetween(-rule.neighbours, rule.neighbours)
    )
    return (
        daily_bars.withColumn("nearby", window_closes)
        .withColumn(
            "local_median",
            F.expr("sort_array(nearby)[shiftright(size(nearby) - 1, 1)]"),
        )
        .withColumn("suspect", rule.is_spike("lowest") | rule.is_spike("highest"))
        .drop("nearby", "lowest", "highest")
    )


def flag_spike_bars(
    valid_bars: DataFrame, daily_bars: DataFrame, rule: SpikeRule
) -> DataFrame:
    """Return all bars on the suspect dates in ``daily_bars``, with their ``local_median`` and an ``is_spike`` flag."""
    medians = daily_bars.filter("suspect").select(*TRADING_DAYS.columns, "local_median")
    return valid_bars.join(medians, TRADING_DAYS.columns).withColumn(
        "is_spike", rule.is_spike("close_price")
    )


def add_screened_closes(daily_bars: DataFrame, flagged_bars: DataFrame) -> DataFrame:
    """Add each date's spike count as ``spike_bars`` and its last-fetched non-spike bar, if any, as ``screened``."""
    spike_summary = flagged_bars.groupBy(*TRADING_DAYS.columns).agg(
        F.count_if("is_spike").alias("spike_bars"),
        last_fetched("close_price", ~F.col("is_spike")).alias("screened"),
    )
    screened = F.when(F.col("suspect"), F.col("screened")).otherwise(
        F.struct("fetched_at", "close_price")
    )
    joined = daily_bars.join(spike_summary, TRADING_DAYS.columns, "left").fillna(
        0, "spike_bars"
    )
    return joined.withColumn("screened", screened).drop("suspect")
