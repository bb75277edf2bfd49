"""Jobs that build daily closes from raw price bars and profile them."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrow.functions.numbers import is_valid_price
from morrow.operators.calendars import expand_to_daily
from morrow.operators.profile import coverage
from morrow.operators.series import TRADING_DAYS, filter_since
from morrow.operators.spikes import (
    SpikeRule,
    add_screened_closes,
    flag_spike_bars,
    add_local_medians,
)
from morrow.operators.versions import (
    closes,
    last_fetched,
    newest_bars,
    rejected_bars,
    split_into_batches,
    filter_valid_bars,
)
from morrow.operators.walk_forward import raise_on_short_histories
from morrow.session import run_concurrently
from morrow.settings import (
    DAILY_WALK_FORWARD,
    HISTORY_START,
    PRODUCTION_START,
    RESEARCH_START,
    RESEARCH_WALK_FORWARD,
    TRADING_DAYS_PER_MONTH,
)
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import KeyedTable, save, save_tables, staging

RUN_DATE = date(2026, 6, 26)
DOWNLOAD_CUTOFFS = (datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 6, 1, tzinfo=UTC))


def closes_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Load price and index bars from ``start`` (inclusive) to ``run_date`` (exclusive).

    Writes ``closes``, partitioned by year so that date-range queries read few files, and ``rejected_bars``.
    Each close includes its counts of valid and invalid bars. Loads all tickers if ``tickers`` is None.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    bars = filter_since(
        LandingZone(spark, data_dir).all_bars(), TRADING_DAYS, start
    ).filter(F.col("trade_date") < run_date)
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(*tickers))
    is_valid = is_valid_price("close_price")
    daily_closes = bars.groupBy("feed", *TRADING_DAYS.columns).agg(
        last_fetched("close_price", is_valid)["close_price"].alias("close_price"),
        F.count_if(is_valid).alias("good_bars"),
        (F.count("*") - F.count_if(is_valid)).alias("bad_bars"),
    )
    valid_closes = daily_closes.filter("good_bars > 0").withColumn(
        "year", F.year("trade_date")
    )
    writes = [
        partial(save, valid_closes, output_folder / "closes", "year"),
        partial(save, rejected_bars(bars), output_folder / "rejected_bars"),
    ]
    return run_concurrently(spark, writes)[0].drop("year")


def closes_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = DOWNLOAD_CUTOFFS,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert bars into the ``closes`` table in batches split at ``cutoffs``, and return the table.

    Each batch rewrites only the affected year partitions. The merge is idempotent, so an interrupted
    job can safely be rerun.
    """
    bars = filter_valid_bars(LandingZone(spark, data_dir)["price_bars"]).withColumn(
        "first_fetched_at", F.col("fetched_at")
    )
    table = KeyedTable(
        resolve_output_folder(spark, output_dir) / "closes",
        bars.schema,
        ("ticker",),
        "trade_date",
        buckets,
    )
    for batch in split_into_batches(bars, "fetched_at", cutoffs):
        table.merge(
            batch,
            lambda df: newest_bars(
                df, F.min("first_fetched_at").alias("first_fetched_at")
            ),
        )
    return table.read()


def closes_spike_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Quarantine price spikes (unit errors or local outliers) and return each day's latest remaining close.

    Writes the result to ``screen``, all spikes to ``quarantine``, and the cleaned closes to ``screened_closes``.
    Set ``spark.morrow.feed.price_bars`` to the ``screened_closes`` folder to use it in place of the raw bars in any job.
    """
    valid_bars = filter_valid_bars(LandingZone(spark, data_dir)["price_bars"])
    with staging(spark) as stage:
        daily_medians = stage(add_local_medians(valid_bars, rule))
        flagged_bars = stage(flag_spike_bars(valid_bars, daily_medians, rule))
        screened_days = add_screened_closes(daily_medians, flagged_bars)
        columns = (
            "close_price AS price",
            "local_median",
            "spike_bars",
            "screened.close_price AS screened_price",
        )
        return save_tables(
            resolve_output_folder(spark, output_dir),
            screen=screened_days.selectExpr(*TRADING_DAYS.columns, *columns),
            quarantine=flagged_bars.filter("is_spike").drop("is_spike"),
            screened_closes=screened_days.filter(F.isnotnull("screened")).select(
                *TRADING_DAYS.columns, "screened.*"
            ),
        )["screen"]


def closes_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ticker to calendar days, forward-filling closes over weekends, holidays and trading halts."""
    return expand_to_daily(
        closes(LandingZone(spark, data_dir)["price_bars"]), TRADING_DAYS
    ).select(
        "ticker",
        "calendar_date",
        F.col("trade_date").alias("close_date"),
        "price",
        F.datediff("calendar_date", "trade_date").alias("stale_days"),
    )


def series_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticker's raw history: row count, dates with and without a valid close, date range and longest gap."""
    return coverage(
        LandingZone(spark, data_dir)["price_bars"],
        TRADING_DAYS,
        is_valid_price("close_price"),
    )


def series_edge_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    head: int = 3,
    tail: int = TRADING_DAYS_PER_MONTH,
) -> DataFrame:
    """Return each ticker's first ``head`` and last ``tail`` closes, with the direction of each price change."""
    flagged_closes = closes(LandingZone(spark, data_dir)["price_bars"]).select(
        *TRADING_DAYS.columns,
        TRADING_DAYS.index().alias("t"),
        "price",
        TRADING_DAYS.direction("price").alias("direction"),
        TRADING_DAYS.among_first(head).alias("in_head"),
        TRADING_DAYS.among_last(tail).alias("in_tail"),
    )
    return flagged_closes.filter("in_head OR in_tail")


def history_sufficiency_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check whether each ticker has enough closes for the daily job and for the research backtests.

    ``kept_from`` is the first date that the job would use. If ``strict`` is set, insufficient history
    raises ``ShortHistoryError`` with the required and actual row counts.
    """
    job_configs = {
        "daily": (PRODUCTION_START, DAILY_WALK_FORWARD),
        "research": (RESEARCH_START, RESEARCH_WALK_FORWARD),
    }
    valid_date = F.when(is_valid_price("close_price"), F.col("trade_date")).alias(
        "trade_date"
    )
    dates = (
        LandingZone(spark, data_dir)["price_bars"]
        .select("ticker", valid_date)
        .distinct()
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    )
    checks = [
        F.expr(
            f"""struct('{job}' AS job, {walk_forward.rows_needed} AS rows_needed,
            count_if(trade_date >= '{start}') AS rows_found,
            count_if(trade_date >= '{start}') >= {walk_forward.rows_needed} AS enough,
            max(trade_date) FILTER (WHERE trade_date >= '{start}' AND from_end = {walk_forward.rows_needed}) AS kept_from)"""
        )
        for job, (start, walk_forward) in job_configs.items()
    ]
    per_ticker = (
        dates.withColumn("from_end", recency_rank)
        .groupBy("ticker")
        .agg(F.array(*checks).alias("jobs"))
    )
    report = per_ticker.select("ticker", F.inline("jobs"))
    if strict:
        raise_on_short_histories(report.filter("NOT enough"))
    return report
