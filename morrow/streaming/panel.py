"""Incremental updates to the numeric panel from three streams: prices, indices and macro releases."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.operators.joins import join_by_date
from morrow.operators.panel import (
    get_last_trading_day,
    select_regressor_observations,
    build_daily_regressors,
)
from morrow.operators.series import TRADING_DAYS, forward_fill
from morrow.operators.versions import (
    select_closes,
    newest_bars,
    newest_observations,
    filter_valid_bars,
)
from morrow.session import checkpoint, run_concurrently
from morrow.settings import PRODUCTION_START, REGRESSORS, Regressors
from morrow.sources.folders import Folder, resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import KeyedTable
from morrow.streaming.inbox import arriving, drain, replay

FEEDS = ("price_bars", "index_bars", "core_observations")


def follow_panel(
    inbox: Folder,
    out: Folder,
    start: date = PRODUCTION_START,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Upsert each micro-batch into ``closes`` and ``observations``, and rewrite the affected ``panel`` rows.

    Values are only forward-filled, so each ticker is rebuilt from the first date on which its
    closes or the regressors changed. Its last panel row before that date seeds the fill, so a nightly
    load does not scan earlier years. The three streams share one query and one checkpoint, which
    ensures the panel has a single writer.
    """
    bars = filter_valid_bars(arriving(inbox, "price_bars"), start)
    releases = select_regressor_observations(
        arriving(inbox, "index_bars"), arriving(inbox, "core_observations"), regressors
    )
    values_ddl = ", ".join(
        f"`{name}` double" for name in ("price", *regressors.columns)
    )
    closes = KeyedTable(out / "closes", bars.schema, TRADING_DAYS.keys, "trade_date")
    observations = KeyedTable(out / "observations", releases.schema, ("series_id",))
    panel = KeyedTable(
        out / "panel",
        f"ticker string, trade_date date, {values_ddl}",
        TRADING_DAYS.keys,
        "trade_date",
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch = checkpoint(batch)
        affected_bars = batch.filter("ticker IS NOT NULL")
        new_releases = batch.filter("series_id IS NOT NULL")
        merge_tasks = partial(closes.merge, affected_bars, newest_bars), partial(
            observations.merge, new_releases, newest_observations
        )
        run_concurrently(out.spark, merge_tasks)
        if first_changed_date := _find_first_changed_date(
            new_releases, observations.read(), regressors
        ):
            affected_bars = affected_bars.unionByName(
                closes.read(since=first_changed_date), allowMissingColumns=True
            )
        start_dates = checkpoint(
            affected_bars.groupBy("ticker").agg(F.min("trade_date").alias("trade_date"))
        )

        prices = closes.rows_from(start_dates)
        daily_regressors = build_daily_regressors(
            observations.read(), start, get_last_trading_day(prices), regressors
        )
        joined = join_by_date(
            select_closes(prices), daily_regressors, "trade_date"
        ).withColumn("rebuilt", F.lit(True))
        seeded = joined.unionByName(
            panel.last_before(start_dates), allowMissingColumns=True
        )
        rebuilt = checkpoint(
            forward_fill(seeded, TRADING_DAYS, regressors.columns)
            .filter("rebuilt")
            .drop("rebuilt")
        )
        panel.replace(rebuilt.select(TRADING_DAYS.columns), rebuilt)

    drain(bars.unionByName(releases, allowMissingColumns=True), process_batch, out)
    return panel.read()


def stream_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Update the numeric panel as prices, indices and macro releases arrive in separate streams."""
    follow_fn = partial(follow_panel, regressors=regressors)
    return replay(
        follow_fn,
        LandingZone(spark, data_dir),
        FEEDS,
        resolve_output_folder(spark, output_dir),
    )


def _find_first_changed_date(
    new_releases: DataFrame, observations: DataFrame, regressors: Regressors
) -> date | None:
    """Return the earliest date whose regressors a batch can affect, or None if it has no releases.

    A monthly observation that follows a gap also causes the missing months to be filled, so a monthly
    series is affected from its last observation date before the batch.
    """
    earliest_dates = new_releases.groupBy("series_id").agg(
        F.min("obs_date").alias("earliest")
    )
    is_prior_monthly = F.col("series_id").isin(*regressors.monthly) & (
        F.col("obs_date") < F.col("earliest")
    )
    affected_from = F.coalesce(
        F.max(F.when(is_prior_monthly, F.col("obs_date"))), F.min("earliest")
    ).alias("reach")
    return (
        observations.join(earliest_dates, "series_id")
        .groupBy("series_id")
        .agg(affected_from)
        .agg(F.min("reach"))
        .first()[0]
    )
