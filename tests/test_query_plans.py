"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from morrow.cli import JOBS
from morrow.datasets import build_production_panel
from morrow.operators.features import build_features
from morrow.sources.landed import LandingZone


@pytest.fixture
def plan_of(spark, small_feeds, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    # Disable automatic broadcast joins so the planner behaves as it would on full-size feeds.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(job) -> str:
        df = job(session, small_feeds)
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "closes_calendar_fill",
        "series_coverage_report",
        "trend_backtest_metrics",
        "trend_degree_sweep",
        "trend_detrend_full_history",
    ],
)
def test_deduplicates_before_single_ticker_shuffle_without_python_udfs(plan_of, name):
    plan = plan_of(JOBS[name])
    assert extract_shuffle_keys(plan) == ["ticker", "ticker, trade_date"]
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_packing_series_for_python_adds_no_shuffle(plan_of):
    assert extract_shuffle_keys(plan_of(JOBS["residual_autocorrelation"])) == [
        "ticker",
        "ticker, trade_date",
    ]


def test_closes_preceding_first_window_are_filtered_before_shuffle(
    plan_of, monkeypatch
):
    monkeypatch.setattr("morrow.models.fitting.checkpoint", lambda df: df)
    plan = plan_of(JOBS["adf_window_warnings"])
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(ticker#\d+, trade_date#", plan
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_feature_table_shuffles_prices_twice_before_broadcast_joins(plan_of):
    plan = plan_of(
        lambda spark, data_dir: build_features(
            build_production_panel(LandingZone(spark, data_dir))
        )
    )
    assert [keys for keys in extract_shuffle_keys(plan) if "ticker" in keys] == [
        "ticker",
        "ticker, trade_date",
    ]
    assert "SortMergeJoin [trade_date" not in plan
    assert plan.rindex("BroadcastHashJoin [trade_date") < plan.index(
        "Exchange hashpartitioning(ticker"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(JOBS["trend_backtest_metrics"])
    assert (
        "GreaterThanOrEqual(trade_date,2006-01-01), GreaterThan(close_price,0.0)"
        in plan
    )
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close_price:double,fetched_at:timestamp>"
        in plan
    )
    assert "LessThan(forecast_date,2026-01-01)" in plan_of(
        JOBS["model_comparison_report"]
    )


@pytest.mark.parametrize(
    "name",
    [
        "panel_null_counts",
        "sentiment_asof_trading_days",
        "sentiment_return_correlation",
    ],
)
def test_panel_start_filter_is_pushed_down_to_every_price_scan(plan_of, name):
    scans = re.findall(r"FileScan.*price_bars.*", plan_of(JOBS[name]))
    assert scans and all(
        "GreaterThanOrEqual(trade_date,2023-01-0" in scan for scan in scans
    )


def test_signals_are_broadcast(plan_of):
    plan = plan_of(JOBS["sentiment_return_correlation"])
    assert re.search(r"BroadcastHashJoin \[trade_date.*\[news_date.*BuildRight", plan)


def test_lexicon_udf_runs_once_and_only_daily_totals_are_shuffled(plan_of):
    plan = plan_of(JOBS["sentiment_late_revisions"])
    assert plan.count("ArrowEvalPython") == 1
    assert extract_shuffle_keys(plan) == ["topic, news_date"]


def test_month_status_does_not_shuffle_articles(plan_of):
    assert "struct(topic" not in plan_of(JOBS["collection_month_status"])


@pytest.mark.parametrize(
    "name",
    [
        "collection_match_counts",
        "daily_series_align",
        "live_forecast_settlement",
        "macro_daily_calendar",
        "macro_point_in_time",
        "ticker_peer_correlation",
        "walk_forward_splits",
    ],
)
def test_job_avoids_cartesian_products_nested_loops_and_row_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", plan_of(JOBS[name])
    )
