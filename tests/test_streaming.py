"""Tests for late, corrected and duplicate streaming data, and failures between writes. All data is synthetic."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from morrow.datasets import build_numeric_panel
from morrow.plans.macro_sql import MACRO_YOY_LAGGED
from morrow.plans.panels_sql import RECENT_PANEL
from morrow.settings import PRODUCTION_START
from morrow.sources.landed import SCHEMAS, LandingZone
from morrow.sources.tables import KeyedTable, load_table
from morrow.streaming import panel
from morrow.streaming.macro import follow_yearly_changes
from morrow.streaming.news import (
    follow_collection,
    follow_daily_sentiment,
    stream_daily_sentiment,
)
from morrow.streaming.panel import FEEDS, follow_panel
from tests.odd_feeds import LEXICON
from tests.support import (
    make_response_body,
    make_article,
    assert_same_rows,
    at,
    make_bar,
    write_inbox_file,
    read_feed_rows,
    write_feeds,
    make_nightly_bars,
    make_observation,
    page,
    random_walk,
    run_duckdb_query,
    to_sorted_tuples,
)
from tests.test_sql_agreement import get_job_sql


@pytest.fixture
def inbox(out):
    return out / "inbox"


def test_release_upserts_affected_months_without_rewriting_earlier_years(
    inbox, out, tmp_path
):
    batches = [
        [make_observation("cpi", date, 100.0) for date in ("2019-03-01", "2020-11-01")],
        [make_observation("cpi", "2022-02-01", 110.0)],
        [
            make_observation("cpi", "2022-02-01", 111.0, at("2026-02-01")),
            make_observation("cpi", "2022-03-01", None),
        ],
    ]
    for step, rows in enumerate(batches, start=1):
        write_inbox_file(inbox, "macro_observations", rows)
        changes = follow_yearly_changes(inbox, out)
        cumulative_feeds = write_feeds(
            tmp_path / f"step{step}", macro_observations=sum(batches[:step], [])
        )
        assert_same_rows(changes, run_duckdb_query(MACRO_YOY_LAGGED, cumulative_feeds))
    assert [
        path.split("/")[-2][-4:]
        for path in changes.inputFiles()
        if "/v00000001/" in path
    ] == ["2019"]


def test_batch_replayed_after_write_is_counted_once(spark, inbox, out, monkeypatch):
    run_stream = partial(
        follow_daily_sentiment,
        inbox,
        out,
        spark.createDataFrame(LEXICON, SCHEMAS["sentiment_lexicon"]),
    )
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError

    write_inbox_file(inbox, "news_articles", [make_article("a", "good")] * 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        run_stream()
    write_inbox_file(inbox, "news_articles", [make_article("b", "plain")])
    assert to_sorted_tuples(run_stream(), "articles", "sentiment") == [
        (4, pytest.approx(0.75 * 0.4404))
    ]


def test_restarting_replay_is_idempotent(spark, odd_feeds, out):
    first_result = stream_daily_sentiment(spark, odd_feeds, out.path)
    assert_same_rows(
        stream_daily_sentiment(spark, odd_feeds, out.path), first_result, 0
    )


def test_late_pages_extend_month_and_late_rate_limit_retracts_run(inbox, out):
    def ingest_pages(*pages) -> tuple[list, list]:
        write_inbox_file(inbox, "news_pages", list(pages))
        status = [row[2:] for row in to_sorted_tuples(follow_collection(inbox, out))]
        return status, [
            text
            for (text,) in to_sorted_tuples(load_table(out / "articles"), "abstract")
        ]

    first_page = page(1, "2026-01", 0, make_response_body("a"))
    assert ingest_pages(
        first_page,
        page(1, "2026-01", 2, make_response_body("c")),
        page(1, "2026-02", 0, make_response_body("d")),
    )[1] == ["a", "d"]
    assert ingest_pages(first_page, page(1, "2026-01", 1, make_response_body("b")))[
        1
    ] == ["a", "b", "c", "d"]
    assert ingest_pages(page(1, "2026-01", 3, None, 429)) == (
        [(3, "rate_limited", False, 0), (1, "absent", False, 0)],
        [],
    )


def test_streaming_panel_matches_batch_panel_after_each_update(inbox, out, tmp_path):
    cpi = [
        make_observation("cpi", month, value)
        for month, value in (("2022-10-01", 100.0), ("2023-10-01", 104.0))
    ]
    batches = [
        ("core_observations", [make_observation("dxy", "2023-12-27", 5.0), *cpi]),
        (
            "price_bars",
            make_nightly_bars("A", "2023-12-28", [1, 2, 3, 4])
            + make_nightly_bars("B", "2023-12-27", [5, 6, 7, 8]),
        ),
        ("price_bars", [make_bar("A", "2023-12-27", 0.5)]),
        ("core_observations", [make_observation("cpi", "2023-11-01", None)]),
        (
            "price_bars",
            [make_bar("A", "2020-01-01", 0.5), make_bar("A", "2024-01-02", -1.0)],
        ),
        ("index_bars", [make_bar("vix", "2024-01-01", 20.0)]),
    ]
    cumulative_rows = {feed: [] for feed in FEEDS}
    for step, (feed, rows) in enumerate(batches):
        write_inbox_file(inbox, feed, rows)
        cumulative_rows[feed] += rows
        actual = follow_panel(inbox, out)
        assert_same_rows(
            actual,
            run_duckdb_query(
                RECENT_PANEL, write_feeds(tmp_path / f"step{step}", **cumulative_rows)
            ),
        )
    assert len({path.split("/")[-3] for path in actual.inputFiles()}) == 2


def test_release_after_missing_months_updates_earlier_dates(inbox, out):
    cpi_by_month = {
        "2022-07-01": 100.0,
        "2022-08-01": 100.0,
        "2023-07-01": 102.0,
        "2023-08-01": 110.0,
    }
    write_inbox_file(
        inbox,
        "core_observations",
        [make_observation("cpi", *entry) for entry in cpi_by_month.items()],
    )
    write_inbox_file(
        inbox,
        "price_bars",
        [make_bar("A", "2023-10-02", 1.0), make_bar("A", "2023-10-31", 1.0)],
    )
    assert (
        to_sorted_tuples(follow_panel(inbox, out), "cpi_yoy")
        == [(pytest.approx(2),)] * 2
    )
    write_inbox_file(
        inbox, "core_observations", [make_observation("cpi", "2023-11-01", 111.0)]
    )
    assert (
        to_sorted_tuples(follow_panel(inbox, out), "cpi_yoy")
        == [(pytest.approx(10),)] * 2
    )


def test_fetch_order_replay_matches_batch_panel_across_missing_month(
    spark, small_feeds, inbox, out
):
    feeds, since = {feed: read_feed_rows(small_feeds, feed) for feed in FEEDS}, at(
        "1970-01-01"
    )
    for until in map(at, ("2025-04-02", "2025-04-25", "2025-05-25")):
        for feed, rows in feeds.items():
            write_inbox_file(
                inbox, feed, [row for row in rows if since <= row["fetched_at"] < until]
            )
        expected, since = (
            build_numeric_panel(
                LandingZone(spark, small_feeds, until), PRODUCTION_START
            ),
            until,
        )
        assert_same_rows(follow_panel(inbox, out), expected)


@contextmanager
def unreadable(files: list[str]):
    """Temporarily corrupt the files so that reading any of them fails the test."""
    original_contents = {
        Path(urlparse(file).path): Path(urlparse(file).path).read_bytes()
        for file in files
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"unreadable")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


BARS = make_nightly_bars("A", "2023-01-02", random_walk(1, 786))
NEW_BARS = [*BARS[-3:], *make_nightly_bars("new", "2026-01-01", [1, 2, 3, 4, 5])]
# All 2025 values are null, so the 2026 year-over-year changes must look back to 2024.
MONTHS = [f"{2018 + n // 12}-{n % 12 + 1:02}-01" for n in range(98)]
RELEASES = [
    make_observation("x", month, None if "2025" in month else n + 1.0)
    for n, month in enumerate(MONTHS)
]


@pytest.mark.parametrize(
    ("job", "follow", "feed", "history", "night", "year"),
    [
        (
            "stream_macro_yoy",
            follow_yearly_changes,
            "macro_observations",
            RELEASES[:-2],
            RELEASES[-2:],
            2022,
        ),
    ],
)
def test_incremental_run_skips_years_outside_lookback_window(
    out, tmp_path, job, follow, feed, history, night, year
):
    write_inbox_file(out / "inbox", feed, history)
    follow(out / "inbox", out)
    write_inbox_file(out / "inbox", feed, night)
    with unreadable(
        [
            file
            for file in load_table(out / "inputs").inputFiles()
            if f"_{year}/" in file
        ]
    ):
        actual = follow(out / "inbox", out).toArrow()
    assert_same_rows(
        actual,
        run_duckdb_query(
            get_job_sql(job), write_feeds(tmp_path / "feeds", **{feed: history + night})
        ),
    )


def test_incremental_run_does_not_read_or_rewrite_earlier_years(inbox, out):
    write_inbox_file(
        inbox, "core_observations", [make_observation("dxy", "2023-06-01", 5.0)]
    )
    write_inbox_file(
        inbox,
        "price_bars",
        [
            make_bar(ticker, date, 1.0)
            for ticker in "AB"
            for date in ("2023-06-01", "2024-06-03")
        ],
    )
    write_inbox_file(inbox, "price_bars", [make_bar("A", "2025-03-03", 1.0)])
    follow_panel(inbox, out)
    oldest_files = [
        file
        for name in ("closes", "panel")
        for file in load_table(out / name).inputFiles()
        if "_2023/" in file
    ]
    write_inbox_file(
        inbox,
        "price_bars",
        [make_bar("A", "2025-03-04", 2.0), make_bar("B", "2025-03-04", 3.0)],
    )
    write_inbox_file(inbox, "index_bars", [make_bar("vix", "2025-03-04", 20.0)])
    with unreadable(oldest_files):
        actual = follow_panel(inbox, out)
    assert to_sorted_tuples(actual.filter("price > 1"), "ticker", "dxy", "vix") == [
        ("A", 5, 20),
        ("B", 5, 20),
    ]
    assert oldest_files and set(oldest_files) <= {
        *actual.inputFiles(),
        *load_table(out / "closes").inputFiles(),
    }
