"""Helpers for building small test feeds and comparing results regardless of row order."""

import json
import math
import os
import time
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrow.settings import TreeSettings
from morrow.sources.landed import SCHEMAS

NAN, INF = math.nan, math.inf
FETCHED_AT = datetime(2026, 1, 5, tzinfo=UTC)
# For testing data flow into and out of the models. Model quality is tested with the default settings.
SMALL_TREE_SETTINGS = TreeSettings(trees=12, learning_rate=0.4)

day = date.fromisoformat


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def weekdays(start_date: str, count: int) -> list[date]:
    return list(pd.bdate_range(start_date, periods=count).date)


def random_walk(seed: int, count: int, start: float = 100.0) -> np.ndarray:
    return start * np.exp(np.random.default_rng(seed).normal(0, 0.01, count).cumsum())


def make_bar(ticker, trade_date, close, fetched=FETCHED_AT) -> dict:
    return {
        "ticker": ticker,
        "trade_date": day(str(trade_date)),
        "close_price": close,
        "fetched_at": fetched,
    }


def make_nightly_bars(ticker: str, start_date: str, prices) -> list[dict]:
    days = weekdays(start_date, len(prices))
    return [
        make_bar(ticker, d, float(price), at(str(d)) + timedelta(hours=23))
        for d, price in zip(days, prices)
    ]


def make_observation(series, obs_date, value, fetched=FETCHED_AT) -> dict:
    return {
        "series_id": series,
        "obs_date": day(str(obs_date)),
        "obs_value": value,
        "fetched_at": fetched,
    }


def make_article(
    article_id, abstract, pub_date="2024-01-08T10:00:00+0000", **overrides
) -> dict:
    defaults = {"topic": "economy", "shard_id": 1, "fetched_at": FETCHED_AT}
    return {
        "article_id": article_id,
        "abstract": abstract,
        "pub_date": pub_date,
        **defaults,
        **overrides,
    }


def make_response_body(*abstracts, pub_date="2026-03-12T10:00:00+0000") -> str:
    docs = [
        {"article_id": f"a{n}", "abstract": text, "pub_date": pub_date}
        for n, text in enumerate(abstracts)
    ]
    return json.dumps({"status": "OK", "response": {"docs": docs}})


def page(
    run_id, month: str, page_no, body, status=200, topic="economy", fetched=FETCHED_AT
) -> dict:
    begin_date = day(f"{month}-01")
    date_fields = {
        "begin_date": begin_date,
        "end_date": begin_date + timedelta(days=27),
        "fetched_at": fetched,
    }
    return {
        "run_id": run_id,
        "topic": topic,
        "page_no": page_no,
        "http_status": status,
        "body": body,
        **date_fields,
    }


def _write(path: Path, feed: str, rows: list) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[feed]))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_feeds(data_dir: Path, **feeds: list) -> str:
    """Write one Parquet file per landed feed. Omitted feeds are written with no rows."""
    for feed in SCHEMAS:
        _write(data_dir / f"{feed}.parquet", feed, feeds.pop(feed, []))
    assert not feeds
    return str(data_dir)


def write_inbox_file(inbox, feed: str, rows: list, days_old: int = 0) -> None:
    """Add a Parquet file to a stream's input directory."""
    path = Path(inbox.path) / feed / f"{uuid.uuid4().hex}.parquet"
    mtime = time.time() - days_old * 86_400
    _write(path, feed, rows)
    os.utime(path, (mtime, mtime))


def read_feed_rows(data_dir: str, feed: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{feed}.parquet").to_pylist()


def create_closes_df(spark, start_date: str = "2020-01-01", **series) -> DataFrame:
    frames = [
        pd.DataFrame(
            {
                "ticker": ticker,
                "trade_date": weekdays(start_date, len(prices)),
                "price": np.asarray(prices, float),
            }
        )
        for ticker, prices in series.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(frames), preserve_index=False)
    )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for feed in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM '{data_dir}/{feed}.parquet'"
            )
        return pa.table(conn.sql(query))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order, using floating-point columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns or table.column_names)
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is not None, str(row[i]) if isinstance(row[i], list) else row[i])
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == expected_row or _is_close(
            list(row), list(expected_row), tolerance
        ), f"{row} != {expected_row}"


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
