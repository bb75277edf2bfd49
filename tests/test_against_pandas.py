"""Compare panels, features and screens on the edge-case feeds with per-ticker pandas reference implementations."""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from morrow.cli import JOBS
from tests import brute_force
from tests.support import assert_same_rows

# Some series are constant or too short, so their correlations are expected to be NaN.
pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")

DAILY_INDICATORS = ("dxy", "real_yield_10y", "breakeven_10y", "fed_funds", "wti_oil")


def get_latest_daily_values(
    pdf: pd.DataFrame, date_col: str, value_col: str
) -> pd.Series:
    valid_pdf = pdf[np.isfinite(pdf[value_col])].sort_values(["fetched_at", value_col])
    return valid_pdf.groupby(pd.to_datetime(valid_pdf[date_col]))[value_col].last()


def closes(
    data_dir: str, feed: str = "price_bars", start: str = "1900"
) -> dict[str, pd.Series]:
    bars = pd.read_parquet(f"{data_dir}/{feed}.parquet").query("close_price > 0")
    series = {
        ticker: get_latest_daily_values(group, "trade_date", "close_price")[start:]
        for ticker, group in bars.groupby("ticker")
    }
    return {ticker: prices for ticker, prices in series.items() if len(prices)}


def compute_lagged_yoy_change(values: pd.Series) -> pd.Series:
    monthly = values.resample("ME").last().ffill()
    return (100 * (monthly / monthly.shift(12).replace(0, np.nan) - 1)).shift().dropna()


@cache
def panels(data_dir: str, start: str) -> dict[str, pd.DataFrame]:
    core = pd.read_parquet(f"{data_dir}/core_observations.parquet")
    indices = closes(data_dir, "index_bars")
    columns = {
        name: get_latest_daily_values(
            core[core.series_id == name], "obs_date", "obs_value"
        )
        for name in (*DAILY_INDICATORS, "cpi", "m2")
    }
    columns |= {name: indices[name] for name in ("sp500", "vix")}
    daily_index = pd.date_range("2004", "2027")
    for name in ("cpi", "m2"):
        columns[f"{name}_yoy"] = compute_lagged_yoy_change(columns.pop(name)).reindex(
            daily_index, method="ffill"
        )
    regressors = pd.DataFrame(columns)
    return {
        t: prices.to_frame("price").join(regressors).ffill()
        for t, prices in closes(data_dir, start=start).items()
    }


@pytest.fixture(scope="module")
def features(spark, odd_feeds) -> dict[str, pd.DataFrame]:
    """Return a DataFrame per ticker with the 48 feature columns followed by the target."""
    news = (
        JOBS["sentiment_history_refresh"](spark, odd_feeds)
        .toArrow()
        .to_pandas()
        .query("topic == 'economy'")
    )
    sentiment = (
        news.sort_values("source")
        .groupby(pd.to_datetime(news.news_date))
        .sentiment.first()
    )
    features_by_ticker = {}
    for ticker, panel in panels(odd_feeds, "2023").items():
        pdf = panel.join(sentiment).ffill()
        lags = {
            f"{c}_lag_{n}": pdf[c].shift(n)
            for c in pdf
            for n in range(1, 7 if c == "price" else 4)
        }
        features_by_ticker[ticker] = pdf.assign(
            t=range(len(pdf)), **lags, target=pdf.price.shift(-1)
        )
    return features_by_ticker


@pytest.fixture
def check(spark, odd_feeds):
    def assert_job_output(
        job_name: str, expected: list[tuple], tolerance: float = 1e-8
    ) -> None:
        result = JOBS[job_name](spark, odd_feeds).toArrow()
        columns = [
            pa.array(values, field.type, from_pandas=True)
            for values, field in zip(zip(*expected), result.schema)
        ]
        assert_same_rows(result, pa.table(columns, result.column_names), tolerance)

    return assert_job_output


def compute_count_and_correlation(x: pd.Series, y: pd.Series) -> tuple[int, float]:
    pairs = pd.DataFrame({"x": x, "y": y}).dropna()
    return len(pairs), pairs.x.corr(pairs.y) if (pairs.nunique() > 1).all() else np.nan


def test_research_panel_build(check, odd_feeds):
    ticker_panels = panels(odd_feeds, "2006").items()
    check(
        "research_panel_build",
        [
            (t, day.date(), *row)
            for t, panel in ticker_panels
            for day, *row in panel.itertuples()
        ],
    )


def test_panel_correlation_study(check, odd_feeds):
    expected = [
        (
            ticker,
            a,
            b,
            *compute_count_and_correlation(panel[a], panel[b]),
            {a, b} <= {"price", "dxy", "sp500"},
        )
        for ticker, panel in panels(odd_feeds, "2006").items()
        for a in panel
        for b in panel
    ]
    check("panel_correlation_study", expected)


def test_latest_scoring_rows(check, features):
    latest_rows = {ticker: pdf.iloc[-1, :-1] for ticker, pdf in features.items()}
    expected = [
        (
            ticker,
            row.name.date(),
            (row.name + pd.offsets.BDay()).date(),
            row.tolist(),
            row.isna().sum(),
        )
        for ticker, row in latest_rows.items()
    ]
    check("latest_scoring_rows", expected)


def test_walk_forward_training_rows(check, features):
    expected = []
    for ticker, pdf in features.items():
        for origin in range(len(pdf) - 11, len(pdf)) if len(pdf) >= 514 else ():
            train_rows = (
                pdf.iloc[origin - 503 : origin]
                .dropna()[["t", "price", "target"]]
                .itertuples()
            )
            expected += [
                (ticker, origin, t, day.date(), "train", price, target)
                for day, t, price, target in train_rows
            ]
            expected += [
                (
                    ticker,
                    origin,
                    origin,
                    pdf.index[origin].date(),
                    "score",
                    pdf.price.iloc[origin],
                    None,
                )
            ]
    check("walk_forward_training_rows", expected)


def test_feature_target_correlation(check, features):
    expected = [
        (
            ticker,
            name,
            *compute_count_and_correlation(pdf[name], pdf.target),
            compute_count_and_correlation(pdf[name], pdf.target - pdf.price)[1],
        )
        for ticker, pdf in features.items()
        for name in pdf.columns[:-1]
    ]
    check("feature_target_correlation", expected)


def test_sentiment_return_correlation(check, odd_feeds):
    history = pd.read_parquet(f"{odd_feeds}/sentiment_history.parquet")
    pairs = [
        (
            ticker,
            topic,
            *compute_count_and_correlation(
                news.sentiment, prices.shift(-1) / prices - 1
            ),
        )
        for ticker, prices in closes(odd_feeds).items()
        for topic, news in history.set_index(pd.to_datetime(history.news_date)).groupby(
            "topic"
        )
    ]
    check("sentiment_return_correlation", [pair for pair in pairs if pair[2]])


def test_candidate_regressor_screen(check, odd_feeds):
    macro = pd.read_parquet(f"{odd_feeds}/macro_observations.parquet")
    expected = []
    yoy_changes = {
        name: compute_lagged_yoy_change(
            get_latest_daily_values(group, "obs_date", "obs_value")
        )
        for name, group in macro.groupby("series_id")
    }
    for ticker, prices in closes(odd_feeds, start="2006").items():
        pairs = [
            (name, *compute_count_and_correlation(prices.resample("ME").last(), change))
            for name, change in yoy_changes.items()
        ]
        valid_pairs = [
            pair for pair in pairs if pair[1] >= 24 and not np.isnan(pair[2])
        ]
        ranked = sorted(
            valid_pairs, key=lambda pair: (-round(abs(pair[2]), 9), pair[0])
        )
        expected += [
            (ticker, rank, *pair) for rank, pair in enumerate(ranked[:5], start=1)
        ]
    check("candidate_regressor_screen", expected)


def test_residual_autocorrelation(check, odd_feeds):
    expected = []
    for ticker, prices in closes(odd_feeds, start="2006").items():
        if len(prices) >= 30:
            r = brute_force.residuals(prices.to_numpy())
            sum_squares = r @ r if np.abs(r).max() >= 1e-9 else np.nan
            expected += [
                (ticker, n, len(r) - n, r[n:] @ r[:-n] / sum_squares)
                for n in range(1, min(100, len(r)))
            ]
    check("residual_autocorrelation", expected)


def test_trend_degree_sweep(check, odd_feeds):
    def abs_pct_error(prices: np.ndarray, origin: int, degree: int) -> float:
        window = np.log(prices[max(origin - 503, 0) : origin + 1])
        return 100 * abs(
            np.exp(brute_force.trend(window, degree)(len(window))) / prices[origin + 1]
            - 1
        )

    expected = []
    for ticker, prices in closes(odd_feeds, start="2006").items():
        if origins := range(max(29, len(prices) - 326), len(prices) - 1):
            mapes = {
                n: np.mean(
                    [abs_pct_error(prices.to_numpy(), origin, n) for origin in origins]
                )
                for n in (1, 2, 3, 4)
            }
            best_degree = min(mapes, key=lambda degree: round(mapes[degree], 6))
            expected += [
                (ticker, degree, len(origins), mape, degree == best_degree)
                for degree, mape in mapes.items()
            ]
    check("trend_degree_sweep", expected, tolerance=1e-7)
