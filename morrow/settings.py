"""Default forecasting configuration: calendar, regressors and model settings."""

from dataclasses import dataclass, replace
from datetime import date

# Fourteen months before the research panel starts, so that its first row has a lagged year-over-year change.
HISTORY_START = date(2004, 11, 1)
RESEARCH_START = date(2006, 1, 1)
PRODUCTION_START = date(2023, 1, 1)
# The static sentiment history ends the day before this date; later news is scored on every run.
FRESH_NEWS_START = date(2026, 3, 10)
EVALUATION_YEAR = 2025

TRADING_DAYS_PER_MONTH = 21
TRADING_DAYS_PER_QUARTER = 63
TRADING_DAYS_PER_YEAR = 252

NEWS_TOPIC = "economy"
NEWS_TIME_ZONE = "America/New_York"
PAGES_PER_MONTH = 5
DOCS_PER_PAGE = 10

DAILY_SERIES = ("dxy", "real_yield_10y", "breakeven_10y", "fed_funds", "wti_oil")
INDEX_TICKERS = ("sp500", "vix")
MONTHLY_SERIES = ("cpi", "m2")

TREND_DEGREE = 3
ARIMA_ORDER = (2, 0, 2)


@dataclass(frozen=True)
class WalkForward:
    """Walk-forward configuration: the forecast origins of a series and their training windows.

    The origins are the last ``horizon`` rows that have a next row, plus the final row if ``tomorrow``
    is set. Each training window contains the origin and up to ``window - 1`` preceding rows. Origins
    whose window has fewer than ``min_window`` rows are skipped.
    """

    window: int = 2 * TRADING_DAYS_PER_YEAR
    horizon: int = 325
    tomorrow: bool = False
    min_window: int = 1

    def __post_init__(self):
        if not 1 <= self.min_window <= self.window or self.horizon < 0:
            raise ValueError(
                f"need 1 <= min_window <= window and horizon >= 0, got {self}"
            )

    @property
    def rows_needed(self) -> int:
        """The series length required for every origin to have a full window."""
        return self.window + self.horizon

    def from_rows(self, min_rows: int) -> "WalkForward":
        """Return a copy whose ``min_window`` is at least ``min_rows``, the fewest rows a model can be fitted on."""
        return replace(self, min_window=max(self.min_window, min_rows))


RESEARCH_WALK_FORWARD = WalkForward()
DAILY_WALK_FORWARD = WalkForward(horizon=10, tomorrow=True)
NEXT_DAY_WALK_FORWARD = WalkForward(horizon=0, tomorrow=True)


@dataclass(frozen=True)
class Regressors:
    """A panel's regressors: daily series, index tickers, monthly series (as year-over-year changes) and news topic."""

    daily: tuple[str, ...] = DAILY_SERIES
    indices: tuple[str, ...] = INDEX_TICKERS
    monthly: tuple[str, ...] = MONTHLY_SERIES
    topic: str = NEWS_TOPIC

    def __post_init__(self):
        series = [*self.daily, *self.indices, *self.monthly]
        if not series or len(set(series)) < len(series):
            raise ValueError(f"need at least one series, and none twice, got {self}")

    @property
    def columns(self) -> tuple[str, ...]:
        """The regressor column names, which follow the price column in the numeric panel."""
        return *self.daily, *self.indices, *(f"{name}_yoy" for name in self.monthly)


@dataclass(frozen=True)
class Lags:
    """Lag offsets, in rows, for the price and regressor features. An integer n expands to lags 1 to n."""

    price: int | tuple[int, ...] = 6
    regressors: int | tuple[int, ...] = 3

    def __post_init__(self):
        for name, lag_spec in vars(self).items():
            offsets = tuple(
                range(1, lag_spec + 1)
                if isinstance(lag_spec, int)
                else sorted(set(lag_spec))
            )
            if min(offsets, default=1) < 1:
                raise ValueError(
                    f"a lag must look back by at least one row, got {lag_spec}"
                )
            object.__setattr__(self, name, offsets)

    @property
    def reach(self) -> int:
        """The maximum lag, in rows."""
        return max(self.price + self.regressors, default=0)

    @property
    def name(self) -> str:
        """The matching key in ``LAG_SETS``, or the offsets formatted like '1,5:2' if there is none."""
        default_name = ":".join(
            ",".join(map(str, offsets)) for offsets in (self.price, self.regressors)
        )
        return next(
            (name for name, lags in LAG_SETS.items() if lags == self), default_name
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted regression trees with squared-error loss and L1/L2 leaf regularisation."""

    trees: int = 800
    depth: int = 4
    learning_rate: float = 0.01
    row_sample: float = 0.8
    column_sample: float = 0.8
    l1_penalty: float = 0.1
    l2_penalty: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if min(self.trees, self.depth) < 1 or min(self.l1_penalty, self.l2_penalty) < 0:
            raise ValueError(
                f"trees and depth must be positive and penalties not negative, got {self}"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_sample, self.column_sample)
        ):
            raise ValueError(
                f"learning rate and sampling shares must lie in (0, 1], got {self}"
            )


REGRESSORS = Regressors()
LAGS = Lags()
# "recent" uses the last few days; "spaced" uses price lags of one day, one week and one month.
LAG_SETS = {
    "recent": LAGS,
    "spaced": Lags(price=(1, 5, TRADING_DAYS_PER_MONTH), regressors=1),
}
TREE_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter grid. The search tries every combination, refitting on each of the ``validation_days``."""

    trees: tuple[int, ...] = (200, 400, 800)
    depths: tuple[int, ...] = (3, 4)
    learning_rates: tuple[float, ...] = (0.01, 0.05)
    lag_sets: tuple[Lags, ...] = tuple(LAG_SETS.values())
    validation_days: int = TRADING_DAYS_PER_QUARTER


PARAM_GRID = ParamGrid()
