"""DuckDB reference queries over the raw feeds for the ``morrow.plans.trend`` jobs with default parameters."""

from morrow.plans.features_sql import NEXT_BUSINESS_DAY
from morrow.plans.prices_sql import CLOSES

# Orthogonal polynomials of degrees 0 to 4 over n equally spaced points centred on zero.
POLYNOMIALS = (
    "1",
    "{x}",
    "({x} ^ 2 - (n ^ 2 - 1) / 12)",
    "({x} ^ 3 - {x} * (3 * n ^ 2 - 7) / 20)",
    "({x} ^ 4 - {x} ^ 2 * (3 * n ^ 2 - 13) / 14 + 3 * (n ^ 2 - 1) * (n ^ 2 - 9) / 560)",
)
BASIS_AT_ROW = [polynomial.format(x="x") for polynomial in POLYNOMIALS]
BASIS_AT_NEXT_ROW = [polynomial.format(x="((n + 1) / 2)") for polynomial in POLYNOMIALS]
FORECAST_TERMS = ", ".join(
    f"sum(y * {p}) / sum({p} ^ 2) * {p_next}"
    for p, p_next in zip(BASIS_AT_ROW, BASIS_AT_NEXT_ROW)
)
CUBIC_TREND = " + ".join(
    f"{p} * sum(y * {p}) OVER whole / sum({p} ^ 2) OVER whole" for p in BASIS_AT_ROW[:4]
)

# All three templates take a ``start`` date; the last two also take ``rows``, the number of trailing rows to use.
NUMBERED_CLOSES_TEMPLATE = f"""
SELECT *, row_number() OVER series - 1 AS t, count(*) OVER (PARTITION BY ticker) AS series_rows,
    coalesce(lead(trade_date) OVER series, {NEXT_BUSINESS_DAY}) AS forecast_date, lead(price) OVER series AS actual
FROM ({CLOSES}) WHERE trade_date >= '{{start}}' WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
"""

WINDOW_FITS_TEMPLATE = f"""
WITH numbered AS ({NUMBERED_CLOSES_TEMPLATE}), members AS (
    SELECT o.ticker, o.series_rows, o.forecast_date, o.actual, least(o.t + 1, 504) AS n,
        m.t - o.t + (n - 1) / 2 AS x, ln(m.price) AS y
    FROM numbered o JOIN numbered m ON m.ticker = o.ticker AND m.t BETWEEN o.t - 503 AND o.t
    WHERE o.t >= o.series_rows - {{rows}} AND o.t >= 3
)
SELECT ticker, series_rows, forecast_date, actual, n, [{FORECAST_TERMS}] AS terms
FROM members GROUP BY ticker, series_rows, forecast_date, actual, n
"""

RESIDUALS_TEMPLATE = f"""
WITH centred AS (
    SELECT *, least(series_rows, {{rows}}) AS n, t - series_rows + (n + 1) / 2 AS x, ln(price) AS y
    FROM ({NUMBERED_CLOSES_TEMPLATE}) WHERE t >= series_rows - {{rows}} AND series_rows >= 4
), fitted AS (SELECT *, {CUBIC_TREND} AS trend FROM centred WINDOW whole AS (PARTITION BY ticker))
SELECT *, y - trend AS residual FROM fitted
"""

RESEARCH_FITS = f"SELECT * FROM ({WINDOW_FITS_TEMPLATE.format(start='2006-01-01', rows=326)}) WHERE actual IS NOT NULL"

TREND_BACKTEST_RUN = f"""
SELECT ticker, forecast_date, n::INT AS window_rows, exp(list_sum(terms[:4])) AS prediction, actual
FROM ({RESEARCH_FITS})
"""

TREND_BACKTEST_METRICS = f"""
WITH moves AS (
    SELECT *, actual / lag(actual) OVER w - 1 AS real_move, prediction / lag(prediction) OVER w - 1 AS called_move
    FROM ({TREND_BACKTEST_RUN}) WHERE year(forecast_date) = 2025
    WINDOW w AS (PARTITION BY ticker ORDER BY forecast_date)
)
SELECT ticker, count(*) AS forecasts, 100 * avg(abs(actual - prediction) / actual) AS mape,
    100 * count(*) FILTER (
        if(abs(real_move) < 1e-9, 0, sign(real_move)) = if(abs(called_move) < 1e-9, 0, sign(called_move))
    ) / count(*) AS directional_accuracy
FROM moves GROUP BY ticker
"""

TREND_ERRORS_LAST_YEAR = f"""
SELECT ticker, forecast_date, actual, actual - prediction AS forecast_error FROM ({TREND_BACKTEST_RUN})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY forecast_date DESC) <= 252
"""

TREND_DEGREE_SWEEP = f"""
WITH scores AS (
    SELECT ticker, degree, count(*) AS forecasts,
        100 * avg(abs(actual - exp(list_sum(terms[:degree + 1]))) / actual) AS mape
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS degree FROM ({RESEARCH_FITS}) WHERE n >= 30) GROUP BY ticker, degree
)
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(mape, 6), degree) = 1 AS is_best FROM scores
"""

TREND_DETREND_FULL_HISTORY = f"""
SELECT ticker, trade_date, t, y AS log_price, trend, residual
FROM ({RESIDUALS_TEMPLATE.format(start="2006-01-01", rows="series_rows")})
"""

TREND_NEXT_DAY_FORECAST = f"""
SELECT ticker, max(trade_date) AS origin_date, max(forecast_date) AS forecast_date, n::INT AS window_rows,
    exp(list_sum([{FORECAST_TERMS}][:4])) AS prediction, sqrt(avg(residual ^ 2)) AS residual_rms
FROM ({RESIDUALS_TEMPLATE.format(start="2006-01-01", rows=504)}) GROUP BY ticker, n
"""
