"""DuckDB reference queries over the landed feeds for the ``morrow.plans.archive`` jobs with default parameters."""

from morrow.plans.prices_sql import CLOSES

LATEST_FORECASTS = """
SELECT *, if(isfinite(prediction) AND isfinite(actual) AND actual != 0,
    100 * abs((actual - prediction) / actual), NULL) AS error_pct
FROM forecast_archive
QUALIFY row_number() OVER (PARTITION BY ticker, model_name, forecast_date ORDER BY published_at DESC) = 1
"""

SCORED_FORECASTS = f"""
SELECT *, date_trunc('month', forecast_date)::DATE AS month_start FROM ({LATEST_FORECASTS}) WHERE error_pct IS NOT NULL
"""

DIRECTION_HIT = "sign(actual - lag(actual) OVER w) = sign(prediction - lag(prediction) OVER w) AS hit"

FORECAST_DASHBOARD_FEED = """
WITH newest AS (
    SELECT DISTINCT ticker, model_name, forecast_date,
        if(isfinite(prediction), prediction, NULL) AS prediction, if(isfinite(actual), actual, NULL) AS actual
    FROM forecast_archive QUALIFY published_at = max(published_at) OVER (PARTITION BY ticker, model_name)
)
SELECT *, 0.999 * min(least(prediction, actual)) OVER file AS axis_min,
    1.001 * max(greatest(prediction, actual)) OVER file AS axis_max,
    row_number() OVER (file ORDER BY forecast_date) % 2 = 1 AS is_tick,
    forecast_date = max(forecast_date) OVER file AS is_tomorrow
FROM newest WINDOW file AS (PARTITION BY ticker, model_name)
"""

FORECAST_HISTORY_MERGE = """
SELECT ticker, model_name, forecast_date,
    arg_min(prediction, published_at) FILTER (isfinite(prediction)) AS first_prediction,
    arg_max(prediction, published_at) FILTER (isfinite(prediction)) AS prediction,
    arg_max(actual, published_at) FILTER (isfinite(actual)) AS actual,
    count(DISTINCT published_at) AS files
FROM forecast_archive GROUP BY ALL
"""

MODEL_COMPARISON_REPORT = f"""
WITH moves AS (
    SELECT *, {DIRECTION_HIT} FROM ({SCORED_FORECASTS}) WHERE year(forecast_date) = 2025
    WINDOW w AS (PARTITION BY ticker, model_name ORDER BY forecast_date)
), scores AS (
    SELECT ticker, model_name, count(*) AS forecasts, avg(error_pct) AS mape,
        100 * count(*) FILTER (hit) / count(*) AS directional_accuracy
    FROM moves GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY round(mape, 9), model_name))::INT AS mape_rank FROM scores
"""

WEIGHTED_LAGS = " + ".join(
    f"(1 - {lag} / 6) * lag(deviation, {lag}, 0) OVER w" for lag in range(1, 6)
)

MODEL_SIGNIFICANCE_REPORT = f"""
WITH scored AS (
    SELECT * FROM ({SCORED_FORECASTS}) WHERE year(forecast_date) = 2025
), rivals AS (
    SELECT ticker, model_name, arg_min(model_name, mape_rank) OVER (PARTITION BY ticker) AS best_model
    FROM ({MODEL_COMPARISON_REPORT}) QUALIFY model_name != best_model
), gaps AS (
    SELECT ticker, own.model_name, forecast_date, own.error_pct - best.error_pct AS gap,
        gap - avg(gap) OVER (PARTITION BY ticker, own.model_name) AS deviation
    FROM scored own JOIN rivals USING (ticker, model_name) JOIN scored best USING (ticker, forecast_date)
    WHERE best.model_name = best_model
), products AS (
    SELECT *, deviation * (deviation + 2 * ({WEIGHTED_LAGS})) AS product
    FROM gaps WINDOW w AS (PARTITION BY ticker, model_name ORDER BY forecast_date)
)
SELECT ticker, model_name, best_model, count(gap) AS shared_days, avg(gap) AS mape_gap,
    sqrt(sum(product)) / shared_days AS standard_error,
    if(shared_days >= 21 AND standard_error > 1e-9, mape_gap / standard_error, NULL) AS dm_statistic,
    dm_statistic > 1.96 AS significantly_worse
FROM rivals LEFT JOIN products USING (ticker, model_name) GROUP BY ticker, model_name, best_model
"""

FORECAST_MONTHLY_ACCURACY = f"""
WITH moves AS (
    SELECT *, {DIRECTION_HIT} FROM ({SCORED_FORECASTS})
    WINDOW w AS (PARTITION BY ticker, model_name, month_start ORDER BY forecast_date)
)
SELECT ticker, model_name, month_start, count(*) AS forecasts, avg(actual - prediction) AS mean_error,
    avg(error_pct) AS mape, 100 * count(*) FILTER (hit) / count(*) AS directional_accuracy
FROM moves GROUP BY ALL
"""

SENTIMENT_ABLATION_REPORT = f"""
WITH scored AS (SELECT * FROM ({SCORED_FORECASTS}) WHERE year(forecast_date) = 2025)
SELECT ticker, count(*) AS paired_days, avg(n.error_pct) AS mape_with, avg(p.error_pct) AS mape_without,
    mape_without - mape_with AS mape_gain,
    count(*) FILTER (n.error_pct < p.error_pct - 1e-9) AS days_better,
    count(*) FILTER (n.error_pct > p.error_pct + 1e-9) AS days_worse
FROM scored n JOIN scored p USING (ticker, forecast_date)
WHERE n.model_name = 'old_news' AND p.model_name = 'old_plain' GROUP BY ticker
"""

FORECAST_PERIOD_EXTRACT = f"""
WITH scored AS (
    SELECT ticker, model_name, forecast_date, prediction, actual, actual - prediction AS forecast_error
    FROM ({SCORED_FORECASTS})
)
SELECT 'december' AS view_name, * FROM scored WHERE forecast_date BETWEEN '2025-12-01' AND '2025-12-31'
UNION ALL SELECT 'last_21', * FROM scored
QUALIFY row_number() OVER (PARTITION BY ticker, model_name ORDER BY forecast_date DESC) <= 21
"""

FORECAST_VS_PREVIOUS_CLOSE = f"""
SELECT f.ticker, model_name, count(*) AS forecasts, avg(error_pct) AS model_mape,
    100 * avg(abs((actual - price) / actual)) AS naive_mape, model_mape / nullif(naive_mape, 0) AS error_ratio
FROM ({SCORED_FORECASTS}) f ASOF JOIN ({CLOSES}) c ON f.ticker = c.ticker AND forecast_date > trade_date
GROUP BY f.ticker, model_name
"""

LIVE_FORECAST_SETTLEMENT = f"""
WITH last_rows AS (
    SELECT * FROM forecast_archive
    QUALIFY row_number() OVER (PARTITION BY ticker, model_name, published_at ORDER BY forecast_date DESC) = 1
)
SELECT f.ticker, model_name, published_at, forecast_date, prediction,
    CASE WHEN trade_date = forecast_date THEN 'on_day' WHEN trade_date > forecast_date THEN 'moved' ELSE 'pending' END
        AS outcome,
    trade_date AS settled_date, price AS settled_price, 100 * abs(price - prediction) / price AS error_pct
FROM last_rows f ASOF LEFT JOIN ({CLOSES}) c ON f.ticker = c.ticker AND forecast_date <= trade_date
WHERE isfinite(prediction) AND (actual IS NULL OR isnan(actual))
"""

# The exact sorted errors whose quantiles approx_error_quantiles estimates.
SORTED_MONTHLY_ERRORS = f"""
SELECT model_name, month_start, list(error_pct ORDER BY error_pct) AS errors FROM ({SCORED_FORECASTS}) GROUP BY ALL
"""

FORECAST_ERROR_BANDS = f"""
WITH kept AS (
    SELECT ticker, model_name, forecast_date, prediction, if(isfinite(actual) AND actual > 0, actual, NULL) AS actual
    FROM ({LATEST_FORECASTS}) WHERE isfinite(prediction) AND prediction > 0
), missed AS (SELECT *, abs(actual - prediction) / prediction AS miss FROM kept
), history AS (
    SELECT ticker, model_name, own.forecast_date, past.miss
    FROM missed own JOIN missed past USING (ticker, model_name)
    WHERE past.forecast_date < own.forecast_date AND past.miss IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, model_name, own.forecast_date ORDER BY past.forecast_date DESC) <= 252
), margins AS (
    SELECT ticker, model_name, forecast_date, count(*) AS n,
        list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM history GROUP BY ALL
)
SELECT ticker, model_name, forecast_date, prediction, actual, coalesce(n, 0)::INT AS history_rows, margin,
    prediction * (1 - margin) AS band_low, prediction * (1 + margin) AS band_high, miss <= margin + 1e-9 AS covered
FROM missed LEFT JOIN margins USING (ticker, model_name, forecast_date)
"""

FORECAST_MODEL_BLEND = f"""
WITH newest AS ({LATEST_FORECASTS}), history AS (
    SELECT own.*, past.error_pct / 100 AS past_error
    FROM newest own JOIN newest past USING (ticker, model_name)
    WHERE past.forecast_date < own.forecast_date AND past.error_pct IS NOT NULL AND isfinite(own.prediction)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, model_name, own.forecast_date ORDER BY past.forecast_date DESC) <= 21
), members AS (SELECT * EXCLUDE (past_error), 1 / greatest(avg(past_error), 1e-9) AS weight FROM history GROUP BY ALL)
SELECT ticker, forecast_date, count(*)::INT AS members, sum(weight * prediction) / sum(weight) AS prediction,
    last(actual ORDER BY published_at, actual) FILTER (error_pct IS NOT NULL) AS actual
FROM members GROUP BY ticker, forecast_date
"""

FORECAST_TRADING_BACKTEST = f"""
WITH predictions AS (
    SELECT ticker, model_name, forecast_date, first(prediction ORDER BY published_at) AS prediction
    FROM forecast_archive WHERE isfinite(prediction) GROUP BY ticker, model_name, forecast_date
), moves AS (
    SELECT ticker, trade_date AS forecast_date, price,
        lag(price) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_close
    FROM ({CLOSES})
), days AS (
    SELECT predictions.*, previous_close, sign(prediction - previous_close)::INTEGER AS "position",
        price / previous_close - 1 AS market_return
    FROM predictions JOIN moves USING (ticker, forecast_date) WHERE previous_close IS NOT NULL
), stakes AS (
    SELECT *, product(greatest(1 + "position" * market_return, 0)) OVER w AS equity,
        product(1 + market_return) OVER w AS hold_equity
    FROM days WINDOW w AS (PARTITION BY ticker, model_name ORDER BY forecast_date)
)
SELECT *, 1 - equity / greatest(max(equity) OVER w, 1) AS drawdown
FROM stakes WINDOW w AS (PARTITION BY ticker, model_name ORDER BY forecast_date)
"""
