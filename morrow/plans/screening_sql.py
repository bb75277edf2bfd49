"""DuckDB reference queries over the raw feeds for the ``morrow.plans.screening`` jobs with default parameters."""

from morrow.plans.features_sql import FEATURE_LIST, FEATURE_MATRIX_BUILD, FEATURES
from morrow.plans.macro_sql import MACRO_YOY_LAGGED
from morrow.plans.panels_sql import NUMERIC_COLUMNS, RESEARCH_PANEL_BUILD
from morrow.plans.prices_sql import CLOSES
from morrow.plans.trend_sql import TREND_DETREND_FULL_HISTORY

# Pearson correlation of two columns; null if either is constant over the rows where both are non-null.
PEARSON_TEMPLATE = """
CASE WHEN count(DISTINCT {0}) FILTER ({1} IS NOT NULL) > 1 AND count(DISTINCT {1}) FILTER ({0} IS NOT NULL) > 1
    THEN corr({0}, {1}) END
"""

PANEL_CORRELATION_STUDY = f"""
WITH cells AS MATERIALIZED (
    SELECT * FROM ({RESEARCH_PANEL_BUILD}) UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(NUMERIC_COLUMNS)}))
)
SELECT ticker, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
    {PEARSON_TEMPLATE.format("a.value", "b.value")} AS correlation,
    a.name IN ('price', 'dxy', 'sp500') AND b.name IN ('price', 'dxy', 'sp500') AS in_small_matrix
FROM cells a JOIN cells b USING (ticker, trade_date) GROUP BY ticker, a.name, b.name
"""

FEATURE_TARGET_CORRELATION = f"""
WITH cells AS (
    SELECT ticker, target, target - price AS change, unnest({list(FEATURES)}) AS feature,
        unnest({FEATURE_LIST}) AS value
    FROM ({FEATURE_MATRIX_BUILD})
)
SELECT ticker, feature, count(value + target) AS pair_rows,
    {PEARSON_TEMPLATE.format("value", "target")} AS level_correlation,
    {PEARSON_TEMPLATE.format("value", "change")} AS change_correlation
FROM cells GROUP BY ticker, feature
"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH moves AS (SELECT *, lead(price) OVER (PARTITION BY ticker ORDER BY trade_date) / price - 1 AS move FROM ({CLOSES}))
SELECT ticker, topic, count(*) AS pair_rows, {PEARSON_TEMPLATE.format("sentiment", "move")} AS correlation
FROM moves JOIN sentiment_history ON news_date = trade_date
WHERE move IS NOT NULL AND isfinite(sentiment) GROUP BY ticker, topic
"""

TICKER_PEER_CORRELATION = f"""
WITH recent AS (SELECT * FROM ({CLOSES}) WHERE trade_date >= '2023-01-01'), pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS pair_rows, corr(a.price, b.price) AS correlation
    FROM recent a JOIN recent b ON a.trade_date = b.trade_date AND a.ticker != b.ticker GROUP BY ALL
    HAVING pair_rows >= 252 AND min(a.price) < max(a.price) AND min(b.price) < max(b.price)
)
SELECT ticker,
    (row_number() OVER (PARTITION BY ticker ORDER BY round(abs(correlation), 9) DESC, peer))::INT AS peer_rank,
    peer, pair_rows, correlation
FROM pairs QUALIFY peer_rank <= 5
"""

CANDIDATE_REGRESSOR_SCREEN = f"""
WITH monthly AS (
    SELECT ticker, last_day(trade_date) AS month_end, arg_max(price, trade_date) AS price
    FROM ({CLOSES}) WHERE trade_date >= '2006-01-01' GROUP BY ALL
), pairs AS (
    SELECT ticker, series_id, count(*) AS pair_rows, corr(price, yoy_lagged) AS correlation
    FROM monthly JOIN ({MACRO_YOY_LAGGED}) USING (month_end) WHERE yoy_lagged IS NOT NULL GROUP BY ALL
    HAVING pair_rows >= 24 AND max(price) - min(price) > 1e-9 AND max(yoy_lagged) - min(yoy_lagged) > 1e-9
)
SELECT ticker,
    (row_number() OVER (PARTITION BY ticker ORDER BY round(abs(correlation), 9) DESC, series_id))::INT AS series_rank,
    series_id, pair_rows, correlation
FROM pairs QUALIFY series_rank <= 5
"""

RESIDUAL_AUTOCORRELATION = f"""
WITH residuals AS MATERIALIZED ({TREND_DETREND_FULL_HISTORY}), sizes AS (
    SELECT ticker, if(max(abs(residual)) < 1e-9, NULL, sum(residual ^ 2)) AS squares
    FROM residuals GROUP BY ticker HAVING count(*) >= 30
), shifted AS (
    SELECT ticker, t + lag_rows AS t, lag_rows, residual AS earlier
    FROM (SELECT *, unnest(range(1, 100))::INT AS lag_rows FROM residuals)
)
SELECT ticker, lag_rows, count(*) AS pair_rows, sum(residual * earlier) / squares AS autocorrelation
FROM residuals JOIN shifted USING (ticker, t) JOIN sizes USING (ticker) GROUP BY ticker, lag_rows, squares
"""
