"""DuckDB reference queries over the landed feeds for the ``morrow.plans.panels`` jobs with default arguments."""

from morrow.plans.macro_sql import LATEST_VALUE, YOY_CHANGES_TEMPLATE
from morrow.plans.prices_sql import CLOSES, TICKER_DAYS, IS_VALID_CLOSE
from morrow.plans.sentiment_sql import DAILY_SENTIMENT, SENTIMENT_HISTORY_REFRESH

DAILY_COLUMNS = (
    "dxy",
    "real_yield_10y",
    "breakeven_10y",
    "fed_funds",
    "wti_oil",
    "sp500",
    "vix",
)
NUMERIC_COLUMNS = ("price", *DAILY_COLUMNS, "cpi_yoy", "m2_yoy")
LATEST_CLOSE = "first(close_price ORDER BY fetched_at DESC, close_price DESC)"

# Template parameters: ``fetched``, a predicate on ``fetched_at``, and ``start``, the panel's start date.
CORE_VALUES_TEMPLATE = f"""
SELECT series_id, obs_date, {LATEST_VALUE} AS obs_value FROM core_observations WHERE {{fetched}} GROUP BY ALL
"""

DAILY_REGRESSORS_TEMPLATE = f"""
SELECT obs_date, {", ".join(f"max(obs_value) FILTER (series_id = '{name}') AS {name}" for name in DAILY_COLUMNS)}
FROM (
    SELECT * FROM ({CORE_VALUES_TEMPLATE}) WHERE series_id NOT IN ('sp500', 'vix')
    UNION ALL SELECT ticker, trade_date, {LATEST_CLOSE} FROM index_bars
    WHERE {IS_VALID_CLOSE} AND {{fetched}} AND ticker IN ('sp500', 'vix') GROUP BY ALL
) GROUP BY obs_date
"""

PANEL_TEMPLATE = f"""
WITH monthly AS (
    SELECT * FROM ({YOY_CHANGES_TEMPLATE.format(values=CORE_VALUES_TEMPLATE)}) WHERE yoy_lagged IS NOT NULL
), prices AS (
    SELECT ticker, trade_date, {LATEST_CLOSE} AS price FROM price_bars
    WHERE {IS_VALID_CLOSE} AND {{fetched}} AND trade_date >= '{{start}}' GROUP BY ALL
)
SELECT ticker, trade_date, price,
    {", ".join(f"last_value({name} IGNORE NULLS) OVER days AS {name}" for name in DAILY_COLUMNS)},
    cpi.yoy_lagged AS cpi_yoy, m2.yoy_lagged AS m2_yoy
FROM prices
LEFT JOIN ({DAILY_REGRESSORS_TEMPLATE}) ON obs_date = trade_date
ASOF LEFT JOIN (SELECT * FROM monthly WHERE series_id = 'cpi') cpi ON trade_date >= cpi.month_end
ASOF LEFT JOIN (SELECT * FROM monthly WHERE series_id = 'm2') m2 ON trade_date >= m2.month_end
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
"""

RESEARCH_PANEL_BUILD = PANEL_TEMPLATE.format(fetched="true", start="2006-01-01")

RECENT_PANEL = PANEL_TEMPLATE.format(fetched="true", start="2023-01-01")

DAILY_SERIES_ALIGN = f"""
SELECT d.ticker, calendar_date, price, {", ".join(DAILY_COLUMNS)}
FROM ({TICKER_DAYS}) d
LEFT JOIN ({CLOSES}) c ON c.ticker = d.ticker AND trade_date = calendar_date
LEFT JOIN ({DAILY_REGRESSORS_TEMPLATE.format(fetched="true")}) ON obs_date = calendar_date
WHERE coalesce(price, {", ".join(DAILY_COLUMNS)}) IS NOT NULL
"""

FILLED_SENTIMENT = "last_value(sentiment IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS sentiment"

PRODUCTION_PANEL_BUILD = f"""
WITH signal AS (
    SELECT news_date,
        coalesce(max(sentiment) FILTER (source = 'fresh'), max(sentiment) FILTER (source = 'stored')) AS sentiment
    FROM ({SENTIMENT_HISTORY_REFRESH}) WHERE topic = 'economy' GROUP BY news_date
)
SELECT p.*, {FILLED_SENTIMENT} FROM ({RECENT_PANEL}) p LEFT JOIN signal ON news_date = trade_date
"""

RESEARCH_DATASET_ASSEMBLY = f"""
SELECT p.*, {FILLED_SENTIMENT}
FROM ({RESEARCH_PANEL_BUILD}) p LEFT JOIN ({DAILY_SENTIMENT}) ON news_date = trade_date AND topic = 'economy'
"""

PANEL_NULL_COUNTS = f"""
SELECT ticker, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
    min(trade_date) FILTER (value IS NOT NULL) AS first_filled
FROM ({PRODUCTION_PANEL_BUILD})
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}, sentiment))
GROUP BY ALL
"""

PANEL_REVISION_AUDIT = f"""
WITH earlier AS (
    SELECT * FROM ({PANEL_TEMPLATE.format(fetched="fetched_at < TIMESTAMPTZ '2026-06-10 00:00:00+00'", start="2023-01-01")})
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}))
), later AS (
    SELECT * FROM ({RECENT_PANEL}) UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}))
)
SELECT * FROM earlier JOIN later USING (ticker, trade_date, column_name)
WHERE (old_value IS NULL) != (new_value IS NULL) OR abs(old_value - new_value) > 1e-9
"""
