"""DuckDB SQL over the landed feeds for each streaming table's expected contents once all input is processed."""

from morrow.plans.archive_sql import LATEST_FORECASTS
from morrow.plans.collection_sql import COLLECTION_MONTH_STATUS
from morrow.plans.macro_sql import MACRO_YOY_LAGGED
from morrow.plans.panels_sql import RECENT_PANEL
from morrow.plans.prices_sql import CLOSES
from morrow.plans.sentiment_sql import DAILY_SENTIMENT
from morrow.plans.trend_sql import TREND_NEXT_DAY_FORECAST

STREAM_TREND_FORECASTS = (
    f"SELECT * EXCLUDE (residual_rms) FROM ({TREND_NEXT_DAY_FORECAST})"
)

STREAM_PRICE_LAGS = f"""
SELECT *, lead(price) OVER w AS target, row_number() OVER w - 1 AS t,
    {", ".join(f"lag(price, {lag}) OVER w AS price_lag_{lag}" for lag in range(1, 7))}
FROM ({CLOSES}) WHERE trade_date >= '2023-01-01' WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
"""

STREAM_DAILY_SENTIMENT = DAILY_SENTIMENT

STREAM_COLLECTION_COMMIT = COLLECTION_MONTH_STATUS

STREAM_MACRO_YOY = MACRO_YOY_LAGGED

STREAM_PANEL_REFRESH = RECENT_PANEL

STREAM_FORECAST_ACCURACY = f"""
SELECT ticker, model_name, count(error_pct) AS scored_days, count(*) - scored_days AS open_days,
    avg(abs(actual - prediction)) FILTER (error_pct IS NOT NULL) AS mae, avg(error_pct) AS mape
FROM ({LATEST_FORECASTS}) GROUP BY ticker, model_name
"""
