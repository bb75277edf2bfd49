"""DuckDB reference queries over the landed feeds for the ``morrow.plans.macro`` jobs with default arguments."""

from morrow.plans.prices_sql import CLOSES

LATEST_VALUE = "first(obs_value ORDER BY fetched_at DESC, obs_value DESC) FILTER (isfinite(obs_value))"

MACRO_VALUES = f"SELECT series_id, obs_date, {LATEST_VALUE} AS obs_value FROM macro_observations GROUP BY ALL"

OBSERVATIONS_LOAD = f"""
WITH feeds AS (
    SELECT 'macro' AS feed, * FROM macro_observations
    UNION ALL SELECT 'core', * FROM core_observations
    WHERE series_id IN ('dxy', 'real_yield_10y', 'breakeven_10y', 'fed_funds', 'wti_oil', 'cpi', 'm2')
)
SELECT feed, series_id, obs_date, {LATEST_VALUE} AS obs_value,
    count(DISTINCT obs_value) FILTER (isfinite(obs_value)) > 1 AS revised
FROM feeds WHERE obs_date >= '2004-11-01' GROUP BY feed, series_id, obs_date
"""

# Both templates take ``values``, a query that returns one value per series and date.
MONTH_ENDS_TEMPLATE = """
WITH dated AS ({values}), months AS (
    SELECT series_id, last_day(unnest(
        generate_series(date_trunc('month', min(obs_date)), max(obs_date), INTERVAL 1 MONTH))) AS month_end
    FROM dated GROUP BY series_id
)
SELECT m.series_id, month_end, max(obs_date) AS last_date, arg_max(obs_value, obs_date) AS last_value
FROM months m LEFT JOIN dated d
    ON d.series_id = m.series_id AND last_day(obs_date) = month_end AND obs_value IS NOT NULL
GROUP BY ALL
"""

YOY_CHANGES_TEMPLATE = f"""
WITH filled AS (
    SELECT series_id, month_end,
        last_value("last_value" IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month_end) AS month_value
    FROM ({MONTH_ENDS_TEMPLATE.format(values="SELECT * FROM ({values}) WHERE obs_date >= '2004-11-01'")})
), changes AS (
    SELECT *, 100 * (month_value
        / nullif(lag(month_value, 12) OVER (PARTITION BY series_id ORDER BY month_end), 0) - 1) AS yoy
    FROM filled
)
SELECT *, lag(yoy) OVER (PARTITION BY series_id ORDER BY month_end) AS yoy_lagged FROM changes
"""

MONTH_END_RESAMPLE = MONTH_ENDS_TEMPLATE.format(values=MACRO_VALUES)

MACRO_YOY_LAGGED = YOY_CHANGES_TEMPLATE.format(values=MACRO_VALUES)

MACRO_DAILY_CALENDAR = f"""
WITH monthly AS ({MACRO_YOY_LAGGED}), days AS (
    SELECT series_id, unnest(generate_series(
        min(month_end), (SELECT max(trade_date) FROM ({CLOSES})), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM monthly GROUP BY series_id
)
SELECT d.series_id, calendar_date, month_end, yoy_lagged AS asof_yoy,
    last_value(yoy_lagged IGNORE NULLS) OVER (PARTITION BY d.series_id ORDER BY calendar_date) AS filled_yoy
FROM days d ASOF JOIN monthly m ON d.series_id = m.series_id AND calendar_date >= month_end
"""

MACRO_POINT_IN_TIME = f"""
WITH versions AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on FROM macro_observations WHERE isfinite(obs_value)
), months AS (
    SELECT series_id, last_day(unnest(
        generate_series(date_trunc('month', min(fetched_on)), max(fetched_on), INTERVAL 1 MONTH))) AS month_end
    FROM versions GROUP BY series_id
), known AS (
    SELECT m.series_id, month_end, max(obs_date) AS known_date,
        first(obs_value ORDER BY obs_date DESC, fetched_at DESC, obs_value DESC) AS known_value
    FROM months m JOIN versions v ON v.series_id = m.series_id AND fetched_on <= month_end GROUP BY ALL
)
SELECT k.*, f.obs_value AS final_value, (month_end - known_date)::INT AS age_days
FROM known k JOIN ({MACRO_VALUES}) f ON f.series_id = k.series_id AND f.obs_date = known_date
"""

SERIES_ROLLING_MEAN = f"""
SELECT *, (count(obs_value) OVER w)::INT AS frame_values, avg(obs_value) OVER w AS mean_30
FROM ({MACRO_VALUES}) WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS 29 PRECEDING)
"""
