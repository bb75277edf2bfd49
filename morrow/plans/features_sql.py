"""DuckDB reference queries over the landed feeds for the ``morrow.plans.features`` jobs with default arguments."""

from morrow.plans.panels_sql import (
    NUMERIC_COLUMNS,
    PRODUCTION_PANEL_BUILD,
    RESEARCH_DATASET_ASSEMBLY,
)

LAGS = {
    f"{name}_lag_{lag}": f"lag({name}, {lag})"
    for name in (*NUMERIC_COLUMNS, "sentiment")
    for lag in range(1, 7 if name == "price" else 4)
}
FEATURES = (*NUMERIC_COLUMNS, "sentiment", "t", *LAGS)
FEATURE_LIST = f"[{', '.join(FEATURES)}]::DOUBLE[]"
IS_COMPLETE = f"(target IS NOT NULL AND list_count({FEATURE_LIST}) = {len(FEATURES)})"
NEXT_BUSINESS_DAY = (
    "trade_date + CASE isodow(trade_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END"
)

# Template parameter: ``panel``, the query that builds the input panel.
FEATURES_TEMPLATE = f"""
SELECT *, lead(price) OVER series AS target, row_number() OVER series - 1 AS t,
    {", ".join(f"{lag} OVER series AS {name}" for name, lag in LAGS.items())}
FROM ({{panel}}) WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
"""

FEATURE_MATRIX_BUILD = FEATURES_TEMPLATE.format(panel=PRODUCTION_PANEL_BUILD)

LATEST_SCORING_ROWS = f"""
SELECT ticker, trade_date, {NEXT_BUSINESS_DAY} AS forecast_date, {FEATURE_LIST} AS features,
    (len(features) - list_count(features))::INT AS null_features
FROM ({FEATURE_MATRIX_BUILD}) WHERE target IS NULL
"""

WALK_FORWARD_SPLITS = f"""
WITH matrix AS MATERIALIZED (
    SELECT ticker, t, trade_date, price, if({IS_COMPLETE}, target, NULL) AS label,
        count(*) OVER (PARTITION BY ticker) AS n
    FROM ({FEATURES_TEMPLATE.format(panel=RESEARCH_DATASET_ASSEMBLY)})
), windows AS (
    SELECT o.ticker, o.t AS origin_t, o.trade_date AS origin_date, min(m.trade_date) AS window_start,
        count(m.label)::INT AS train_rows, min(m.label) AS target_min, max(m.label) AS target_max
    FROM matrix o JOIN matrix m ON m.ticker = o.ticker AND m.t BETWEEN o.t - 503 AND o.t - 1
    WHERE o.n >= 829 AND o.t BETWEEN o.n - 326 AND o.n - 2 GROUP BY ALL
)
SELECT w.*, trade_date AS forecast_date, price AS actual, price < target_min OR price > target_max AS out_of_range
FROM windows w JOIN matrix s ON s.ticker = w.ticker AND s.t = origin_t + 1
"""

WALK_FORWARD_TRAINING_ROWS = f"""
WITH matrix AS MATERIALIZED (
    SELECT ticker, t, trade_date, price, target, {IS_COMPLETE} AS complete, count(*) OVER (PARTITION BY ticker) AS n
    FROM ({FEATURE_MATRIX_BUILD})
)
SELECT o.ticker, o.t AS origin_t, m.t, m.trade_date, if(m.t = o.t, 'score', 'train') AS role, m.price,
    if(m.t = o.t, NULL, m.target) AS target
FROM matrix o JOIN matrix m ON m.ticker = o.ticker AND m.t BETWEEN o.t - 503 AND o.t
WHERE o.n >= 514 AND o.t >= o.n - 11 AND (m.complete OR m.t = o.t)
"""
