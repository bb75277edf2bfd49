"""DuckDB reference queries over the raw feeds for the ``morrow.plans.prices`` jobs with default parameters."""

IS_VALID_CLOSE = "isfinite(close_price) AND close_price > 0"

CLOSES = f"""
SELECT ticker, trade_date, close_price AS price FROM price_bars WHERE {IS_VALID_CLOSE}
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
"""

CLOSES_LOAD = f"""
WITH bars AS (SELECT 'price' AS feed, * FROM price_bars UNION ALL SELECT 'index', * FROM index_bars)
SELECT feed, ticker, trade_date,
    first(close_price ORDER BY fetched_at DESC, close_price DESC) FILTER ({IS_VALID_CLOSE}) AS close_price,
    count(*) FILTER ({IS_VALID_CLOSE}) AS good_bars,
    count(*) - good_bars AS bad_bars
FROM bars WHERE trade_date >= '2004-11-01' AND trade_date < '2026-06-26'
GROUP BY feed, ticker, trade_date HAVING good_bars > 0
"""

CLOSES_UPSERT = f"""
SELECT ticker, trade_date, close_price, fetched_at,
    min(fetched_at) OVER (PARTITION BY ticker, trade_date) AS first_fetched_at
FROM price_bars WHERE {IS_VALID_CLOSE}
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
"""

TICKER_DAYS = f"""
SELECT ticker, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS calendar_date
FROM ({CLOSES}) GROUP BY ticker
"""

CLOSES_CALENDAR_FILL = f"""
SELECT d.ticker, calendar_date, trade_date AS close_date, price, (calendar_date - trade_date)::INT AS stale_days
FROM ({TICKER_DAYS}) d ASOF JOIN ({CLOSES}) c ON d.ticker = c.ticker AND calendar_date >= trade_date
"""

SERIES_COVERAGE_REPORT = f"""
WITH gaps AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS gap FROM ({CLOSES})
), usable AS (
    SELECT ticker, count(*) AS dates, min(trade_date) AS first_date, max(trade_date) AS last_date, max(gap) AS gap
    FROM gaps GROUP BY ticker
), landed AS (
    SELECT ticker, count(*) AS landed_rows, count(DISTINCT trade_date) AS all_dates FROM price_bars GROUP BY ticker
)
SELECT ticker, landed_rows, coalesce(dates, 0) AS usable_dates, all_dates - usable_dates AS lost_dates,
    first_date, last_date, gap::INT AS longest_gap_days
FROM landed LEFT JOIN usable USING (ticker)
"""

SERIES_EDGE_ROWS = f"""
SELECT * FROM (
    SELECT ticker, trade_date, row_number() OVER w - 1 AS t, price, sign(price - lag(price) OVER w)::INT AS direction,
        row_number() OVER w <= 3 AS in_head,
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 21 AS in_tail
    FROM ({CLOSES}) WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
) WHERE in_head OR in_tail
"""

HISTORY_SUFFICIENCY_CHECK = f"""
WITH jobs AS (
    SELECT DISTINCT ticker, 'daily' AS job, DATE '2023-01-01' AS start, 514 AS rows_needed FROM price_bars
    UNION ALL SELECT DISTINCT ticker, 'research', DATE '2006-01-01', 829 FROM price_bars
)
SELECT j.ticker, job, rows_needed, count(trade_date) AS rows_found, rows_found >= rows_needed AS enough,
    list(trade_date ORDER BY trade_date DESC)[rows_needed] AS kept_from
FROM jobs j LEFT JOIN ({CLOSES}) c ON c.ticker = j.ticker AND trade_date >= start
GROUP BY j.ticker, job, rows_needed
"""

CLOSES_SPIKE_SCREEN = f"""
WITH medians AS (
    SELECT *, quantile_disc(price, 0.5) OVER (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
    FROM ({CLOSES})
), bars AS (
    SELECT *, close_price > 2 * local_median OR close_price < local_median / 2 AS is_spike
    FROM price_bars JOIN medians USING (ticker, trade_date) WHERE {IS_VALID_CLOSE}
)
SELECT ticker, trade_date, price, local_median, count(*) FILTER (is_spike) AS spike_bars,
    first(close_price ORDER BY fetched_at DESC, close_price DESC) FILTER (NOT is_spike) AS screened_price
FROM bars GROUP BY ticker, trade_date, price, local_median
"""
