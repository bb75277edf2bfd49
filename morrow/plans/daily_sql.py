"""DuckDB reference query over the landed feeds for the ``morrow.plans.daily`` trend job with default arguments."""

from morrow.plans.trend_sql import WINDOW_FITS_TEMPLATE

TREND_DAILY_PUBLISH = f"""
SELECT ticker, forecast_date, exp(list_sum(terms[:4])) AS prediction, actual
FROM ({WINDOW_FITS_TEMPLATE.format(start="2023-01-01", rows=11)}) WHERE series_rows >= 514
"""
