"""Jobs that screen candidate price predictors: lagged prices, regressors, news sentiment and other series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.datasets import (
    build_numeric_panel,
    load_production_closes,
    build_production_panel,
    load_research_closes,
)
from morrow.functions.numbers import is_finite, pearson_corr
from morrow.models.correlation import (
    PartnerSearchSettings,
    correlation_matrix,
    build_series_vectors,
    find_strongest_partners,
)
from morrow.models.diagnostics import MAX_LAG, autocorrelations, lag_information
from morrow.models.trend import detrend
from morrow.operators.calendars import yearly_change
from morrow.operators.features import (
    LABEL_COLUMN,
    build_features,
    get_feature_names,
    build_feature_vector,
)
from morrow.operators.series import MONTHS, TRADING_DAYS, SeriesSpec, get_value_columns
from morrow.operators.versions import closes, filter_valid_bars
from morrow.session import broadcast_if_small
from morrow.settings import RESEARCH_START, TRADING_DAYS_PER_YEAR
from morrow.sources.landed import LandingZone

SMALL_MATRIX = ("price", "dxy", "sp500")


def panel_correlation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each ticker's research panel, flagging the price/DXY/S&P 500 submatrix."""
    panel = build_numeric_panel(LandingZone(spark, data_dir))
    matrix = correlation_matrix(
        panel, TRADING_DAYS.keys, get_value_columns(panel, TRADING_DAYS)
    )
    in_small_matrix = F.col("column_a").isin(*SMALL_MATRIX) & F.col("column_b").isin(
        *SMALL_MATRIX
    )
    return matrix.withColumn("in_small_matrix", in_small_matrix)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the next close and with the next price change, per ticker."""
    features = build_features(build_production_panel(LandingZone(spark, data_dir)))
    feature_names = get_feature_names(features)
    price_change = (F.col(LABEL_COLUMN) - F.col("price")).alias("change")
    return (
        features.select(
            "ticker",
            LABEL_COLUMN,
            price_change,
            F.posexplode(build_feature_vector(feature_names)).alias("feature", "value"),
        )
        .groupBy("ticker", "feature")
        .agg(
            F.regr_count("value", LABEL_COLUMN).alias("pair_rows"),
            pearson_corr("value", LABEL_COLUMN).alias("level_correlation"),
            pearson_corr("value", "change").alias("change_correlation"),
        )
        .withColumn("feature", F.lit(feature_names)[F.col("feature")])
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each topic's daily sentiment with each ticker's next-day return to find leading indicators."""
    landing_zone = LandingZone(spark, data_dir)
    next_return = TRADING_DAYS.lead("price") / F.col("price") - 1
    signals = broadcast_if_small(
        landing_zone["sentiment_history"].filter(is_finite("sentiment"))
    )
    prices = closes(
        landing_zone["price_bars"], signals.agg(F.min("news_date")).first()[0]
    )
    returns = prices.withColumn("next_return", next_return).filter(
        F.isnotnull("next_return")
    )
    return (
        returns.join(signals, F.col("trade_date") == F.col("news_date"))
        .groupBy("ticker", "topic")
        .agg(
            F.count("*").alias("pair_rows"),
            pearson_corr("sentiment", "next_return").alias("correlation"),
        )
    )


def ticker_peer_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    peers: int = 5,
    min_shared_days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return each ticker's top ``peers`` other tickers by absolute price correlation."""
    price_vectors = build_series_vectors(
        load_production_closes(LandingZone(spark, data_dir)), TRADING_DAYS, "price"
    )
    top_peers = find_strongest_partners(
        price_vectors, PartnerSearchSettings(peers, min_shared_days)
    )
    return top_peers.withColumnsRenamed(
        {"name": "ticker", "rank": "peer_rank", "partner": "peer"}
    )


def candidate_regressor_screen(
    spark: SparkSession, data_dir: str, *, top: int = 5, min_shared_months: int = 24
) -> DataFrame:
    """Find the macro series whose lagged year-over-year change correlates most with each ticker's monthly price."""
    landing_zone = LandingZone(spark, data_dir)
    monthly_prices = (
        filter_valid_bars(landing_zone["price_bars"], RESEARCH_START)
        .groupBy("ticker", F.last_day("trade_date").alias("month_end"))
        .agg(
            F.max(F.struct("trade_date", "fetched_at", "close_price"))[
                "close_price"
            ].alias("price")
        )
    )
    price_vectors = build_series_vectors(
        monthly_prices, SeriesSpec(("ticker",), "month_end"), "price"
    )
    yoy_vectors = build_series_vectors(
        yearly_change(landing_zone["macro_observations"]), MONTHS, "yoy_lagged"
    )
    top_series = find_strongest_partners(
        price_vectors,
        PartnerSearchSettings(top, min_shared_months, min_spread=1e-9),
        yoy_vectors,
    )
    return top_series.withColumnsRenamed(
        {"name": "ticker", "rank": "series_rank", "partner": "series_id"}
    )


def lag_mutual_information(
    spark: SparkSession, data_dir: str, *, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the mutual information between each ticker's price and its lagged values."""
    return lag_information(
        load_research_closes(LandingZone(spark, data_dir)),
        TRADING_DAYS,
        "price",
        max_lag,
    )


def residual_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation of each ticker's trend residuals, to help choose ARMA orders and lag features."""
    return autocorrelations(
        detrend(load_research_closes(LandingZone(spark, data_dir))),
        TRADING_DAYS,
        "residual",
        max_lag,
    )
