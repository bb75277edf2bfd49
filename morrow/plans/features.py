"""Jobs that build the training and scoring data for the tree models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.datasets import build_production_panel, build_research_panel
from morrow.functions.dates import next_business_day
from morrow.operators.features import (
    LABEL_COLUMN,
    build_features,
    get_feature_names,
    build_feature_vector,
    is_complete,
)
from morrow.operators.series import TRADING_DAYS
from morrow.operators.walk_forward import (
    mark_origins,
    pack_windows,
    filter_by_min_history,
    explode_to_windows,
)
from morrow.settings import (
    DAILY_WALK_FORWARD,
    LAGS,
    REGRESSORS,
    RESEARCH_WALK_FORWARD,
    Lags,
    Regressors,
    WalkForward,
)
from morrow.sources.folders import resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.sources.tables import save


def feature_matrix_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lags: Lags = LAGS,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Write the ``features`` table: each trading day's features, labelled with the next close."""
    features = build_features(
        build_production_panel(LandingZone(spark, data_dir), regressors), lags
    )
    return save(features, resolve_output_folder(spark, output_dir) / "features")


def latest_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest feature vector, in training column order, with the business day it forecasts."""
    features = build_features(
        build_production_panel(LandingZone(spark, data_dir)), last=1
    )
    scoring_rows = features.select(
        *TRADING_DAYS.columns,
        next_business_day("trade_date").alias("forecast_date"),
        build_feature_vector(get_feature_names(features)).alias("features"),
    )
    return scoring_rows.withColumn(
        "null_features", F.size(F.filter("features", F.isnull))
    )


def walk_forward_splits(
    spark: SparkSession, data_dir: str, *, walk: WalkForward = RESEARCH_WALK_FORWARD
) -> DataFrame:
    """Summarise the tree backtest's training windows and flag actuals outside the training label range.

    Tree models extrapolate poorly, so these days explain the backtest's largest errors.
    """
    panel = filter_by_min_history(
        build_research_panel(LandingZone(spark, data_dir)), walk.rows_needed
    )
    features = build_features(panel, last=walk.rows_needed)
    label = F.when(is_complete(features.columns), F.col(LABEL_COLUMN))
    lookback = walk.window - 1
    window_stats = (
        mark_origins(features, walk)
        .withColumn(
            "labels_before",
            F.count(label).over(TRADING_DAYS.so_far) - label.isNotNull().cast("int"),
        )
        .withColumn(
            "train_rows",
            (F.col("labels_before") - TRADING_DAYS.lag("labels_before", lookback)).cast(
                "int"
            ),
        )
        .withColumn("window_start", TRADING_DAYS.lag("trade_date", lookback))
    )
    # Slicing one array per ticker is much cheaper than a sliding-window min and max.
    return (
        pack_windows(
            window_stats,
            walk,
            F.array(label),
            walk.horizon + 1,
            carry=["t", "window_start", "train_rows"],
        )
        .select("ticker", "history", F.posexplode("origins").alias("place", "origin"))
        .selectExpr(
            "ticker", "origin.*", f"slice(history, place + 1, {lookback}) AS labels"
        )
        .selectExpr(
            "ticker",
            "t AS origin_t",
            "origin_date",
            "window_start",
            "train_rows",
            "array_min(labels) AS target_min",
            "array_max(labels) AS target_max",
            "forecast_date",
            "actual",
        )
        .withColumn(
            "out_of_range", F.expr("actual NOT BETWEEN target_min AND target_max")
        )
    )


def walk_forward_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    walk: WalkForward = DAILY_WALK_FORWARD,
) -> DataFrame:
    """Export the daily job's ``training_sets`` with all features, for use with any model.

    Each set contains the complete rows before its forecast origin (role 'train') and the origin row
    with its label masked (role 'score'). Returns the rows of each set without the full feature columns.
    """
    panel = filter_by_min_history(
        build_production_panel(LandingZone(spark, data_dir)), walk.rows_needed
    )
    features = build_features(panel, last=walk.rows_needed)
    is_train = F.col("t") < F.col("origin_t")
    training_sets = (
        explode_to_windows(mark_origins(features, walk), walk)
        .filter(~is_train | is_complete(features.columns))
        .withColumns(
            {
                "role": F.when(is_train, "train").otherwise("score"),
                LABEL_COLUMN: F.when(is_train, F.col(LABEL_COLUMN)),
            }
        )
        .select(
            "ticker",
            "origin_t",
            "role",
            "trade_date",
            LABEL_COLUMN,
            *get_feature_names(features),
        )
    )
    saved_sets = save(
        training_sets, resolve_output_folder(spark, output_dir) / "training_sets"
    )
    return saved_sets.select(
        "ticker", "origin_t", "t", "trade_date", "role", "price", LABEL_COLUMN
    )
