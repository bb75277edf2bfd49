"""A single gradient-boosted tree model for all tickers, trained across the cluster.

Prices are not comparable across tickers, so price features are normalised by the row's own price
and the label is the next-day log return divided by the ticker's recent volatility. The
normalisation uses no data dated after the row, which avoids look-ahead bias.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.models.histogram_trees import fit_on_histograms
from morrow.models.trees import (
    MODEL,
    SETTINGS,
    register_trees,
    score_trees,
    settings_struct,
)
from morrow.operators.features import LABEL_COLUMN
from morrow.operators.series import TRADING_DAYS
from morrow.session import checkpoint
from morrow.settings import TRADING_DAYS_PER_QUARTER, TREE_SETTINGS, TreeSettings
from morrow.sources.folders import Folder, require_current_version, new_version

# Each row takes about 90 bytes of task memory.
TRAINING_ROWS_PER_TASK = 500_000
# Volatility floor for prices that have been flat recently.
LEAST_VOLATILITY = 0.001
# Label clipping threshold, in units of volatility. Larger moves are nearly always closes in the wrong unit.
# Under squared error, a few such outliers left unclipped would degrade the forecasts for every ticker.
LARGEST_MOVE = 10.0
MOVE = f"ln({LABEL_COLUMN} / price) / volatility"
PRICE_AFTER_MOVE = "price * exp(predicted_move * volatility)"


@dataclass(frozen=True)
class PooledModel:
    """A fitted model: a single-row table with ``settings`` and ``model`` columns, and the ordered feature names."""

    table: DataFrame
    features: list[str]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_move`` and ``prediction`` (in price units) to feature rows from ``with_volatility``.

        The model is far larger than a row, so rows are scored in batches of one ticker and year.
        """
        register_trees(rows.sparkSession)
        entry = F.struct(
            F.struct(*rows.columns).alias("row"),
            _rescale_features(self.features).alias("values"),
        )
        batches = rows.groupBy("ticker", F.year("trade_date")).agg(
            F.collect_list(entry).alias("entries")
        )
        batches = batches.withColumn("model", self.table.select("model").scalar())
        moves = score_trees(
            F.col("model"), F.flatten("entries.values"), F.size("model.roots")
        )
        scored = batches.select(
            F.inline(
                F.arrays_zip(
                    F.col("entries.row").alias("row"), moves.alias("predicted_move")
                )
            )
        )
        return scored.select("row.*", "predicted_move").withColumn(
            "prediction", F.expr(PRICE_AFTER_MOVE)
        )


def with_volatility(rows: DataFrame) -> DataFrame:
    """Add ``volatility``: the 75th percentile of the ticker's absolute log returns over the trailing quarter."""
    abs_returns = rows.withColumn(
        "volatility", F.abs(F.log(F.col("price") / TRADING_DAYS.lag("price")))
    )
    upper_quartile = F.percentile("volatility", 0.75).over(
        TRADING_DAYS.trailing(TRADING_DAYS_PER_QUARTER)
    )
    return abs_returns.withColumn(
        "volatility", F.greatest(upper_quartile, F.lit(LEAST_VOLATILITY))
    )


def summarise_label_clipping(
    train_df: DataFrame, clip_threshold: float = LARGEST_MOVE
) -> DataFrame:
    """Return each ticker's ``train_rows``, number of labels ``clipped`` by ``fit_pooled``, and ``largest_move``."""
    abs_move = F.abs(F.expr(MOVE))
    counts = F.count("*").alias("train_rows"), F.count_if(
        abs_move > clip_threshold
    ).alias("clipped")
    return train_df.groupBy("ticker").agg(
        *counts, F.max(abs_move).alias("largest_move")
    )


def fit_pooled(
    train_df: DataFrame,
    features: list[str],
    settings: TreeSettings = TREE_SETTINGS,
    clip_threshold: float = LARGEST_MOVE,
) -> PooledModel | None:
    """Fit the model on complete feature rows from ``with_volatility``. Return None if the input is empty.

    Labels are clipped to +/- ``clip_threshold``, in units of volatility; the threshold may be infinite. The first
    tree is the initial estimate and uses a learning rate of 1. The result is independent of row order and cluster size.
    """
    if not clip_threshold > 0:
        raise ValueError(f"the largest move must be positive, got {clip_threshold}")
    examples = train_df.select(
        F.xxhash64(*TRADING_DAYS.columns).alias("key"),
        _rescale_features(features).alias("values"),
        F.greatest(
            F.least(F.expr(MOVE), F.lit(clip_threshold)), F.lit(-clip_threshold)
        ).alias("label"),
    )
    table = fit_on_histograms(
        checkpoint(examples), settings, TRAINING_ROWS_PER_TASK, first_rate=1
    )
    return (
        None
        if table is None
        else PooledModel(
            table.withColumn("settings", settings_struct(settings)), features
        )
    )


def save_model(model: PooledModel, output: Folder) -> None:
    """Replace the stored model with a new version, recording the feature order in its metadata."""
    with new_version(output) as version:
        model.table.write.parquet(version.folder.path)
        version.facts.update(
            schema=model.table.schema.jsonValue(), features=model.features
        )


def load_model(output: Folder) -> PooledModel:
    """Load the latest model written by ``save_model``."""
    version = require_current_version(output)
    table = output.spark.read.schema(f"model {MODEL}, settings {SETTINGS}").parquet(
        version.folder.path
    )
    return PooledModel(table, version.facts["features"])


def _rescale_features(features: list[str]) -> Column:
    """Build the feature array, dividing lagged prices by the current price and the current price by its first lag."""
    lag_columns = [name for name in features if name.startswith("price_lag_")]
    ratios = {name: F.col(name) / F.col("price") for name in lag_columns}
    ratios["price"] = (
        F.col("price") / F.col(lag_columns[0]) if lag_columns else F.lit(1.0)
    )
    return F.array(*(ratios.get(name, F.col(name)) for name in features)).cast(
        "array<double>"
    )
