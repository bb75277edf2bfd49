"""Streaming accuracy metrics over published forecast files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.operators.accuracy import forecast_error, absolute_percent_error
from morrow.operators.series import MODEL_FORECASTS
from morrow.operators.versions import newest_forecasts
from morrow.sources.folders import Folder, resolve_output_folder
from morrow.sources.landed import LandingZone
from morrow.streaming.inbox import arriving, replay
from morrow.streaming.refresh import SeriesStream

_ACCURACY = "ticker string, model_name string, scored_days bigint, open_days bigint, mae double, mape double"


def follow_accuracy(inbox: Folder, out: Folder) -> DataFrame:
    """Update each model's running metrics in ``accuracy``, using only the latest published forecast for each date."""
    stream = SeriesStream(
        arriving(inbox, "forecast_archive"), MODEL_FORECASTS, newest_forecasts, out
    )
    return stream.replace_series("accuracy", _ACCURACY, _compute_running_accuracy)


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each model's running error as overlapping forecast files are published."""
    return replay(
        follow_accuracy,
        LandingZone(spark, data_dir),
        ["forecast_archive"],
        resolve_output_folder(spark, output_dir),
    )


def _compute_running_accuracy(newest: DataFrame) -> DataFrame:
    is_scored = absolute_percent_error().isNotNull()
    return newest.groupBy(*MODEL_FORECASTS.keys).agg(
        F.count_if(is_scored).alias("scored_days"),
        F.count_if(~is_scored).alias("open_days"),
        F.avg(F.when(is_scored, F.abs(forecast_error()))).alias("mae"),
        F.avg(absolute_percent_error()).alias("mape"),
    )
