"""Forecast accuracy metrics. Inputs have ``forecast_date``, ``prediction`` and ``actual`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.functions.dates import is_in_period
from morrow.operators.series import FORECASTS, SeriesSpec
from morrow.operators.versions import newest_forecasts
from morrow.settings import EVALUATION_YEAR

# Fitted values contain rounding noise, so a relative change below this tolerance counts as flat.
FIT_NOISE_TOLERANCE = 1e-9


def forecast_error(prediction_col: str = "prediction") -> Column:
    """Return actual minus prediction, in price units. The error is positive when the forecast was too low."""
    return F.col("actual") - F.col(prediction_col)


def absolute_percent_error(
    prediction_col: str = "prediction", actual: str = "actual"
) -> Column:
    """Return the absolute error as a percentage of the actual, or null if either is null or the actual is 0."""
    return 100 * F.abs(F.try_divide(F.col(actual) - F.col(prediction_col), actual))


def get_scorable_forecasts(published: DataFrame) -> DataFrame:
    """Return the latest published forecast for each date, if it has a prediction and a non-zero actual."""
    return (
        newest_forecasts(published)
        .filter(absolute_percent_error().isNotNull())
        .drop("published_at")
    )


def accuracy(
    forecasts: DataFrame, spec: SeriesSpec, flat_tolerance: float = 0.0
) -> DataFrame:
    """Compute ``forecasts``, ``mean_error``, ``mape`` and ``directional_accuracy`` (in percent) per series.

    A row is a hit if actual and prediction moved in the same direction from their own previous values.
    The first row is always a miss, so four perfect rows score 75. Rows without a prediction are counted
    in ``forecasts`` but excluded from the metrics.
    """
    flagged = forecasts.withColumn("predicted", F.isnotnull("prediction"))
    predicted_spec = SeriesSpec((*spec.keys, "predicted"), spec.time)
    is_hit = predicted_spec.direction(
        "actual", flat_tolerance
    ) == predicted_spec.direction("prediction", flat_tolerance)
    return (
        flagged.repartition(*spec.keys)
        .withColumn("hit", is_hit)
        .groupBy(*spec.keys)
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(forecast_error()).alias("mean_error"),
            F.avg(absolute_percent_error()).alias("mape"),
            F.try_divide(100 * F.count_if("hit"), F.count("prediction")).alias(
                "directional_accuracy"
            ),
        )
    )


def backtest_accuracy(
    forecasts: DataFrame, year: int = EVALUATION_YEAR, spec: SeriesSpec = FORECASTS
) -> DataFrame:
    """Compute ``mape`` and ``directional_accuracy``, the metrics used to compare studies, for one year."""
    return accuracy(
        forecasts.filter(is_in_period("forecast_date", year)), spec, FIT_NOISE_TOLERANCE
    ).drop("mean_error")


def rank_by_mape(*tiebreakers: str, decimals: int | None = 9) -> Column:
    """Rank rows within each ticker by ascending ``mape``, rounded to ``decimals``, with nulls last."""
    mape = F.col("mape") if decimals is None else F.round("mape", decimals)
    return F.row_number().over(
        Window.partitionBy("ticker").orderBy(mape.asc_nulls_last(), *tiebreakers)
    )
