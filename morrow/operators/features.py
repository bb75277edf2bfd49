"""Build the feature table: same-day values, a time index and lags, with the next close as the label."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.operators.series import TRADING_DAYS, add_lags, get_value_columns
from morrow.settings import LAGS, Lags

LABEL_COLUMN = "target"


def build_features(
    panel: DataFrame, lags: Lags = LAGS, last: int | None = None
) -> DataFrame:
    """Append ``target``, ``t``, and the lags of ``price`` and of every other value column.

    Rows with nulls are kept so that each forecast origin can select its own training rows. If ``last`` is
    set, only that many trailing rows per ticker are built, with the same values as in the full table.
    """
    lags_by_column = _get_lags_by_column(get_value_columns(panel, TRADING_DAYS), lags)
    labelled = panel.withColumns(
        {LABEL_COLUMN: TRADING_DAYS.lead("price"), "t": TRADING_DAYS.index()}
    )
    if last is None:
        return add_lags(labelled, TRADING_DAYS, lags_by_column)
    tail = labelled.withColumn("first_t", TRADING_DAYS.length() - last).filter(
        f"t >= first_t - {lags.reach}"
    )
    return (
        add_lags(tail, TRADING_DAYS, lags_by_column)
        .filter("t >= first_t")
        .drop("first_t")
    )


def get_feature_sources(
    columns: Sequence[str], lags: Lags
) -> dict[str, tuple[str, int]]:
    """Map each feature name to its source column and lag, for a panel with the given value columns."""
    same_day = {name: (name, 0) for name in (*columns, "t")}
    lags_by_column = _get_lags_by_column(columns, lags)
    return same_day | {
        f"{name}_lag_{lag}": (name, lag)
        for name, offsets in lags_by_column.items()
        for lag in offsets
    }


def extract_source_column(feature_name: Column) -> Column:
    """Strip the lag suffix from a feature name to get the name of its source column in the panel."""
    return F.regexp_replace(feature_name, r"_lag_\d+$", "")


def get_feature_names(features: DataFrame) -> list[str]:
    """Return the feature column names in the order used by both training and scoring."""
    return [
        name
        for name in get_value_columns(features, TRADING_DAYS)
        if name != LABEL_COLUMN
    ]


def build_feature_vector(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, preserving nulls in position."""
    return F.array(*columns).cast("array<double>")


def is_complete(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _get_lags_by_column(
    columns: Sequence[str], lags: Lags
) -> dict[str, tuple[int, ...]]:
    return {"price": lags.price} | {
        name: lags.regressors for name in columns if name != "price"
    }
