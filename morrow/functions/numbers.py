"""Numeric expressions. Unknown or undefined values are null, never NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so NaN also fails the check."""
    return F.expr(f"abs(`{col_name}`) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def is_valid_price(col_name: str) -> Column:
    """Check whether a price is finite and positive, using a range filter to allow predicate pushdown."""
    return F.expr(f"`{col_name}` > 0 AND `{col_name}` < double('inf')")


def invalid_price_reason(col_name: str) -> Column:
    """Return the reason a price is invalid, or null if it is valid."""
    return (
        F.when(F.isnull(col_name) | F.isnan(col_name), "missing")
        .when(F.abs(col_name) == math.inf, "infinite")
        .when(F.col(col_name) == 0, "zero")
        .when(F.col(col_name) < 0, "negative")
    )


def direction(value: Column, previous: Column, flat_threshold: float = 0.0) -> Column:
    """Return the sign of the change as 1, 0 or -1. A relative change below ``flat_threshold`` counts as 0."""
    change = value - previous
    return F.when(F.abs(change) < flat_threshold * F.abs(previous), 0).otherwise(
        F.signum(change).cast("int")
    )


def pearson_corr(x: str, y: str) -> Column:
    """Aggregate the Pearson correlation over rows where both columns are non-null; null if either is constant there."""
    paired_x = F.when(F.isnotnull(y), F.col(x))
    paired_y = F.when(F.isnotnull(x), F.col(y))
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
        ),
    )
