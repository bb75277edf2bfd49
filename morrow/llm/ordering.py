"""Deterministic ordering without a global sort: running totals in hash order and pseudorandom index permutations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.session import broadcast_if_small, get_shuffle_partitions

RANGES_PER_PARTITION = 16
MAX_RANGE_BITS = 19
FEISTEL_ROUNDS = 8
# For sizes up to 1024, fewer than this many values are out of range, so cycle walking always ends within the limit.
# For larger sizes, each step stays out of range with probability below 1/16.
MAX_CYCLE_WALK_STEPS = 64


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_running_total(
    df: DataFrame,
    amount: Column,
    ties: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum (``before``) and overall sum (``total``) of ``amount`` per ``group_cols`` group.

    Rows are ordered by the 64-bit hash column ``draw``, with ``ties`` as tiebreakers. The leading hash bits split
    each group into equal ranges that are summed separately, so a skewed group is spread across all tasks; only rows
    with an identical hash must stay together. The number of ranges does not affect the result.
    """
    bits = min(
        MAX_RANGE_BITS,
        (RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)).bit_length(),
    )
    df = df.withColumn("range", F.shiftright("draw", 64 - bits))
    range_keys = [*group_cols, "range"]
    group_window = Window.partitionBy(*group_cols)
    range_sums = df.groupBy(*range_keys).agg(F.sum(amount).alias("amount"))
    offsets = range_sums.select(
        *range_keys,
        (F.sum("amount").over(group_window.orderBy("range")) - F.col("amount")).alias(
            "before"
        ),
        F.sum("amount").over(group_window).alias("total"),
    )
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy("draw", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn("in_range", F.sum(amount).over(range_window) - amount).join(
        broadcast_if_small(offsets), range_keys
    )
    return df.withColumn("before", F.col("before") + F.col("in_range")).drop(
        "range", "in_range"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of [0, ``size``) seeded by ``key``.

    A Feistel network permutes the smallest square domain that covers the range. Out-of-range values are permuted
    again until they fall within it (cycle walking; Black and Rogaway, 2002).
    """
    # Bind these as a lambda argument so that they are evaluated once rather than in every round.
    params = F.struct(
        size.alias("size"),
        (F.floor(F.sqrt(size - 1)) + 1).alias("side"),
        key.alias("key"),
    )
    return F.transform(
        F.array(params), lambda p: _cycle_walk(index, p["size"], p["side"], p["key"])
    )[0]


def _cycle_walk(index: Column, size: Column, side: Column, key: Column) -> Column:
    def apply_round(value: Column, round_number: Column) -> Column:
        left = integer_divide(value, side)
        right = value % side
        return (
            right * side
            + (left + F.pmod(F.xxhash64(key, round_number, right), side)) % side
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, apply_round
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(MAX_CYCLE_WALK_STEPS)),
        index.cast("long"),
        lambda value, step: F.when(
            (step == 0) | (value >= size), apply_feistel(value)
        ).otherwise(value),
        lambda value: F.when(value < size, value).otherwise(
            F.raise_error("a cycle walk did not end")
        ),
    )
