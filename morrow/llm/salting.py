"""Salted lookup joins for skewed keys, such as a text with a very large number of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.session import get_shuffle_partitions

# Approximate row count at which a key is considered hot and gets salted.
HOT_ROWS = 5_000
SAMPLED_SHARE = 0.01
# The most frequent keys are salted first, so any key beyond this limit has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner, left or semi join ``rows`` to ``lookup_df``, which must have one row per key, salting hot keys.

    Rows with a hot key are salted with their input partition id, and the matching lookup row is replicated for every
    salt value. Using the partition id also distributes fully identical rows and keeps salts stable across task retries.
    Hot keys are detected by sampling, which affects partitioning but never the result. ``rows`` is scanned twice, so
    it should be backed by a table. Neither input may have a ``salt`` column.
    """
    key_hash = F.xxhash64(*join_keys)
    key_counts_df = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") >= HOT_ROWS * SAMPLED_SHARE)
    )
    hot_key_hashes = [
        digest
        for digest, _ in key_counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_key_hashes:
        return rows.join(lookup_df, join_keys, how)
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("salt", F.spark_partition_id() % num_salts)
        .join(salted_lookup_df, [*join_keys, "salt"], how)
        .drop("salt")
    )
