from collections import Counter

import pytest
from pyspark.sql import functions as F

from morrow.llm import salting
from morrow.llm.exact_dedup import exact_duplicates
from morrow.llm.near_dedup import find_near_duplicates
from morrow.llm.salting import join_salted
from tests.llm.support import (
    replace_random_words,
    make_documents_df,
    enumerate_texts,
    generate_text,
)

NUM_ROWS = 48_000


@pytest.fixture
def plain_shuffles(spark):
    """Disable broadcast joins and AQE, and use enough shuffle partitions to expose skew."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third identical rows, some null or unmatched keys) and its lookup table."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id"))
    lookup_df = spark.range(NUM_ROWS // 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    return (
        spark.range(NUM_ROWS, numPartitions=24).select(join_key.alias("key")),
        lookup_df,
    )


def collect_row_counts(df) -> Counter:
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert collect_row_counts(
        join_salted(skewed_df, lookup_df, ["key"], how)
    ) == collect_row_counts(skewed_df.join(lookup_df, "key", how))
    assert join_salted(skewed_df.limit(0), lookup_df, ["key"], how).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(skewed, plain_shuffles):
    def get_max_partition_rows(joined_df) -> int:
        return max(
            collect_row_counts(joined_df.select(F.spark_partition_id())).values()
        )

    skewed_df, lookup_df = skewed
    assert get_max_partition_rows(skewed_df.join(lookup_df, "key")) > NUM_ROWS / 3
    assert (
        get_max_partition_rows(join_salted(skewed_df, lookup_df, ["key"]))
        < NUM_ROWS / 10
    )


def test_exact_dedup_is_unchanged_when_salting_is_forced(spark, monkeypatch):
    texts = ["a copy"] * 9 + ["a\tcopy", "on its own", "", None, None]
    documents_df = spark.createDataFrame(
        [*enumerate(texts), (None, "a copy"), (5, "a copy")], "doc_id long, text string"
    )
    unsalted_counts = collect_row_counts(exact_duplicates(documents_df))
    monkeypatch.setattr(salting, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(salting, "HOT_ROWS", 2)
    assert collect_row_counts(exact_duplicates(documents_df)) == unsalted_counts


def test_near_dedup_is_correct_when_salting_is_forced(spark, monkeypatch):
    monkeypatch.setattr(salting, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(salting, "HOT_ROWS", 2)
    base_text = generate_text(0, 400)
    texts = (
        [base_text] * 4
        + [replace_random_words(base_text, 1, seed) for seed in range(6)]
        + [generate_text(1, 400), None, None, ""]
    )
    component_ids = {
        row.doc_id: row.component_id
        for row in find_near_duplicates(
            make_documents_df(spark, enumerate_texts(texts))
        ).collect()
    }
    assert component_ids == dict(enumerate([0] * 10 + [10, 11, 12, 13]))
