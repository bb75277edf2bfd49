from collections import Counter

import pytest
from pyspark.sql import functions as F

from morrow.llm import digest_filter, documents
from morrow.llm.digest_filter import DigestBloomFilter
from morrow.llm.documents import select_kept_documents, row_key, unpack_documents
from tests.llm.support import (
    make_documents_df,
    has_its_columns,
    enumerate_texts,
    make_edge_case_rows,
    add_conflicting_columns,
)


def verdicts(corpus_df, keep_condition: str):
    return corpus_df.select(
        "doc_id", row_key().alias("row_key"), F.expr(keep_condition).alias("kept")
    )


def test_bloom_filter_splits_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(digest_filter, "FILTER_WORDS", 32)
    digests_df = spark.range(5000).withColumn("digest", F.xxhash64("id"))
    bloom_filter = DigestBloomFilter(digests_df.filter("id < 200"))
    passing_ids, failing_ids = (
        [row.id for row in df.collect()]
        for df in (bloom_filter.passing(digests_df), bloom_filter.failing(digests_df))
    )
    assert sorted(passing_ids + failing_ids) == list(range(5000))
    assert min(failing_ids) >= 200 and 500 < len(passing_ids) < 800


@pytest.mark.parametrize("words", [1, digest_filter.FILTER_WORDS])
def test_kept_rows_appear_once_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(digest_filter, "FILTER_WORDS", words)
    rows = (
        make_edge_case_rows()
        + [(n, "x" * n, "a") for n in range(100, 700)]
        + [(100, "x" * 100, "a"), (101, "x" * 101, "a")]
    )
    corpus_df = add_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {"digest": F.lit(1), "word": F.lit(2)}
    )
    kept_rows = unpack_documents(
        select_kept_documents(
            corpus_df, verdicts(corpus_df, "coalesce(length(text), 0) % 2 = 0")
        )
    ).collect()
    expected = {(doc_id, text) for doc_id, text, _ in rows if len(text or "") % 2 == 0}
    assert Counter((row.doc_id, row.text) for row in kept_rows) == Counter(expected)
    assert all(
        has_its_columns(row) and (row.digest, row.word) == (1, 2) for row in kept_rows
    )


def test_only_dropped_and_duplicate_rows_are_shuffled(spark, monkeypatch):
    shuffled_rows = []
    original_one_per_key = documents._one_per_key
    monkeypatch.setattr(
        documents,
        "_one_per_key",
        lambda df: shuffled_rows.extend(df.collect()) or original_one_per_key(df),
    )
    corpus_df = make_documents_df(
        spark, enumerate_texts(["a text"] * 1000) + [(500, "a text")]
    )
    assert (
        select_kept_documents(corpus_df, verdicts(corpus_df, "doc_id > 2")).count()
        == 997
    )
    assert sorted(packed.row.doc_id for packed in shuffled_rows) == [0, 1, 2, 500, 500]
