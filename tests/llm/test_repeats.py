"""Tests for word- and byte-level substring deduplication against a brute-force window count."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from morrow.llm.kernels.texts import ByteSequences
from morrow.llm.repeats import (
    SlidingWindows,
    build_passage_table,
    search_shards,
    find_candidate_passages,
)
from morrow.llm.substring_dedup import remove_repeated_words
from morrow.llm.suffix_dedup import remove_repeated_bytes
from morrow.sources.tables import staging
from tests.llm.support import (
    replace_random_words,
    make_documents_df,
    has_its_columns,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    mark_repeated_windows,
    add_conflicting_columns,
    split_words,
)

parametrize_removers = pytest.mark.parametrize(
    "remove", [remove_repeated_words, remove_repeated_bytes]
)


def assert_matches_brute_force(remove, result, rows: list[tuple], window: int) -> None:
    is_word_level = remove is remove_repeated_words
    sequences = [
        tuple(split_words(row[1])) if is_word_level else (row[1] or "").encode()
        for row in rows
    ]
    expected = Counter()
    for row, symbols, mask in zip(
        rows, sequences, mark_repeated_windows(sequences, window)
    ):
        kept_symbols = [symbol for symbol, removed in zip(symbols, mask) if not removed]
        removed_spans = [
            list(span)
            for removed, span in groupby(range(len(mask)), mask.__getitem__)
            if removed
        ]
        expected[
            row[0],
            " ".join(kept_symbols) if is_word_level else bytes(kept_symbols),
            *((span[0], span[-1] + 1) for span in removed_spans),
        ] += 1
    actual = (
        (
            row.doc_id,
            row.kept_text if is_word_level else row.kept_bytes,
            *map(tuple, row.spans),
        )
        for row in result
    )
    assert Counter(actual) == expected


@parametrize_removers
def test_handles_edge_case_rows_and_conflicting_columns(spark, remove):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("spans", F.lit("stale"))
    result = remove(documents_df, 35).collect()
    assert_matches_brute_force(remove, result, make_edge_case_rows(), 35)
    assert all(map(has_its_columns, result))


@parametrize_removers
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


def test_word_dedup_boundary_cases(spark):
    full_window = generate_text(1, 35)
    below_window = generate_text(2, 34)
    words_to_split = generate_text(3, 40).split()
    texts = [
        f"a {full_window} b",
        full_window.replace(" ", "\n\t"),
        full_window.upper(),
        f"c {below_window} d",
        f"e {below_window} f",
        "la " * 35,
    ]
    texts += [
        "lo " * 36,
        " ".join(words_to_split[:20]),
        " ".join(words_to_split[20:]),
        " ".join(words_to_split),
        f"{generate_text(4, 50)} x " * 2,
    ]
    result = (
        remove_repeated_words(
            make_documents_df(spark, enumerate_texts(texts), partitions=1), 35
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_words - len(row.kept_text.split()) for row in result] == [
        35,
        35,
        0,
        0,
        0,
        0,
        36,
        0,
        0,
        0,
        102,
    ]


def test_byte_dedup_boundary_cases(spark):
    shared_prefix, below_window = (
        generate_text(seed, 99).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 199), (2, 199))
    )
    texts = [
        f"{shared_prefix}é",
        f"{shared_prefix}è",
        f"1{below_window}1",
        f"2{below_window}2",
        "z" * 200,
        "y" * 201,
        "xw" * 30_000,
    ]
    result = (
        remove_repeated_bytes(
            make_documents_df(spark, enumerate_texts(texts), partitions=1)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.kept_bytes) for row in result] == [1, 1, 201, 201, 200, 0, 0]
    assert result[0].kept_bytes == b"\xa9"


@pytest.mark.parametrize(
    ("remove", "window"), [(remove_repeated_words, 12), (remove_repeated_bytes, 60)]
)
def test_finds_all_repeats_when_candidate_groups_exceed_shard_size(
    spark, remove, window
):
    rng = random.Random(0)
    boilerplate = generate_text(0, 14).split()
    original = generate_text(1, 900)
    # A small pool of prefixes and suffixes creates windows shared by only part of a group, often across shards.
    affixes = [generate_text(seed, 6) for seed in range(100, 140)]
    texts = [
        " ".join(
            [
                rng.choice(affixes),
                *boilerplate[: rng.randint(5, 14)],
                rng.choice(affixes),
            ]
        )
        for _ in range(150)
    ]
    texts += [replace_random_words(original, 9, seed) for seed in range(6)] + [
        generate_text(2, 40)
    ] * 50
    texts += [" ".join(rng.choices(["a", "b"], [6, 1], k=90)) for _ in range(20)]
    result = remove(
        make_documents_df(spark, enumerate_texts(texts)), window, shard_bytes=2000
    ).collect()
    assert_matches_brute_force(remove, result, enumerate_texts(texts), window)


def test_shard_size_stays_bounded_with_shared_boilerplate(spark):
    texts = [
        f"{generate_text(seed, 60)} {generate_text(0, 60)} {generate_text(-seed, 60)[::-1]}"
        for seed in range(1, 600)
    ]

    def measure_shard_size(shard):
        return build_passage_table(
            copies=[sum(len(text) for text in shard["text"].to_pylist())]
        )

    with staging(spark) as stage:
        unique_texts = [generate_text(seed, 200) for seed in range(1000, 1100)]
        passages_df = find_candidate_passages(
            make_documents_df(spark, enumerate_texts(texts + unique_texts)),
            SlidingWindows(ByteSequences, 200),
            stage,
        )
        assert passages_df.select("key").distinct().count() == len(texts)
        shard_sizes = [
            row.copies
            for row in search_shards(
                passages_df, measure_shard_size, shard_bytes=30_000
            ).collect()
        ]
    assert max(shard_sizes) < 60_000 and len(shard_sizes) > 10


def test_handles_window_larger_than_shard(spark):
    rows = enumerate_texts([f"{n} a {'b' * 5000} c" for n in range(9)])
    assert_matches_brute_force(
        remove_repeated_words,
        remove_repeated_words(make_documents_df(spark, rows), 3, 100).collect(),
        rows,
        3,
    )
