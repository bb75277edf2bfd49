"""Tests for count transducers and collocation mining, checked against brute-force phrase counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from morrow.llm import collocations, phrase_counts, queries
from morrow.llm.collocations import CollocationSettings, mine_collocations
from morrow.llm.kernels.transducers import Paths, Transducer, union
from tests.llm.support import (
    make_documents_df,
    generate_words,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

sequences = st.lists(
    st.lists(st.sampled_from([b"", b"a", b"b", b"a b\0"]), min_size=1, max_size=4).map(
        tuple
    )
)


def make_paths(rows: list[tuple], depth: int = 4) -> Paths:
    alphabet, labels = Paths.from_lists(pa.array(rows, pa.list_(pa.binary())))
    return Paths(alphabet, np.pad(labels, ((0, depth - len(labels)), (0, 0))))


def build_transducer(rows: list[tuple], depth: int = 4) -> Transducer:
    return Transducer.from_bytes(
        Transducer.build(
            make_paths(rows, depth), np.ones(len(rows), np.int64)
        ).to_bytes()
    )


def get_sequence_counts(transducer: Transducer) -> list[tuple]:
    paths, counts = transducer.weighted_paths()
    return sorted(zip(map(tuple, paths.to_lists().to_pylist()), counts.tolist()))


@settings(deadline=None, max_examples=200)
@given(st.lists(sequences, min_size=1, max_size=4), sequences, st.integers(1, 3))
def test_build_union_and_compose_match_reference_counts(
    shards, lookup_paths, min_count
):
    transducers = [build_transducer(rows) for rows in shards]
    assert [get_sequence_counts(transducer) for transducer in transducers] == [
        sorted(Counter(rows).items()) for rows in shards
    ]
    merged = Transducer.build(*union(transducers), min_count)
    frequent = {
        path: count
        for path, count in Counter(sum(shards, [])).items()
        if count >= min_count
    }
    assert get_sequence_counts(merged) == sorted(frequent.items())
    assert merged.compose(make_paths(lookup_paths)).tolist() == [
        frequent.get(path, 0) for path in lookup_paths
    ]


def test_identical_suffixes_share_states():
    rows = [
        (word.encode(), b"and", suffix)
        for word in set(generate_words(0, 500))
        for suffix in (b"more", b"less")
    ]
    assert [len(layer) for layer in build_transducer(rows, 3).layers] == [1, 1, 1]
    assert [len(layer) for layer in build_transducer([*rows, rows[0]], 3).layers] == [
        1,
        2,
        2,
    ]


def test_paths_exceeding_one_sort_key_remain_distinct():
    words = [word.encode() for word in generate_words(1, 5000)]
    rows = [tuple(words[start : start + 7 + start % 2]) for start in range(4000)] * 2
    assert get_sequence_counts(build_transducer(rows, 8)) == sorted(
        Counter(rows).items()
    )


def reference_collocations(
    rows: list[tuple], config: CollocationSettings
) -> list[tuple]:
    counts_by_lang, result = defaultdict(Counter), []
    for text, lang in rows:
        counts = counts_by_lang["und" if lang is None else lang]
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            counts[()] += len(words)
            for size in range(1, config.max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(size))))
    for lang, freq in sorted(counts_by_lang.items()):
        candidates = {
            p: count
            for p, count in freq.items()
            if len(p) > 1 and count >= config.min_count
        }
        absorbed = set()
        scored = []
        for phrase, count in candidates.items():
            subphrases = {
                phrase[start:end]
                for end in range(len(phrase) + 1)
                for start in range(end)
            } - {phrase}
            absorbed |= {
                subphrase
                for subphrase in subphrases
                if 100 * count >= config.absorbed_percent * freq[subphrase]
            }
        for phrase in candidates.keys() - absorbed:
            splits = [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (1000 * freq[phrase] * freq[()] // (a * b), k, a, b)
                for k, a, b in splits
            )
            scored.append((-score, -freq[phrase], b" ".join(phrase), left, right))
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            result.append(
                (lang, rank, phrase.decode(), -count, left, right, freq[()], -score)
            )
    return result


def make_phrase_rows() -> list[tuple]:
    """Generate rows from a small vocabulary of words and fixed phrases, covering every separator."""
    rng = random.Random(0)
    vocabulary = [
        "Ba",
        "ba ba ba",
        "co de",
        "É é",
        "fi gu ha jé",
        "ki lo mu na öp qui ra",
        "😀",
        *generate_words(0, 30),
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    texts = (
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(80))
        )
        for _ in range(300)
    )
    return [
        (n, text, rng.choice(["hot"] * 4 + ["und", None, "", "ba"]))
        for n, text in enumerate(texts)
    ]


def make_multilingual_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        make_documents_df(spark, rows).withColumnRenamed("source", "lang")
    ).withColumn("lane", F.lit("x"))


@pytest.mark.parametrize(
    "chosen",
    [
        CollocationSettings(min_count=3, shard_bytes=50_000),
        CollocationSettings(3, 5, absorbed_percent=40, top=25),
    ],
    ids=["many ranges", "one range"],
)
def test_collocations_match_reference_on_edge_case_rows(spark, chosen, monkeypatch):
    monkeypatch.setattr(phrase_counts, "ROUND_BITS", 2)
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_BITS", 12)
    monkeypatch.setattr(phrase_counts, "LOOKUPS_PER_TASK", 700)
    rows = [
        *make_phrase_rows(),
        *make_edge_case_rows(),
        *[(0, "The same row again", "hot")] * 5,
    ]
    expected = reference_collocations([row[1:] for row in rows], chosen)
    assert len({row[0] for row in expected}) >= 4
    assert (
        to_sorted_tuples(mine_collocations(make_multilingual_df(spark, rows), chosen))
        == expected
    )


@pytest.mark.parametrize("share", [0.0, 1.0], ids=["nothing sampled", "all sampled"])
def test_common_word_sampling_does_not_affect_results(spark, share, monkeypatch):
    for name, value in {
        "SAMPLED_SHARE": share,
        "COMMON_WORDS": 20,
        "ROUND_BITS": 2,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    rows = [
        *make_phrase_rows(),
        *make_edge_case_rows(),
        *[(0, f"ba {'x' * 300} again", None)] * 5,
    ]
    config = CollocationSettings(min_count=3, shard_bytes=50_000)
    expected = reference_collocations([row[1:] for row in rows], config)
    assert (
        to_sorted_tuples(mine_collocations(make_multilingual_df(spark, rows), config))
        == expected
    )


def measure_range_sizes(spark, words: list[str], *bits: int) -> list[list[int]]:
    """For each value in ``bits``, return the bytes that one shard of ``words`` shuffles to each hash range."""
    texts = [
        " ".join(words[start : start + 100]).encode()
        for start in range(0, len(words), 100)
    ]
    corpus_bytes, common_words = phrase_counts._profile_corpus(
        spark.createDataFrame(pa.table({"text": texts})), 1 << 23
    )
    assert corpus_bytes == sum(map(len, texts))
    ngrams = phrase_counts._Shard(
        [b"en"] * len(texts), texts, common_words
    ).words_and_pairs()
    tables = (
        phrase_counts._build_range_transducers(*ngrams, common_words, range_bits, 0)
        for range_bits in bits
    )
    return [list(map(len, table["transducer"].to_pylist())) for table in tables]


def sample_zipf_words(count: int) -> list[str]:
    return random.Random(0).choices(
        generate_words(0, 20_000), [1 / rank for rank in range(1, 20_001)], k=count
    )


def test_more_hash_ranges_add_little_shuffle_overhead(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "SAMPLED_SHARE", 0.3)
    coarse_bytes, fine_bytes = map(
        sum, measure_range_sizes(spark, sample_zipf_words(500_000), 2, 5)
    )
    assert fine_bytes < 1.5 * coarse_bytes


@pytest.mark.parametrize(
    "hot", ["Hottest-of-all-the-words", "x" * 100], ids=["long", "overlong"]
)
def test_hot_word_does_not_skew_hash_ranges(spark, hot):
    words = [
        word if i % 5 else hot for i, word in enumerate(sample_zipf_words(200_000))
    ]
    (sizes,) = measure_range_sizes(spark, words, 4)
    assert len(sizes) == 16 and max(sizes) < 1.3 * np.mean(sizes)


def test_hash_ranges_are_nested_and_independent_of_alphabet():
    common_words = pa.array([b"of"])
    words = [word.encode() for word in generate_words(0, 2000)]
    rows = [(b"en", b"of", b"the-longest-word-of-each-path", word) for word in words]
    coarse, fine = (
        phrase_counts._assign_hash_ranges(make_paths(rows), common_words, bits)
        for bits in (8, 12)
    )
    assert (
        len(set(coarse)) == 1 and len(set(fine)) == 16 and (fine >> 4 == coarse).all()
    )
    assert (
        phrase_counts._assign_hash_ranges(make_paths(rows[::-7]), common_words, 12)
        == fine[::-7]
    ).all()


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None), (2, "Too rare to count.", "en")]],
    ids=["none", "rare"],
)
def test_returns_no_rows_without_candidates(spark, rows):
    assert mine_collocations(make_multilingual_df(spark, rows)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 - 1
    left = 10**13
    right = 10**14
    total_words = 10**17
    split_counts = [
        ([b"en", b"x", b"y"], phrase_count, 1, side, count)
        for side, count in enumerate((left, right))
    ]
    split_counts = spark.createDataFrame(
        split_counts, "path array<binary>, a long, cut int, side int, count long"
    )
    totals_df = spark.createDataFrame([("en", total_words)], "lang string, n long")
    assert (
        collocations._find_weakest_splits(split_counts, totals_df).first().score
        == 1000 * phrase_count * total_words // (left * right)
        == 999_999
    )


def test_phrase_collocations_query_matches_reference(spark, medium_feeds):
    rows = to_sorted_tuples(
        pq.read_table(f"{medium_feeds}/documents.parquet"), "text", "lang"
    )
    expected = reference_collocations(rows, CollocationSettings())
    assert (
        expected
        and to_sorted_tuples(queries.phrase_collocations(spark, medium_feeds))
        == expected
    )
