"""Tests for index permutation, sharding and source mixing."""

import math
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from morrow.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources
from morrow.llm.ordering import permute_index
from morrow.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    has_its_columns,
    enumerate_texts,
    make_edge_case_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_tuples

INT = struct.Struct("<i").pack
LONG = struct.Struct("<q").pack
SMALL_MIX_SETTINGS = MixSettings(
    volume=1.5, max_epochs=2, block_words=16, shard_blocks=50
)


@pytest.fixture
def other_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's multi-column xxhash64 from binary-encoded values."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed - (seed >> 63 << 64)


def feistel_permute(index: int, size: int, key: bytes) -> int:
    radix = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 9):
            left, right = (
                right,
                (left + spark_xxhash64(key, INT(round_number), LONG(right))) % radix,
            )
        if (index := left * radix + right) < size:
            return index


def test_shard_assignment_matches_reference(spark):
    rows = enumerate_texts([f"text {n % 7}" for n in range(211)])
    sorted_rows = sorted(
        rows, key=lambda row: spark_xxhash64(LONG(row[0]), row[1].encode())
    )
    expected = [
        (doc_id, *divmod(feistel_permute(index, 211, INT(5)), 8))
        for index, (doc_id, _) in enumerate(sorted_rows)
    ]
    assert to_sorted_tuples(
        assign_shards(make_documents_df(spark, rows), 8, seed=5),
        "doc_id",
        "slot",
        "shard",
    ) == sorted(expected)


def test_permute_index_is_bijective_for_any_size(spark):
    sizes_df = spark.createDataFrame(
        [(size,) for size in [*range(1, 70), 1025, 5000]], "size long"
    )
    indices_df = sizes_df.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    permuted_df = indices_df.withColumn(
        "image", permute_index(F.col("index"), F.col("size"), F.lit(1))
    )
    assert to_sorted_tuples(permuted_df, "size", "image") == to_sorted_tuples(
        indices_df
    )
    assert abs(permuted_df.filter("size = 5000").corr("index", "image")) < 0.05


def test_permute_index_does_not_overflow_on_large_range(spark):
    size = 10**17 + 3
    permuted_df = spark.range(size - 50, size).select(
        permute_index(F.col("id"), F.lit(size), F.lit(0))
    )
    permuted_indices = [index for (index,) in permuted_df.collect()]
    assert (
        len(set(permuted_indices)) == 50
        and 0 <= min(permuted_indices)
        and max(permuted_indices) < size
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, other_session
):
    rows = enumerate_texts(["same"] * 300 + [f"text {n}" for n in range(703)])
    assignments = to_sorted_tuples(
        assign_shards(make_documents_df(spark, rows), 40), "shard", "slot", "doc_id"
    )
    assert [assignment[:2] for assignment in assignments] == sorted(
        (n % 40, n // 40) for n in range(1003)
    )
    assert (
        to_sorted_tuples(
            assign_shards(make_documents_df(other_session, rows[::-1], 7), 40),
            "shard",
            "slot",
            "doc_id",
        )
        == assignments
    )
    reseeded = to_sorted_tuples(
        assign_shards(make_documents_df(spark, rows), 40, seed=1),
        "shard",
        "slot",
        "doc_id",
    )
    assert len(set(assignments) & set(reseeded)) < 10


def test_assign_shards_handles_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("Shard", F.lit("stale"))
    sharded_rows = assign_shards(documents_df, 5).collect()
    assert sorted(row.slot * 5 + row.shard for row in sharded_rows) == list(
        range(len(make_edge_case_rows()))
    )
    assert Counter(row[:3] for row in sharded_rows) == Counter(
        make_edge_case_rows()
    ) and all(map(has_its_columns, sharded_rows))
    assert assign_shards(make_documents_df(spark, []), 5).collect() == []


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, enumerate_texts(["x"] * 100)), 3),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    (file,) = (tmp_path / "shards" / "shard=1" / "part=2").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(20, 30))


def test_write_shards_preserves_existing_part_column_and_handles_empty_input(
    spark, tmp_path
):
    sharded_df = assign_shards(
        make_documents_df(spark, enumerate_texts(["x"] * 5)), 2
    ).withColumn("Part", F.lit("mine"))
    write_shards(sharded_df, str(tmp_path / "some"))
    assert set(
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "some")), "Part", "part_")
    ) == {("mine", 0)}
    write_shards(sharded_df.limit(0), str(tmp_path / "none"))
    assert not list((tmp_path / "none").rglob("*.parquet"))


def make_traceable_rows() -> list[tuple]:
    """Generate rows in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = rng.choices(["Z", "a", "b", "hot", "é", None], [1, 3, 2, 12, 4, 2], k=400)
    return [
        (
            n,
            "\n".join(f"{n}:{position}" for position in range(rng.randint(0, 90))),
            source,
        )
        for n, source in enumerate(sources)
    ]


def build_mix(spark, rows: list[tuple], partitions: int = 3):
    documents_df = make_documents_df(spark, rows, partitions)
    return mix_sources(
        documents_df, assign_cyclic_weights(documents_df, (5, 2, 1)), SMALL_MIX_SETTINGS
    )


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source in weights
                if words_per_weight * weights[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def reference_blocks(streams: dict, targets: dict) -> list[tuple]:
    """Return ``(shard, slot, source, words)`` per block under ``SMALL_MIX_SETTINGS``, given each source's concatenated words."""
    block_sources = []
    block_iterators = {}
    blocks = []
    for source in sorted(streams, key=lambda source: (source is not None, source)):
        words = streams[source]
        sampled_blocks = []
        remaining_words = int(targets[source])
        num_full_blocks = len(words) // 16
        source_key = [] if source is None else [source.encode()]
        while remaining_words:
            epoch, step = divmod(len(sampled_blocks), math.ceil(len(words) / 16))
            block_index = (
                feistel_permute(
                    step,
                    num_full_blocks,
                    LONG(spark_xxhash64(*source_key, LONG(epoch), INT(0))),
                )
                if step < num_full_blocks
                else step
            )
            sampled_blocks.append(words[16 * block_index :][: min(16, remaining_words)])
            remaining_words -= len(sampled_blocks[-1])
        block_sources, block_iterators[source] = block_sources + [source] * len(
            sampled_blocks
        ), iter(sampled_blocks)
    sources_by_shard = defaultdict(list)
    for index, source in enumerate(block_sources):
        sources_by_shard[
            feistel_permute(index, len(block_sources), INT(0)) // 50
        ].append(source)
    for shard, sources in sorted(sources_by_shard.items()):
        key = LONG(spark_xxhash64(LONG(shard), INT(0)))
        blocks += [
            (
                shard,
                feistel_permute(n, len(sources), key),
                block_source,
                next(block_iterators[block_source]),
            )
            for n, block_source in enumerate(sources)
        ]
    return sorted(blocks)


def test_mix_targets_blocks_and_documents_are_consistent(spark, other_session):
    rows = make_traceable_rows()
    source_sizes = Counter()
    sampled_word_counts = Counter()
    mix = build_mix(spark, rows)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    for row in usage:
        source_sizes[row.source] += len(split_words(rows[row.doc_id][1]))
        sampled_word_counts[row.source] += row.taken
    targets = reference_targets(source_sizes)
    assert (
        0
        < sum(targets[source] == 2 * source_sizes[source] for source in source_sizes)
        < len(source_sizes)
    )
    assert len(usage) == len(rows)
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert sampled_word_counts[row.source] == int(row.target)
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size

    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 2 * len(source_sizes)
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert max(block_word_counts.values()) == 2
    words_per_document = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_document == Counter({row.doc_id: row.taken for row in usage})
    assert (
        Counter(word for row in mix.documents().collect() for word in row.text.split())
        == block_word_counts
    )
    streams = defaultdict(list)
    for row in sorted(mix.layout.collect(), key=lambda row: row.before):
        streams[row.stream.source] += split_words(rows[row.doc_id][1])
    assert sorted(map(tuple, blocks)) == reference_blocks(
        streams, {row.source: row.target for row in usage}
    )
    assert sorted(
        build_mix(other_session, rows[::-1], partitions=7).blocks().collect()
    ) == sorted(blocks)


def test_source_counts_per_shard_have_multinomial_variance(spark):
    documents_df = make_documents_df(
        spark,
        [
            (0, "a " * 30_000, "a"),
            (1, "b " * 10_000, "b"),
            (2, "c " * 100, "unweighed"),
        ],
    )
    weights_df = spark.createDataFrame(
        [("a", 3), ("b", 1), ("absent", 9)], "source string, weight int"
    )
    segments_df = mix_sources(
        documents_df, weights_df, MixSettings(block_words=2, shard_blocks=100)
    ).segments
    counts = defaultdict(list)
    for source, _, count in (
        segments_df.groupBy("stream.source", "shard").count().collect()
    ):
        counts[source].append(count)
    assert set(counts) == {"a", "b"} and sum(counts["b"]) == 5000
    assert np.var(counts["b"]) == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_mix_handles_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    )
    mix = mix_sources(
        documents_df,
        assign_cyclic_weights(documents_df, (5, 2, 1)),
        MixSettings(volume=9, max_epochs=2),
    )
    expected = Counter(
        (doc_id, 2 * len(split_words(text)))
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert Counter(to_sorted_tuples(mix.usage(), "doc_id", "taken")) == expected
    mixed_rows = mix.documents().collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(
        2 * [row for row in make_edge_case_rows() if split_words(row[1])]
    )
    assert all(map(has_its_columns, mixed_rows))


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_mix_handles_empty_or_blank_input(spark, rows):
    mix = build_mix(spark, rows)
    assert to_sorted_tuples(mix.usage(), "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)
    assert mix.documents().collect() == []
