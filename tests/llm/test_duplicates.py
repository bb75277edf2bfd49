"""Tests for exact deduplication, near deduplication and the connected components used to cluster near duplicates."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from morrow.llm import exact_dedup, near_dedup
from morrow.llm.components import connected_components
from morrow.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    exact_duplicates,
)
from morrow.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from morrow.sources.tables import staging
from tests.llm.support import (
    replace_random_words,
    make_documents_df,
    has_its_columns,
    generate_words,
    near_duplicate_components,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    prose,
    shingle_set,
    smallest_reachable,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (7, 2), (11, 3)])
def test_exact_dedup_keeps_min_id_for_any_partitioning_and_fan_in(
    spark, partitions, fan_in
):
    rng = random.Random(0)
    texts = [
        rng.choice(["hot text", "hot \t\ntext", " hot text", "Hot text", f"t{n % 90}"])
        for n in range(600)
    ]
    normalized = [re.sub(r"\s+", " ", text) for text in texts]
    expected = [
        (
            n,
            normalized.index(text),
            normalized.count(text),
            n == normalized.index(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(normalized)
    ]
    assert (
        to_sorted_tuples(
            exact_duplicates(
                make_documents_df(spark, enumerate_texts(texts), partitions), fan_in
            ).drop("row_key")
        )
        == expected
    )


def test_exact_dedup_handles_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    )
    actual = Counter(
        to_sorted_tuples(
            exact_duplicates(documents_df), "doc_id", "keep_id", "group_size", "kept"
        )
    )
    assert actual >= Counter(
        [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 3, 1, True)]
    )
    assert actual >= Counter(
        [(7, 7, 2, True), (7, 7, 2, False), (None, 8, 2, False), (None, None, 1, True)]
    )
    kept_rows = drop_exact_duplicates(documents_df).collect()
    assert Counter(row.doc_id for row in kept_rows) == Counter(
        [1, 3, 4, 5, 6, 7, 8, 8, None]
    )
    assert all(map(has_its_columns, kept_rows))


def test_digest_collisions_never_merge_different_texts(spark, monkeypatch):
    documents_df, (digest, size, sha) = (
        make_documents_df(spark, enumerate_texts(["aa", "bb", "aa"])),
        exact_dedup._identity(),
    )
    constant_digest = F.lit(0).cast("long").alias("digest")
    constant_sha = F.lit(b"0").alias("text_sha256")
    monkeypatch.setattr(exact_dedup, "_identity", lambda: [constant_digest, size, sha])
    assert to_sorted_tuples(exact_duplicates(documents_df), "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    monkeypatch.setattr(
        exact_dedup, "_identity", lambda: [constant_digest, size, constant_sha]
    )
    with pytest.raises(DigestCollisionError):
        exact_duplicates(documents_df)


@pytest.mark.parametrize(
    "operator", [exact_duplicates, drop_exact_duplicates, drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((n, 400) for n in range(100, 400)),
        (7, 7),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    expected = smallest_reachable(range(900), edges)
    with staging(spark) as stage:
        actual = to_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"), stage)
        )
    assert actual == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]


def assert_matches_brute_force(
    spark, texts: list[str | None], settings: NearDedupSettings
) -> dict[int, int]:
    width = settings.shingle_words
    components = near_duplicate_components(texts, width)
    expected = [
        (n, len(shingle_set(texts[n], width)), component_id, n == component_id)
        for n, component_id in components.items()
    ]
    assert (
        to_sorted_tuples(
            find_near_duplicates(
                make_documents_df(spark, enumerate_texts(texts)), settings
            )
        )
        == expected
    )
    return components


@pytest.mark.parametrize("width", [2, 5])
def test_near_dedup_handles_threshold_boundary_chains_and_short_texts(spark, width):
    texts = []
    for seed in range(60):
        words = generate_words(seed, 99 + width)
        texts += [" ".join(words), " ".join(words[: 79 + width - seed % 2])]
    chain_words = generate_words(99, 400)
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in random.Random(0).sample(range(0, 300, 10), 30)
    ]
    texts += [
        "One",
        "oNE",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "",
        " ",
        None,
        "one one one",
        "one one one one one one",
    ]
    components = assert_matches_brute_force(
        spark, texts, NearDedupSettings(shingle_words=width)
    )
    assert (components[1], components[3], components[149]) == (0, 3, 120)


def test_cluster_spanning_multiple_tiles_keeps_edges_to_outliers(spark):
    original = generate_text(0, 100)
    outliers = [replace_random_words(original, 8, seed) for seed in range(1000, 1040)]
    texts = [
        *(replace_random_words(original, 1, seed) for seed in range(150)),
        *outliers,
        *[original] * 80,
    ]
    # Each of these texts is the only connection between the cluster and one outlier, which is usually in another tile.
    texts += [
        " ".join(outlier.split()[:50] + original.split()[50:])
        for outlier in outliers[:20]
    ]
    components = assert_matches_brute_force(
        spark, texts, NearDedupSettings(shingle_words=2, tile_shingles=10_000)
    )
    assert 5 < len(set(components.values())) < 30


def make_templated_pages(count: int) -> list[str]:
    """Generate pages that share a template but are not near duplicates, plus a near duplicate of every tenth page."""
    pages = [
        f"{generate_text(0, 100)} {generate_text(n + 1, 20)}" for n in range(count)
    ]
    return pages + [f"{page} more" for page in pages[::10]]


def test_templated_pages_scale_linearly_without_losing_edges(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_links(tiles_df, *args),
    )
    settings = NearDedupSettings(tile_shingles=20_000)
    rows_per_run = []
    for count in (150, 300):
        assert (
            len(
                set(
                    assert_matches_brute_force(
                        spark, make_templated_pages(count), settings
                    ).values()
                )
            )
            == count
        )
        rows_per_run.append(sum(tile_row_counts) - sum(rows_per_run))
    assert rows_per_run[1] < 2.3 * rows_per_run[0]


def test_boilerplate_heavy_pages_join_cluster_only_when_threshold_is_met(spark):
    texts = [
        f"{generate_text(0, 100)} {generate_text(n + 1, 9 + n % 15)}"
        for n in range(120)
    ]
    components = assert_matches_brute_force(
        spark, texts, NearDedupSettings(tile_shingles=5_000)
    )
    assert Counter(components.values())[0] == 7 * 8


def test_find_near_duplicates_preserves_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (None, prose(1)),
        (5, prose(1) + " More."),
        (5, prose(1) + " More."),
        (None, prose(2)),
        (3, None),
        (3, ""),
    ]
    actual = to_sorted_tuples(
        find_near_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "component_id",
        "kept",
    )
    assert actual == [
        (None, None, True),
        (None, 5, False),
        *[(3, 3, True)] * 2,
        *[(5, 5, True)] * 2,
    ]


def test_near_dedup_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (7, prose(7) + " More.", "a"),
        (0, prose(6, 60_000) + " More.", None),
    ]
    kept_rows = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in kept_rows) == Counter(
        [0, 1, 2, 3, 4, 5, 7, 8, 8, None, None]
    )
    assert all(map(has_its_columns, kept_rows))


def test_match_threshold_is_derived_from_miss_rate():
    assert NearDedupSettings().matches == 79
    assert NearDedupSettings(threshold=1.0).matches == 128
    with pytest.raises(ValueError, match="miss rate"):
        NearDedupSettings(coordinates=4)
