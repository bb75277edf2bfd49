"""Tests for URL filtering and benchmark decontamination. All URLs and benchmark items are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from morrow.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from morrow.llm.queries import URL_RULES
from morrow.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tests.llm.support import (
    replace_random_words,
    make_documents_df,
    has_its_columns,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    prose,
    add_conflicting_columns,
)


def make_pages_df(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    long_path = "/en/" + "é" * 20_000
    expected = {
        "https://Sub.EXAMPLE.net/en/1?x=/de/#y": (
            "sub.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://a.test/b.example.com/de/": (
            "a.test",
            "/b.example.com/de/",
            None,
            ALLOW,
        ),
        "x?y://É.\n.org/fr/://z": ("É.\n.org", "/fr/://z", "org/fr/", ALLOW),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [*expected, *expected])
    ).withColumn("host", F.lit("stale"))
    result_rows = apply_url_rules(pages_df, URL_RULES).collect()
    actual = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in result_rows
    )
    assert actual == Counter(2 * [*expected.items()])
    assert all(map(has_its_columns, result_rows))


def test_url_filter_handles_wildcards_ties_and_large_rule_sets(spark):
    rules = [UrlRule(BLOCK, f"site{n}.test") for n in range(3000)]
    rules += [UrlRule(BLOCK, "*bets*"), UrlRule(ALLOW, "a?c.test", "/*.pdf")]
    rules += [UrlRule(ALLOW, "t?e"), UrlRule(BLOCK, "ti?")]
    expected = {
        "x://www.site2999.test": ("site2999.test", BLOCK),
        "x://free-bets.test/": ("*bets*", BLOCK),
        "x://fine.test/bets": (None, "unknown"),
        "x://aéc.test/a/b.pdf": ("a?c.test/*.pdf", ALLOW),
        "x://ac.test/b.pdf": (None, "unknown"),
        "x://tie": ("ti?", BLOCK),
    }
    result_rows = apply_url_rules(
        make_pages_df(spark, expected), rules, default="unknown"
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in result_rows} == expected


def test_url_filter_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(make_pages_df(spark, []), URL_RULES).collect() == []
    assert apply_url_rules(make_pages_df(spark, ["x://y"]), []).first().verdict == ALLOW


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_leaked_item_ids(leaks_df) -> list[list[int]]:
    return [
        [leak.item_id for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(index_bytes=300_000)],
    ids=["one pass", "several"],
)
def test_detects_items_of_any_length_at_any_offset(spark, settings):
    items = [generate_text(size, size) for size in [*range(3, 70), 400, 5000]]
    texts = [
        f"{prose(n + 9000, 9 * n)} {item} {prose(n + 8000, n % 3 * 50)}"
        for n, item in enumerate(items)
    ]
    texts += [
        items[20].upper().replace(" ", "!!\n"),
        f"“{items[21]}” — {items[9]}; {items[9]}",
        prose(7777, 3000),
    ]
    texts += [
        " ".join(items[40].split()[:14]) + " " + prose(7778),
        " ".join(reversed(items[30].split())),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate_texts(texts)),
        make_benchmark_df(spark, enumerate_texts(items)),
        settings,
    )
    assert collect_leaked_item_ids(leaks_df) == [
        *([n] for n in range(len(items))),
        [20],
        [9, 21],
        [],
        [],
        [],
    ]
    assert tuple(leaks_df.filter("doc_id = 10").first().leaks[0]) == (10, 1.0, 90)


def test_detects_lightly_edited_items_with_high_recall(spark):
    items = [prose(n, 30 + n % 30) for n in range(200)]
    texts = [
        f"{prose(n + 500)} {replace_random_words(item, 1 + n % 2, n)} {prose(n + 900)}"
        for n, item in enumerate(items)
    ]
    leaked_ids = collect_leaked_item_ids(
        find_leaks(
            make_documents_df(spark, enumerate_texts(texts)),
            make_benchmark_df(spark, enumerate_texts(items)),
        )
    )
    assert all(item_ids in ([], [n]) for n, item_ids in enumerate(leaked_ids))
    assert sum(map(len, leaked_ids)) >= 0.95 * len(items)


def test_detects_items_of_15_or_more_words_after_two_edits_or_20_percent_truncation(
    spark,
):
    def make_variants(item: str, seed: int) -> list[str]:
        # Deliberately perturb the item with substitutions, insertions, deletions and truncation.
        words = item.split()
        with_insertions = [*words[:4], "x", *words[4:9], "y", *words[9:]]
        with_deletions = words[:4] + words[5:9] + words[10:]
        truncated = words[: 4 * len(words) // 5]
        return [
            replace_random_words(item, 1, seed),
            replace_random_words(item, 2, seed),
            *map(" ".join, (with_insertions, with_deletions, truncated)),
        ]

    items = [prose(n, 15 + n % 45) for n in range(180)]
    texts = [
        f"{prose(n + 500)} {variant} {prose(n + 900)}"
        for n, item in enumerate(items)
        for variant in make_variants(item, n)
    ]
    texts += [
        f"{prose(500)} {' '.join(words[: len(words) // 2])} {prose(900)}"
        for words in map(str.split, items)
    ]
    leaked_ids = collect_leaked_item_ids(
        find_leaks(
            make_documents_df(spark, enumerate_texts(texts)),
            make_benchmark_df(spark, enumerate_texts(items)),
        )
    )
    assert leaked_ids == [[n] for n in range(len(items)) for _ in range(5)] + [
        []
    ] * len(items)


def test_decontamination_handles_edge_case_rows_and_items(spark):
    long_text_suffix = prose(6, 60_000)[-300:].split(" ", 1)[1]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, long_text_suffix),
        (4, prose(7)),
        (4, prose(7)),
        (5, prose(9)),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("leaks", F.lit("mine"))
    kept_rows = drop_contaminated(
        documents_df, make_benchmark_df(spark, items)
    ).collect()
    assert Counter(row.doc_id for row in kept_rows) == Counter(
        [1, 2, 3, 4, 5, 8, None, None, None]
    )
    assert all(has_its_columns(row) and row.leaks == "mine" for row in kept_rows)


def test_decontamination_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
