"""Tests for news page parsing, sentiment scoring and search. All data is synthetic, some deliberately malformed."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from morrow.functions.text import tokens
from morrow.operators.articles import count_daily_mentions
from morrow.operators.lexicon import match_lexicon
from morrow.operators.pages import (
    MONTH_STATUS_COLUMNS,
    extract_committed_articles,
    flatten,
    parse_pages,
    summarise_pagination,
)
from morrow.operators.sentiment import score_sentiment
from morrow.plans.articles import approx_distinct_articles
from morrow.plans.articles_sql import DISTINCT_ARTICLES
from morrow.sources.landed import SCHEMAS
from tests.odd_feeds import LEXICON, TEXTS
from tests.support import (
    make_response_body,
    make_article,
    assert_same_rows,
    write_feeds,
    page,
    run_duckdb_query,
    to_sorted_tuples,
)

LEXICON_BY_TOKEN = {token: (kind, weight) for token, kind, weight in LEXICON}


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, SCHEMAS["sentiment_lexicon"])


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(0)
    words = [
        *LEXICON_BY_TOKEN,
        "GOOD",
        "Bad!",
        "(VERY)",
        "ÉLAN?",
        "plain",
        "PLAIN",
        "--",
        "?",
        "12",
        "İ",
    ]
    random_texts = [
        " ".join(rng.choices(words, k=rng.randrange(14))) for _ in range(1500)
    ]
    return spark.createDataFrame(
        [
            (text,)
            for text in [*TEXTS, *random_texts, *map(str.upper, random_texts[:200])]
        ],
        ["text"],
    )


def compute_reference_sentiment(text: str) -> float:
    words = [
        word
        for raw_token in re.split(r"\s", text, flags=re.ASCII)
        if (word := raw_token.strip(string.punctuation))
    ]
    entries = [LEXICON_BY_TOKEN.get(word.lower(), (None, 0)) for word in words]
    contrast_index = next(
        (index for index, (kind, _) in enumerate(entries) if kind == "contrast"), None
    )
    total = 0
    for index, (kind, value) in enumerate(entries):
        if kind != "valence" or not value:
            continue
        preceding = entries[max(index - 3, 0) : index][::-1]
        boost = 0.733 * (words[index].isupper() and any(map(str.islower, text)))
        boost += sum(
            weight * decay
            for (k, weight), decay in zip(preceding, (1, 0.95, 0.9))
            if k == "booster"
        )
        value = (value + math.copysign(1, value) * boost) * (-0.74) ** sum(
            k == "negation" for k, _ in preceding
        )
        total += (
            value
            if contrast_index is None
            else value * (0.5 if index < contrast_index else 1.5)
        )
    if total := round(total, 9):
        question_marks = text.count("?")
        total += math.copysign(
            0.292 * min(text.count("!"), 4)
            + (0, 0, 0.36, 0.54, 0.96)[min(question_marks, 4)],
            total,
        )
    return round(total / math.sqrt(total * total + 15), 4)


def test_scores_match_published_values(spark, lexicon):
    df = spark.createDataFrame(
        [("good",), ("not good",), ("plain",), (None,)], "text string"
    )
    scores = dict(to_sorted_tuples(score_sentiment(df, "text", lexicon)))
    assert scores == {"good": 0.4404, "not good": -0.3412, "plain": 0.0, None: 0.0}


def test_scores_match_reference_implementation(texts, lexicon):
    for text, score in to_sorted_tuples(score_sentiment(texts, "text", lexicon)):
        assert score == compute_reference_sentiment(text), text


def test_rejects_lexicon_over_size_limit(texts, lexicon):
    with pytest.raises(ValueError, match="more than 3 entries"):
        match_lexicon(texts, "text", lexicon, max_shipped=3)


def test_token_count_matches_tokens_function(texts, lexicon):
    assert (
        match_lexicon(texts, "text", lexicon)
        .filter(F.col("token_count") != F.size(tokens("text")))
        .isEmpty()
    )


def test_body_keys_are_not_mistaken_for_end_of_body_sentinel(spark):
    bodies = [
        f'{{"end_of_body": {value}, {make_response_body("a")[1:]}'
        for value in ("true", '"1"', "[{}]")
    ]
    bodies += [
        make_response_body("a") + ',{"end_of_body":"1"}]}',
        make_response_body("a") + ",{}",
    ]
    pages = spark.createDataFrame(
        [page(1, "2026-01", *body) for body in enumerate(bodies)], SCHEMAS["news_pages"]
    )
    assert to_sorted_tuples(parse_pages(pages), "page_no", "verdict") == list(
        enumerate(["ok"] * 3 + ["broken_body"] * 2)
    )


def test_empty_lexicon_yields_zero_scores(texts, lexicon):
    assert to_sorted_tuples(
        score_sentiment(texts, "text", lexicon.limit(0)).select("score").distinct()
    ) == [(0.0,)]


def test_parse_pages_requires_single_valid_json_object(spark):
    valid_body = make_response_body("a")
    malformed = [
        None,
        "",
        "null",
        "7",
        f"[{valid_body}]",
        valid_body[:-1],
        f"{valid_body}]",
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
    ]
    empty = [
        "{}",
        '{"response": []}',
        '{"response": {"docs": {}}}',
        '{"response": {"docs": "[{}]"}}',
        make_response_body(),
    ]
    valid = [valid_body, f" \n{valid_body}\n", '{"response": {"docs": [null, 1]}}']
    pages = [
        page(1, "2026-01", page_no, body)
        for page_no, body in enumerate(malformed + empty + valid)
    ]
    verdicts = to_sorted_tuples(
        parse_pages(spark.createDataFrame(pages, SCHEMAS["news_pages"])),
        "page_no",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == ["broken_body"] * 9 + [
        "no_docs"
    ] * 5 + ["ok"] * 3


def test_http_error_commits_partial_month_and_rate_limit_aborts_run(spark):
    statuses = {"2026-01": [200, 500, 429], "2026-02": [200, 429], "2026-03": [200]}
    pages = [
        page(1, m, n, make_response_body("a", "b"), status)
        for m, codes in statuses.items()
        for n, status in enumerate(codes)
    ]
    months = summarise_pagination(
        parse_pages(spark.createDataFrame(pages * 3, SCHEMAS["news_pages"]))
    )
    expected = [
        (1, "http_error", True, 2),
        (1, "rate_limited", False, 0),
        (1, "absent", False, 0),
    ]
    assert [
        row[2:] for row in to_sorted_tuples(months.select(MONTH_STATUS_COLUMNS))
    ] == expected
    assert to_sorted_tuples(
        extract_committed_articles(months), "page_no", "doc_no", "abstract"
    ) == [(0, 0, "a"), (0, 1, "b")]


def test_flatten_concatenates_field_names_and_preserves_arrays(spark):
    flattened = flatten(
        spark.sql(
            "SELECT 1 AS id, struct(struct('x' AS main) AS head, array(2) AS tags) AS doc"
        )
    )
    assert flattened.first().asDict() == {
        "id": 1,
        "doc_head_main": "x",
        "doc_tags": [2],
    }


def test_abstract_is_counted_once_per_topic(spark):
    abstracts = [
        "Interest rates, interest RATES",
        "no interest in rates & fees",
        "disinterest rates",
    ]
    articles = spark.createDataFrame(
        [make_article("a", text) for text in abstracts], SCHEMAS["news_articles"]
    )
    topics = [(topic,) for topic in ("interest rates", "interest", "&", "", "jobs")]
    counts = count_daily_mentions(
        articles, spark.createDataFrame(topics * 2, ["topic"])
    )
    assert to_sorted_tuples(counts, "topic", "matches") == [
        ("&", 1),
        ("interest", 2),
        ("interest rates", 1),
    ]


def test_distinct_articles_are_estimated_within_five_percent(
    spark, medium_feeds, odd_feeds, tmp_path
):
    articles = [
        make_article(f"id{n % 30_000}", "", f"{2023 + n % 7 % 3}-05-01T10:00:00+0000")
        for n in range(70_000)
    ]
    for feeds in (
        medium_feeds,
        odd_feeds,
        write_feeds(tmp_path, news_articles=articles),
    ):
        estimates, exact = to_sorted_tuples(
            approx_distinct_articles(spark, feeds)
        ), to_sorted_tuples(run_duckdb_query(DISTINCT_ARTICLES, feeds))
        assert [row[:3] for row in estimates] == [row[:3] for row in exact]
        assert [row[3] for row in estimates] == pytest.approx(
            [row[3] for row in exact], rel=0.05, abs=2
        )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, tmp_path):
    rows = [
        make_article(f"id{n}", "", f"{2023 + n % 5 // 3}-05-01T10:00:00+0000")
        for n in range(60_000)
    ]
    original = write_feeds(tmp_path / "once", news_articles=rows)
    duplicated = write_feeds(tmp_path / "twice", news_articles=rows[::-1] + rows)
    assert_same_rows(
        *(
            approx_distinct_articles(spark, feeds).drop("usable_rows")
            for feeds in (original, duplicated)
        )
    )
