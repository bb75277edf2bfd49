"""Tests for the quality classifier and the language model, evaluated on held-out texts."""

import random
from collections import Counter
from dataclasses import replace
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from morrow.llm import training
from morrow.llm.documents import read_table
from morrow.llm.kernels.texts import TextUnits, Words
from morrow.llm.lm_scoring import (
    LmSettings,
    score_pseudo_likelihood,
    train_language_model,
)
from morrow.llm.quality import (
    QualitySettings,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from morrow.llm.training import train_by_averaging
from tests.llm.support import (
    make_documents_df,
    has_its_columns,
    generate_words,
    enumerate_texts,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


def junk(seed: int) -> str:
    """Generate deliberately low-quality text: all caps, noisy with symbols, or highly repetitive."""
    words = prose(seed).split()
    variants = [
        [f"{w.upper()}!!" for w in words],
        [f"{w}##" for w in words],
        [w for w in words[:6] for _ in range(20)],
    ]
    return " ".join(variants[seed % 3])


def add_markup_noise(words: list[str]) -> list[str]:
    return [f"<<##{word.upper()}!!!$$>>" for word in words]


def test_quality_model_matches_manual_labels_on_held_out_documents(spark, medium_feeds):
    documents_df, labels_df = (
        read_table(spark, medium_feeds, name) for name in ("documents", "labels")
    )
    model = train_quality_model(documents_df.join(labels_df, "doc_id", "anti"))
    scored_df = score_quality(documents_df, model).join(
        labels_df.withColumnRenamed("quality", "truth"), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("truth").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1

    # Deliberately degrade a good document in ways that do not occur in the corpus.
    words = (
        scored_df.filter("truth = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    rng = random.Random(0)
    gibberish = ["".join(rng.choices(ascii_lowercase, k=len(word))) for word in words]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words,
            add_markup_noise(words),
            words[:60] * 50,
            words[:70] * 50,
            words * 9,
            gibberish,
        )
    ]
    assert [
        row.doc_id
        for row in drop_low_quality(
            make_documents_df(spark, enumerate_texts(texts)), model
        ).collect()
    ] == [0]


def test_sampled_quality_model_drops_junk_and_is_independent_of_partitioning(spark):
    rows = enumerate_texts([junk(n) if n % 5 == 0 else prose(n) for n in range(900)])
    settings = QualitySettings(training_rows=400, worker_bytes=130_000)
    model = train_quality_model(make_documents_df(spark, rows), settings)
    assert (
        model.weights
        == train_quality_model(
            make_documents_df(spark, rows[::-1], 5), settings
        ).weights
    ).all()
    assert model.labels.prior == pytest.approx(0.8, abs=0.01)
    held_out_df = make_documents_df(
        spark,
        enumerate_texts(
            [make_text(n) for make_text in (prose, junk) for n in range(1000, 1030)]
        ),
    )
    assert sorted(
        row.doc_id for row in drop_low_quality(held_out_df, model).collect()
    ) == list(range(30))


def test_quality_filter_drops_only_texts_without_words_from_clean_edge_cases(spark):
    rows = [row for row in make_edge_case_rows() if "\x00" not in (row[1] or "")]
    documents_df = add_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "kept", F.lit("mine")
    )
    retained_rows = drop_low_quality(
        documents_df, train_quality_model(documents_df)
    ).collect()
    assert Counter(row.doc_id for row in retained_rows) == Counter(
        [4, 6, 7, 7, 8, 8, None, None]
    )
    assert all(has_its_columns(row) and row.kept == "mine" for row in retained_rows)


def generate_bigram_text(seed: int, num_pairs: int = 100) -> str:
    """Sample text from 40 fixed bigrams, so each word is determined by its left or right neighbour."""
    words = generate_words(0, 80)
    rng = random.Random(seed)
    return " ".join(
        f"{words[index]} {words[index + 40]}"
        for index in rng.choices(range(40), k=num_pairs)
    )


def test_language_model_is_bidirectional_and_independent_of_partitioning(spark):
    rows = enumerate_texts([generate_bigram_text(n) for n in range(2000)])
    settings = LmSettings(epochs=2, rounds=2, worker_tokens=150_000)
    model = train_language_model(make_documents_df(spark, rows), settings)
    assert (
        model.parameters
        == train_language_model(
            make_documents_df(spark, rows[::-1], 5), settings
        ).parameters
    ).all()

    fluent_words = generate_bigram_text(-1 - 2**20).split()
    # The last text is deliberately gibberish.
    texts = [
        " ".join(fluent_words),
        " ".join(random.Random(0).sample(fluent_words, len(fluent_words))),
        "xqzv wkjh qqzx " * 60,
    ]
    held_out_df = make_documents_df(spark, enumerate_texts(texts))

    def compute_perplexities(language_model) -> list[float]:
        return [
            row.perplexity
            for row in score_pseudo_likelihood(held_out_df, language_model)
            .orderBy("doc_id")
            .collect()
        ]

    natural, shuffled, gibberish = compute_perplexities(model)
    # With one-sided context, every second word would have 40 equally likely candidates.
    assert natural < 0.5 * 40**0.5 and 100 < shuffled < gibberish
    assert compute_perplexities(
        replace(model, parameters=model.shape.initial_parameters(0))
    )[0] == pytest.approx(80, rel=0.05)


def test_word_order_affects_likelihood_for_rare_words(spark):
    words = list(dict.fromkeys(generate_words(0, 12_000)))
    common = words[:5000]
    rare = words[5000:6000]
    singletons = words[6000:6500]
    rows = enumerate_texts(
        [" ".join(doc_words) for doc_words in [common] * 6 + [rare] * 5 + [singletons]]
    )
    model = train_language_model(make_documents_df(spark, rows))
    texts = [
        " ".join(doc_words)
        for doc_words in (rare, rare[::-1], singletons, singletons[::-1])
    ]
    scored_rows = (
        score_pseudo_likelihood(make_documents_df(spark, enumerate_texts(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for forward_row, reversed_row in (scored_rows[:2], scored_rows[2:]):
        assert abs(forward_row.log_likelihood - reversed_row.log_likelihood) > 0.01
    token_counts = np.diff(
        model.vocabulary.encode(Words([" ".join(common + rare + singletons).encode()]))[
            1
        ]
    )
    assert token_counts.tolist() == [1] * 6000 + [
        len(word.encode()) + 1 for word in singletons
    ]


def test_byte_fallback_words_are_predicted_from_context(spark):
    rows = enumerate_texts([generate_bigram_text(n) for n in range(600)])
    model = train_language_model(
        make_documents_df(spark, rows), LmSettings(rounds=1, min_count=10**9)
    )
    fluent_words = generate_bigram_text(-1 - 2**20).split()
    held_out_df = make_documents_df(
        spark,
        enumerate_texts(
            [
                " ".join(fluent_words),
                " ".join(random.Random(0).sample(fluent_words, len(fluent_words))),
            ]
        ),
    )
    natural, shuffled = (
        score_pseudo_likelihood(held_out_df, model).orderBy("doc_id").collect()
    )
    assert (
        natural.n_tokens
        == shuffled.n_tokens
        == len(" ".join(fluent_words).encode()) + 1
    )
    assert (
        np.exp((natural.log_likelihood - shuffled.log_likelihood) / len(fluent_words))
        > 1.5
    )


def test_bounded_vocabulary_scores_every_symbol(spark):
    model = train_language_model(
        make_documents_df(spark, enumerate_texts([prose(n) for n in range(600)])),
        LmSettings(max_words=300),
    )
    assert 257 + 250 < model.vocabulary.size <= 257 + 300
    clean_text = prose(999)
    # All texts except the first are deliberately corrupted or nonsensical.
    texts = [
        clean_text,
        " ".join(add_markup_noise(clean_text.split())),
        clean_text.upper(),
        clean_text.replace(" ", " ~ "),
    ]
    texts += ["<>{}##", "語" * 40, "x" * 300, "z" * 200_000, " ", "\n\t"]
    clean_row, *noisy_rows = (
        score_pseudo_likelihood(make_documents_df(spark, enumerate_texts(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        clean_row.bits_per_byte < row.bits_per_byte < np.inf
        and 1 < row.perplexity < np.inf
        for row in noisy_rows
    )
    assert [row.n_tokens for row in noisy_rows[4:7]] == [121, 301, 200_001]


def test_tree_aggregation_matches_arithmetic_mean(spark, monkeypatch):
    def fit(parameters, examples, progress):
        for draw in examples["draw"].to_pylist():
            parameters[draw % 50 :: 7] += draw % 11 / 7
        return parameters

    examples_df = spark.range(12).selectExpr("id AS draw", "1 AS size")
    initial_params = np.ones(150_001, np.float32)
    hashed_examples = examples_df.selectExpr("xxhash64(draw, 0) AS draw").toArrow()
    expected = initial_params + (
        fit(initial_params.copy(), hashed_examples, 0) - initial_params
    ) / len(set(hashed_examples["draw"].to_numpy() % 6))
    monkeypatch.setattr(training, "FAN_IN", 2)
    averaged = train_by_averaging(
        examples_df, initial_params, fit, rounds=1, epochs=1, worker_size=2
    )
    assert (expected != initial_params).any() and np.allclose(
        expected, averaged, rtol=1e-6
    )


def test_pseudo_likelihood_handles_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("perplexity", F.lit("stale"))
    model = train_language_model(documents_df)
    scored_rows = score_pseudo_likelihood(documents_df, model).collect()
    assert Counter(row[:3] for row in scored_rows) == Counter(
        make_edge_case_rows()
    ) and all(map(has_its_columns, scored_rows))
    assert max(row.n_tokens for row in scored_rows) == len(
        model.vocabulary.encode(TextUnits([prose(6, 60_000).encode()]))[0]
    )
    for row in scored_rows:
        if row.text:
            assert (
                row.perplexity
                == pytest.approx(np.exp(-row.log_likelihood / row.n_tokens))
                and row.perplexity > 1
            )
        else:
            assert (row.n_tokens, row.log_likelihood, row.perplexity) == (0, 0, None)


def test_models_trained_on_empty_input_score_empty_and_unseen_data(spark):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, [(1, "Some words.")])
    quality_model = train_quality_model(empty_df)
    language_model = train_language_model(empty_df)
    assert (
        score_quality(empty_df, quality_model).collect()
        == score_pseudo_likelihood(empty_df, language_model).collect()
        == []
    )
    assert score_quality(single_row_df, quality_model).first().quality == 0.5
    assert score_pseudo_likelihood(
        single_row_df, language_model
    ).first().n_tokens == len("Some words . ")
