"""Weakly supervised quality classification: a linear model trained on the votes of heuristic labelling functions."""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import pack_documents, text_bytes, unpack_documents
from morrow.llm.kernels.adam import Adam
from morrow.llm.kernels.texts import map_chunks, iter_text_chunks
from morrow.llm.kernels.weak_labels import (
    NUM_LETTER_PAIRS,
    HashedFeatures,
    Labeller,
    LabelModel,
    WordAttributes,
    encode_letter_pairs,
    mark_rare_pairs,
    corrupt_text,
    compute_votes,
)
from morrow.llm.training import train_by_averaging

# Markup and link lists, all-caps text, repetition and keyword stuffing, and gibberish each trigger several labellers.
# Normal prose triggers none.
LABELLERS = (
    Labeller("symbols", 0.05, 0.25, min_words=3),
    Labeller("no_letters", 0.1, 0.3, min_words=3),
    Labeller("decorated", 0.15, 0.35, min_words=3),
    Labeller("capitals", 0.1, 0.4, min_words=3),
    Labeller("shouts", 0.1, 0.4, min_words=3),
    Labeller("no_lower_case", 0.15, 0.4, min_words=5),
    Labeller("echoes", 0.1, 0.3, min_words=5),
    Labeller("seen_pairs", 0.3, 0.6, min_words=10),
    Labeller("seen_triples", 0.2, 0.5, min_words=10),
    Labeller("seen_passages", 0.2, 0.5, min_words=20),
    Labeller("odd_start", 0.15, 0.35, min_words=10),
    Labeller("odd_spelling", 0.4, 0.7, min_words=10),
    Labeller("garbled", 0.2, 0.5, min_words=10),
)

BATCH_DOCUMENTS = 16
# Augment the training data with a corrupted copy of every Nth document, to cover junk that is rare in the corpus.
CORRUPTION_INTERVAL = 6
# A worker with few documents cycles through its batches until it has taken this many optimiser steps.
MIN_STEPS = 200


@dataclass(frozen=True)
class QualitySettings:
    """Settings for training the quality classifier.

    The classifier has 2 ** ``feature_bits`` weights and trains on a hash-based sample of about ``training_rows``
    documents. That limit applies only to the classifier; labeller accuracies are always estimated on all documents.
    """

    labellers: tuple[Labeller, ...] = LABELLERS
    feature_bits: int = 16
    training_rows: int = 50_000
    rounds: int = 2
    worker_bytes: int = 6_000_000
    learning_rate: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The learned rare letter pairs, label model (in labeller order) and classifier weights (with the bias last)."""

    rare_pairs: np.ndarray
    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Estimate labeller accuracies from their agreement, then train the classifier on the posterior labels.

    Only counts of letter pairs and of vote patterns (at most 3 ** number of labellers) are collected to the driver.
    Texts without words do not contribute to training, and a corpus with no words yields a model that scores every
    text 0.5.
    """
    rare_pairs = mark_rare_pairs(_count_letter_pairs(documents))
    label_model, num_rows = _fit_label_model(documents, settings.labellers, rare_pairs)

    def build_training_batch(
        texts: tuple[bytes, ...],
    ) -> tuple[HashedFeatures, np.ndarray]:
        rng = np.random.default_rng(zlib.crc32(texts[0]))
        attributes = WordAttributes(
            [
                *texts,
                *(corrupt_text(text, rng) for text in texts[::CORRUPTION_INTERVAL]),
            ],
            rare_pairs,
        )
        return attributes.features(settings.feature_bits), label_model.posterior(
            compute_votes(attributes, settings.labellers)
        )

    def fit(weights: np.ndarray, examples: pa.Table, progress: float) -> np.ndarray:
        batches = list(
            map(
                build_training_batch,
                batched(
                    filter(bytes.strip, examples["text"].to_pylist()), BATCH_DOCUMENTS
                ),
            )
        )
        return _fit_logistic_regression(
            weights, batches, settings.learning_rate * (1 - progress)
        )

    row_hash = F.xxhash64("doc_id", "text")
    sample = documents.filter(
        F.pmod(F.xxhash64(row_hash), F.lit(max(num_rows, 1))) < settings.training_rows
    )
    examples = sample.select(
        row_hash.alias("draw"), text_bytes().alias("text")
    ).withColumn("size", F.length("text"))
    initial_weights = np.zeros((1 << settings.feature_bits) + 1, np.float32)
    weights = train_by_averaging(
        examples,
        initial_weights,
        fit,
        rounds=1,
        epochs=settings.rounds,
        worker_size=settings.worker_bytes,
    )
    return QualityModel(rare_pairs, label_model, weights)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality``, the probability that the full text is high quality, and ``kept`` (``quality >= threshold``).

    Null texts and texts without words score 0. Scores do not depend on ids, so duplicate rows get the same score.
    Empty input produces empty output. No shuffle is required.
    """
    weights = model.weights
    feature_bits = len(model.weights).bit_length() - 1

    def score_chunk(texts: list[bytes]) -> pa.Array:
        attributes = WordAttributes(texts, model.rare_pairs)
        return pa.array(
            attributes.features(feature_bits).good_chances(weights)
            * (np.diff(attributes.offsets) > 0)
        )

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, score_chunk)

    return documents.withColumn("quality", score_udf(text_bytes())).withColumn(
        "kept", F.col("quality") >= threshold
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as kept, unchanged."""
    return unpack_documents(
        score_quality(
            pack_documents(documents, text=F.col("text")), model, threshold
        ).filter("kept")
    )


def _count_letter_pairs(documents: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_LETTER_PAIRS, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                counts += np.bincount(
                    encode_letter_pairs(b" ".join(texts)), minlength=NUM_LETTER_PAIRS
                )
        yield pa.record_batch({"pair": np.arange(NUM_LETTER_PAIRS), "n": counts})

    partial_counts = documents.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "pair long, n long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["pair"].to_numpy(), totals["n"].to_numpy(), NUM_LETTER_PAIRS
    )


def _fit_label_model(
    documents: DataFrame, labellers: Sequence[Labeller], rare_pairs: np.ndarray
) -> tuple[LabelModel, int]:
    def vote_chunk(texts: list[bytes]) -> pa.Array:
        return pa.array(
            map(bytes, compute_votes(WordAttributes(texts, rare_pairs), labellers)),
            pa.binary(),
        )

    @F.arrow_udf("binary")
    def vote_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, vote_chunk)

    pattern_counts = sorted(
        documents.select(vote_udf(text_bytes()).alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.array([list(pattern) for pattern, _ in pattern_counts], np.intp).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    return LabelModel.fit(votes, counts), int(counts.sum())


def _fit_logistic_regression(
    weights: np.ndarray,
    batches: list[tuple[HashedFeatures, np.ndarray]],
    learning_rate: float,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Adam."""
    optimiser = Adam(weights, floor=1e-3)
    for features, soft_labels in islice(cycle(batches), max(len(batches), MIN_STEPS)):
        errors = (features.good_chances(weights) - soft_labels) / BATCH_DOCUMENTS
        optimiser.step(
            features.gradient(errors, len(weights)).astype(np.float32), learning_rate
        )
    return weights
