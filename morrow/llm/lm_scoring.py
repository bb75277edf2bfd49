"""Score documents by masked pseudo-likelihood using a small network trained on the whole corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import pack_documents, text_bytes, unpack_documents
from morrow.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from morrow.llm.kernels.texts import TextUnits, map_chunks, iter_text_chunks
from morrow.llm.kernels.window_network import (
    FIRST_BYTE,
    FIRST_WORD,
    TOKEN_TYPE,
    NetworkShape,
    Vocabulary,
    WindowNetwork,
    digit_log_priors,
    pad_tokens,
)
from morrow.llm.training import train_by_averaging
from morrow.sources.tables import staging

# Maximum tokens per training example. Splitting texts distributes very long ones across workers.
PIECE_TOKENS = 4096


@dataclass(frozen=True)
class LmSettings:
    """Settings for training the language model.

    Training makes ``epochs`` passes over all tokens and averages the workers' parameters ``rounds`` times per epoch.
    Large corpora use more rounds: one for each doubling of the token count beyond ``worker_tokens``.

    The vocabulary holds up to ``max_words`` of the most frequent words that occur at least ``min_count`` times. Other
    words fall back to byte tokens, so these two settings bound the model size without dropping any text.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    rounds: int = 4
    worker_tokens: int = 1_000_000
    learning_rate: float = 0.01
    seed: int = 0
    min_count: int = 5
    max_words: int = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. With the default settings it is under 7 MB, regardless of corpus size."""

    shape: NetworkShape
    vocabulary: Vocabulary
    priors: np.ndarray
    parameters: np.ndarray


def train_language_model(
    documents: DataFrame, settings: LmSettings = LmSettings()
) -> LanguageModel:
    """Build a vocabulary from the word counts of all documents, then train the network on every token.

    Tokenisation is case-sensitive, and each punctuation mark, symbol, line break and extra space counts as a word.
    Null and empty texts are ignored. Duplicate rows (same ID and text) all count towards the vocabulary but are
    trained on once. A corpus with no words produces a model with no known words.
    """
    vocabulary, token_counts = _build_vocabulary(documents, settings)
    shape = replace(settings.shape, tokens=vocabulary.size)
    priors = digit_log_priors(token_counts)
    num_doublings = int(token_counts.sum() // settings.worker_tokens).bit_length() - 1

    def fit(parameters: np.ndarray, examples: pa.Table, progress: float) -> np.ndarray:
        sizes = examples["size"].to_numpy()
        context_size = shape.context
        stream = np.frombuffer(b"".join(examples["tokens"].to_pylist()), TOKEN_TYPE)
        positions = concat_ranges(
            lengths_to_offsets(sizes + 2 * context_size)[:-1] + context_size, sizes
        )
        network = WindowNetwork(shape, priors, parameters)
        shuffled_positions = np.random.default_rng(settings.seed).permutation(positions)
        network.train(
            stream, shuffled_positions, settings.learning_rate * (1 - progress)
        )
        return network.parameters

    parameters = train_by_averaging(
        _build_training_examples(documents, vocabulary, shape.context),
        shape.initial_parameters(settings.seed),
        fit,
        rounds=max(settings.rounds, num_doublings),
        epochs=settings.epochs,
        worker_size=settings.worker_tokens,
    )
    return LanguageModel(shape, vocabulary, priors, parameters)


def score_pseudo_likelihood(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, total ``log_likelihood``, ``perplexity`` and ``bits_per_byte`` columns to each document.

    Every token is predicted from its left and right context, including words, punctuation, symbols and each byte of
    an out-of-vocabulary word. Perplexity and bits per byte are both low for predictable text. Rank by
    ``bits_per_byte``, which does not depend on how many tokens a text is split into. No shuffle is required.

    Null and empty texts get zero tokens, a log-likelihood of 0 and null metrics. All other texts get finite metrics,
    even those with only symbols or one very long word. IDs are ignored, so duplicate rows get the same scores. Empty
    input produces empty output.
    """

    def score_chunk(texts: list[bytes]) -> pa.Array:
        words = TextUnits(texts)
        network = WindowNetwork(model.shape, model.priors, model.parameters)
        tokens, word_offsets = model.vocabulary.encode(words)
        offsets = word_offsets[words.offsets]
        log_probs = network.log_probabilities(
            *pad_tokens(tokens, offsets, model.shape.context)
        )
        byte_lengths = np.diff(words.text_starts) - 1
        return pa.StructArray.from_arrays(
            [np.diff(offsets), segment_sums(log_probs, offsets), byte_lengths],
            ["n", "log", "bytes"],
        )

    @F.arrow_udf("n long, log double, bytes long")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, score_chunk)

    n_tokens = F.col("score.n")
    log_likelihood = F.col("score.log")
    scored_df = pack_documents(documents, score=score(text_bytes()))
    perplexity = F.exp(-F.try_divide(log_likelihood, n_tokens))
    bits_per_byte = -F.try_divide(log_likelihood / math.log(2), "score.bytes")
    return unpack_documents(
        scored_df,
        n_tokens=n_tokens,
        log_likelihood=log_likelihood,
        perplexity=perplexity,
        bits_per_byte=bits_per_byte,
    )


def _build_vocabulary(
    documents: DataFrame, settings: LmSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and exact token counts, including the byte tokens of out-of-vocabulary words."""
    texts_df = documents.select(text_bytes().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word binary, n long")
    with staging(documents.sparkSession) as stage:
        word_counts_df = stage(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        in_vocabulary = F.col("n") >= _min_vocabulary_count(word_counts_df, settings)
        vocab_table = (
            word_counts_df.filter(in_vocabulary)
            .mapInArrow(_hash_words, "id long, n long")
            .toArrow()
        )
        oov_bytes_df = word_counts_df.filter(~in_vocabulary).mapInArrow(
            _count_bytes, "byte long, n long"
        )
        byte_table = oov_bytes_df.groupBy("byte").agg(F.sum("n").alias("n")).toArrow()

    vocab_table = vocab_table.sort_by([("n", "descending"), ("id", "ascending")])
    byte_counts = np.bincount(
        FIRST_BYTE + byte_table["byte"].to_numpy(),
        byte_table["n"].to_numpy(),
        FIRST_WORD,
    )
    return Vocabulary(vocab_table["id"].to_numpy().view(np.uint64)), np.append(
        byte_counts, vocab_table["n"].to_numpy()
    )


def _min_vocabulary_count(word_counts_df: DataFrame, settings: LmSettings) -> int:
    """Return the lowest count threshold, at least ``min_count``, that keeps no more than ``max_words`` words.

    The histogram is small enough to collect: a corpus of N words has fewer than sqrt(2N) distinct counts.
    """
    vocab_size = 0
    for count, num_words in sorted(
        word_counts_df.groupBy("n").count().collect(), reverse=True
    ):
        if (vocab_size := vocab_size + num_words) > settings.max_words:
            return max(count + 1, settings.min_count)
    return settings.min_count


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [
            TextUnits(texts).array() for _, texts in iter_text_chunks(batch["text"])
        ]
        distinct_words, counts = (
            pa.chunked_array(chunks, pa.large_binary()).value_counts().flatten()
        )
        yield pa.record_batch({"word": distinct_words.cast(pa.binary()), "n": counts})


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "id": TextUnits(batch["word"].to_pylist()).hashes().view(np.int64),
                "n": batch["n"],
            }
        )


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = TextUnits(batch["word"].to_pylist())
        word_bytes = np.frombuffer(words.data, np.uint8).take(
            concat_ranges(words.starts, words.lengths + 1)
        )
        counts = np.bincount(
            word_bytes, np.repeat(batch["n"].to_numpy(), words.lengths + 1), 256
        )
        yield pa.record_batch({"byte": np.arange(256), "n": counts.astype(np.int64)})


def _build_training_examples(
    documents: DataFrame, vocabulary: Vocabulary, context_size: int
) -> DataFrame:
    """Split documents into training examples of ``size`` consecutive ``tokens``, plus context on both sides."""

    def split_into_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in iter_text_chunks(batch["text"]):
                words = TextUnits(texts)
                encoded, word_offsets = vocabulary.encode(words)
                offsets = word_offsets[words.offsets]
                stream, positions = pad_tokens(encoded, offsets, context_size)
                num_examples = -(-np.diff(offsets) // PIECE_TOKENS)
                row_idx = offsets_to_segment_ids(lengths_to_offsets(num_examples))
                example_idx = concat_ranges(np.zeros_like(num_examples), num_examples)
                starts = offsets[row_idx] + example_idx * PIECE_TOKENS
                sizes = np.minimum(offsets[row_idx + 1] - starts, PIECE_TOKENS)
                tokens = [
                    stream[pos - context_size : pos + n + context_size].tobytes()
                    for pos, n in zip(positions[starts], sizes)
                ]
                columns = [
                    batch["draw"].take(first_row + row_idx),
                    example_idx,
                    sizes,
                    pa.array(tokens, pa.binary()),
                ]
                yield pa.record_batch(columns, ["draw", "piece", "size", "tokens"])

    texts_df = documents.select(
        F.xxhash64("doc_id", "text").alias("draw"), text_bytes().alias("text")
    )
    examples_df = texts_df.mapInArrow(
        split_into_examples, "draw long, piece long, size long, tokens binary"
    )
    return examples_df.select(
        F.xxhash64("draw", "piece").alias("draw"), "size", "tokens"
    )
