"""A neural network that predicts a token from its bidirectional context window, and its vocabulary."""

import math
from dataclasses import dataclass

import numpy as np

from morrow.llm.kernels.adam import Adam, SparseAdam
from morrow.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from morrow.llm.kernels.texts import Words

# Hierarchical softmax: token IDs are predicted digit by digit, so a million tokens need only five 16-way softmaxes.
DIGIT_BITS = 4
BRANCHING_FACTOR = 1 << DIGIT_BITS
# Token ID layout: the padding token for text boundaries, then the 256 byte tokens, then the vocabulary words.
EDGE, FIRST_BYTE, FIRST_WORD = 0, 1, 257
TOKEN_TYPE = np.uint32

BATCH_TOKENS = 2048


class Vocabulary:
    """Maps each known word to one token. Out-of-vocabulary (OOV) words fall back to byte tokens plus a final space."""

    def __init__(self, hashes: np.ndarray):
        """Build the lookup index from the ``hashes`` of the known words, given in token ID order."""
        order = np.argsort(hashes)
        bits = len(hashes).bit_length() + 1
        self.size = FIRST_WORD + len(hashes)
        self.shift = 64 - bits
        self.sorted_hashes = np.append(hashes[order], ~np.uint64(0))
        self.sorted_tokens = np.append(FIRST_WORD + order, EDGE).astype(TOKEN_TYPE)
        buckets = (hashes >> self.shift).view(np.int64)
        self.first_in_slot = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bits)
        ).astype(TOKEN_TYPE)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token array and each word's offset into it."""
        hashes = words.hashes()
        # A hash's leading bits select its bucket, which gives the search's starting index in the sorted hashes.
        indices = self.first_in_slot.take((hashes >> self.shift).view(np.int64)).astype(
            np.intp
        )
        indices += self.sorted_hashes.take(indices) < hashes
        unresolved = np.flatnonzero(self.sorted_hashes.take(indices) < hashes)
        indices[unresolved] = np.searchsorted(self.sorted_hashes, hashes[unresolved])
        oov = np.flatnonzero(self.sorted_hashes.take(indices) != hashes)
        token_counts = np.ones(len(hashes), np.int64)
        token_counts[oov] = oov_lengths = words.lengths[oov] + 1
        tokens = np.repeat(self.sorted_tokens.take(indices), token_counts)
        offsets = lengths_to_offsets(token_counts)
        oov_bytes = np.frombuffer(words.data, np.uint8).take(
            concat_ranges(words.starts[oov], oov_lengths)
        )
        oov_bytes[oov_lengths.cumsum() - 1] = ord(" ")
        tokens[concat_ranges(offsets[oov], oov_lengths)] = (
            FIRST_BYTE + oov_bytes.astype(TOKEN_TYPE)
        )
        return tokens, offsets


def pad_tokens(
    tokens: np.ndarray, offsets: np.ndarray, context_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each text with ``context_size`` padding tokens. Return the stream and each token's position in it."""
    positions = np.arange(len(tokens)) + context_size * (
        offsets_to_segment_ids(offsets) + 1
    )
    stream = np.full(len(tokens) + context_size * len(offsets), EDGE, TOKEN_TYPE)
    stream[positions] = tokens
    return stream, positions


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``context`` tokens on each side are embedded, concatenated and fed to one ReLU layer.

    ``tokens`` is the vocabulary size, which is set during training. The embedding table has at most ``max_rows``
    rows: the first ``max_rows // 2`` tokens (the frequent ones) get a row each, and all others share the rest.
    """

    context: int = 2
    embedding: int = 8
    hidden: int = 32
    tokens: int = FIRST_WORD
    max_rows: int = 1 << 15

    def rows_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's row index in the embedding table."""
        half = self.max_rows // 2
        return np.minimum(tokens, half + tokens % half)

    def layers(self) -> list[tuple[int, int]]:
        """Return the shapes of the embeddings, hidden weights, hidden bias and output weights."""
        input_dim = 2 * self.context * self.embedding
        output_dim = num_digits(self.tokens) * BRANCHING_FACTOR
        num_rows = min(self.tokens, self.max_rows)
        return [
            (num_rows, self.embedding),
            (self.hidden, input_dim),
            (self.hidden, 1),
            (output_dim, self.hidden),
        ]

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return random inner weights and zero output weights, so the network starts as the unigram model."""
        rng = np.random.default_rng(seed)
        sizes = [math.prod(layer) for layer in self.layers()]
        scales = 0.3, (self.context * self.embedding) ** -0.5, 0.0, 0.0
        return np.concatenate(
            [rng.normal(0, scale, size) for scale, size in zip(scales, sizes)],
            dtype=np.float32,
        )


def num_digits(vocab_size: int) -> int:
    """Return the number of digits needed to represent ``vocab_size`` distinct token IDs."""
    return math.ceil((vocab_size - 1).bit_length() / DIGIT_BITS)


def digit_log_priors(token_counts: np.ndarray) -> np.ndarray:
    """Estimate the log-probability of each digit given its prefix from the token counts, with one row per prefix.

    Rows are ordered by prefix length, shortest first. A digit that leads to no valid token has zero probability.
    """
    levels, subtree_counts = [], token_counts + 0.5
    for _ in range(num_digits(len(token_counts))):
        counts = np.pad(
            subtree_counts, (0, -len(subtree_counts) % BRANCHING_FACTOR)
        ).reshape(-1, BRANCHING_FACTOR)
        subtree_counts = counts.sum(axis=1)
        levels.append(counts / subtree_counts[:, None])
    with np.errstate(divide="ignore"):
        return np.log(np.concatenate(levels[::-1])).astype(np.float32)


class WindowNetwork:
    """Adds context-dependent logits to the corpus's digit log-priors. The target token is excluded from its context."""

    def __init__(self, shape: NetworkShape, priors: np.ndarray, parameters: np.ndarray):
        self.shape = shape
        self.priors = priors
        self.parameters = parameters
        self.neighbours = np.r_[-shape.context : 0, 1 : shape.context + 1]
        self.shifts = DIGIT_BITS * np.arange(num_digits(shape.tokens))[::-1, None]
        self.first_prefixes = lengths_to_offsets(
            ((shape.tokens - 1) >> (self.shifts + DIGIT_BITS)) + 1
        )[:-1, None]
        layer_params = np.split(
            parameters, np.cumsum([math.prod(layer) for layer in shape.layers()])[:-1]
        )
        self.embeddings, self.weights, self.bias, self.outputs = map(
            np.reshape, layer_params, shape.layers()
        )
        self.places = np.empty(len(self.embeddings), np.int32)

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position of a ``pad_tokens`` stream, given its context."""
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), BATCH_TOKENS):
            *_, exp_logits, normalisers, target_idx = self._forward(
                stream, positions[start : start + BATCH_TOKENS]
            )
            log_probs[start : start + BATCH_TOKENS] = np.log(
                (exp_logits.take(target_idx) / normalisers.T).prod(axis=0, dtype=float)
            )
        return log_probs

    def gradient(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradient of the mean negative log-likelihood of the tokens at ``positions``.

        Returns the distinct embedding rows of the context tokens, their gradients, and the flattened gradient of the
        dense layers. All other embeddings have zero gradient, so the cost is independent of the embedding table size.
        """
        context_rows, inputs, hidden, exp_logits, normalisers, target_idx = (
            self._forward(stream, positions)
        )
        exp_logits *= (1 / len(positions) / normalisers)[:, :, None]
        exp_logits.reshape(-1)[target_idx] -= 1 / len(positions)
        grad_logits = exp_logits.reshape(len(positions), -1)
        grad_hidden = (self.outputs.T @ grad_logits.T) * (hidden > 0)
        grad_inputs = (self.weights.T @ grad_hidden).reshape(
            len(self.neighbours), -1, len(positions)
        )
        rows, inverse = self._distinct(context_rows.ravel())
        grad_embeddings = [
            np.bincount(inverse, grad.ravel())
            for grad in grad_inputs.transpose(1, 0, 2)
        ]
        grad_dense = (
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            (hidden @ grad_logits).T,
        )
        return (
            rows,
            np.stack(grad_embeddings, axis=1, dtype=exp_logits.dtype),
            np.concatenate(grad_dense, axis=None),
        )

    def train(
        self, stream: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Run one pass of mini-batch training over ``positions``, in the given order."""
        embedding_optimiser = SparseAdam(self.embeddings, floor=1e-5)
        dense_optimiser = Adam(self.parameters[self.embeddings.size :], floor=1e-5)
        for start in range(0, len(positions), BATCH_TOKENS):
            rows, grad_embeddings, grad_dense = self.gradient(
                stream, positions[start : start + BATCH_TOKENS]
            )
            embedding_optimiser.step(rows, grad_embeddings, learning_rate)
            dense_optimiser.step(grad_dense, learning_rate)

    def _distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct embedding rows and the inverse indices, like ``np.unique`` but without sorting."""
        indices = np.arange(len(rows), dtype=np.int32)
        self.places[rows] = indices
        distinct = rows.compress(self.places.take(rows) == indices)
        self.places[distinct] = indices[: len(distinct)]
        return distinct, self.places.take(rows).astype(np.intp)

    def _forward(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the intermediate values.

        ``exp_logits`` has shape (token, digit, outcome), and ``target_idx`` holds its flat indices of the true digits.
        """
        batch_size = len(positions)
        depth = len(self.shifts)
        targets = stream.take(positions).astype(np.intp)
        context_rows = self.shape.rows_of(
            stream.take(positions + self.neighbours[:, None])
        ).astype(np.intp)
        inputs = self.embeddings.take(context_rows.T, axis=0).reshape(batch_size, -1)
        hidden = np.maximum(self.weights @ inputs.T + self.bias, 0)
        logits = (hidden.T @ self.outputs.T).reshape(
            batch_size, depth, BRANCHING_FACTOR
        )
        prefixes = targets >> self.shifts
        logits += self.priors.take(
            (self.first_prefixes + (prefixes >> DIGIT_BITS)).T, axis=0
        )
        exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
        normalisers = (
            exp_logits.reshape(-1, BRANCHING_FACTOR)
            @ np.ones(BRANCHING_FACTOR, exp_logits.dtype)
        ).reshape(batch_size, depth)
        target_idx = (prefixes & (BRANCHING_FACTOR - 1)) + BRANCHING_FACTOR * (
            np.arange(depth)[:, None] + depth * np.arange(batch_size)
        )
        return context_rows, inputs, hidden, exp_logits, normalisers, target_idx
