"""Weak supervision for text quality: heuristic labelling functions, a label model, and the scorer's features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np

from morrow.llm.kernels.arrays import (
    GOLDEN,
    mark_run_starts,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    window_hashes,
)
from morrow.llm.kernels.texts import Words, sliding_uint64

ABSTAIN, GOOD, BAD = range(3)
LETTERS = ascii_lowercase.encode()
# Letters get case-insensitive indices from 1 and other bytes get 0. A pair ID packs two of these 5-bit indices.
NUM_LETTER_PAIRS = 1 << 10
# A letter pair is rare if its corpus frequency is below this fraction of the frequency under a uniform distribution.
RARE_SHARE = 0.25

_SPACE, _LOWER, _UPPER, _DIGIT, _PAUSE, _SHOUT, _QUOTE, _SYMBOL = range(8)
# Unlisted ASCII characters are classified as symbols, and non-ASCII bytes as part of a caseless letter.
_CLASS_MEMBERS = {
    _SPACE: b" \t\n\v\f\r",
    _LOWER: b"abcdefghijklmnopqrstuvwxyz",
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _PAUSE: b".,;:",
    _SHOUT: b"!?",
    _QUOTE: b"'\"()-",
}
_OTHER_LETTER = 8
_NOISE_CHARACTERS = b"<>#$%&*=|/!?0123"
_BYTE_CLASSES = bytes(
    next(
        (
            char_class
            for char_class, members in _CLASS_MEMBERS.items()
            if byte in members
        ),
        _SYMBOL + (byte > 127),
    )
    for byte in range(256)
)
# Words never contain whitespace, so its bit is reused for caseless letters.
_CLASS_BITS = bytes(
    char_class != _SPACE and 1 << char_class % 8 for char_class in _BYTE_CLASSES
)
_LETTER_INDICES = bytes(LETTERS.find(bytes([byte]).lower()) + 1 for byte in range(256))
_LETTER_BITS = 1 << _LOWER | 1 << _UPPER | 1 << _OTHER_LETTER % 8


def encode_letter_pairs(data: bytes) -> np.ndarray:
    """Return the letter pair (bigram) ID of every two adjacent bytes."""
    letters = np.frombuffer(data.translate(_LETTER_INDICES), np.uint8)
    return letters[:-1].astype(np.uint16) << 5 | letters[1:]


def mark_rare_pairs(pair_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the A-Z letter pairs that are rare in the corpus. Other scripts are never flagged."""
    is_letter_pair = np.all(
        np.isin(np.divmod(np.arange(NUM_LETTER_PAIRS), 32), range(1, len(LETTERS) + 1)),
        axis=0,
    )
    return is_letter_pair & (
        pair_counts < RARE_SHARE * pair_counts[is_letter_pair].mean()
    )


class HashedFeatures(NamedTuple):
    """Hashed text features: ``slots`` holds indices per word, ``shares`` each text's fraction of words per signal."""

    slots: np.ndarray
    offsets: np.ndarray
    mark_slots: np.ndarray
    shares: np.ndarray

    def good_chances(self, weights: np.ndarray) -> np.ndarray:
        """Return P(good) per text: the sigmoid of the bias (last weight) plus feature weights averaged over words."""
        sums = segment_sums(
            weights.take(self.slots.ravel()), self.offsets * self.slots.shape[1]
        )
        means = sums / np.maximum(np.diff(self.offsets), 1) + np.vecdot(
            self.shares, weights[self.mark_slots]
        )
        return (1 + np.tanh((weights[-1] + means) / 2)) / 2

    def gradient(self, errors: np.ndarray, num_weights: int) -> np.ndarray:
        """Return the gradient for each weight: its feature value times the text's error, summed over all texts."""
        word_counts = np.diff(self.offsets)
        slot_errors = np.repeat(
            errors / np.maximum(word_counts, 1), word_counts * self.slots.shape[1]
        )
        gradient = np.bincount(self.slots.ravel(), slot_errors, num_weights).astype(
            float
        )
        np.add.at(gradient, self.mark_slots, errors @ self.shares)
        gradient[-1] = errors.sum()
        return gradient


class WordAttributes:
    """Per-word attributes for the labellers and the scorer. ``rare_pairs`` masks the corpus's rare letter pairs."""

    def __init__(self, texts: Sequence[bytes], rare_pairs: np.ndarray):
        self.words = words = Words(texts)
        self.offsets = words.offsets
        self.owners = offsets_to_segment_ids(words.offsets)
        self.hashes = words.hashes()
        self.classes = np.bitwise_or.reduceat(
            np.frombuffer(words.data.translate(_CLASS_BITS), np.uint8), words.starts
        )
        self.is_rare, self.follows = rare_pairs.take(
            encode_letter_pairs(words.data)
        ), ~mark_run_starts(self.owners)

    @cached_property
    def signs(self) -> dict[str, np.ndarray]:
        """The number of matching words per text, for each quality signal available to labellers."""
        rare_pair_counts = np.add.reduceat(
            self.is_rare, self.words.starts, dtype=np.int32
        )
        masks = {
            "symbols": self._has(_SYMBOL),
            "no_letters": self.classes & _LETTER_BITS == 0,
            "capitals": self._has(_UPPER)
            & ~self._has(_LOWER)
            & (self.words.lengths > 2),
            "shouts": self._has(_SHOUT),
            "decorated": self.classes & (255 ^ _LETTER_BITS ^ 1 << _PAUSE ^ 1 << _QUOTE)
            != 0,
            "no_lower_case": ~self._has(_LOWER)
            & (self._has(_UPPER) | ~self._has(_OTHER_LETTER)),
            "digits": self._has(_DIGIT),
            "echoes": self.follows & ~mark_run_starts(self.hashes),
            "seen_pairs": self._seen_before(2),
            "seen_triples": self._seen_before(3),
            "seen_passages": self._seen_before(8),
            "odd_start": self.is_rare[self.words.starts],
            "odd_spelling": rare_pair_counts > 0,
            "garbled": rare_pair_counts > 1,
        }
        return {
            signal: segment_sums(mask, self.offsets) for signal, mask in masks.items()
        }

    def features(self, bits: int) -> HashedFeatures:
        """Hash each word, its shape, its character-class bigram, its 3-byte prefix and suffix, and each signal."""
        starts = self.words.starts
        lengths = self.words.lengths
        windows = sliding_uint64(self.words.data)
        shape = (
            self.classes.astype(np.uint64)
            | np.minimum(lengths, 12).view(np.uint64) << 8
        )
        transition = (
            self.classes
            | (np.roll(self.classes, 1) * self.follows).astype(np.uint64) << 8
        )
        affix_len = np.minimum(lengths, 3)
        prefix, suffix = (
            windows[pos] & ((1 << 8 * affix_len) - 1).view(np.uint64)
            for pos in (starts, starts + lengths - affix_len)
        )
        groups = (
            shape,
            transition,
            prefix,
            suffix,
            np.arange(len(self.signs), dtype=np.uint64),
        )
        *word_features, signal_features = (
            mix64(values | group_id << 32) for group_id, values in enumerate(groups, 1)
        )
        slots, signal_slots = (
            (hashes >> 64 - bits).astype(np.int32)
            for hashes in (np.c_[self.hashes, *word_features], signal_features)
        )
        fractions = (
            np.column_stack([*self.signs.values()])
            / np.maximum(np.diff(self.offsets), 1)[:, None]
        )
        return HashedFeatures(slots, self.offsets, signal_slots, fractions)

    def _has(self, char_class: int) -> np.ndarray:
        return self.classes & 1 << char_class % 8 != 0

    def _seen_before(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that end an n-gram already seen anywhere earlier in the same text."""
        ngrams = window_hashes(self.hashes, ngram_size)
        is_repeat = np.zeros(len(self.hashes), bool)
        starts = np.flatnonzero(
            self.owners[: len(ngrams)] == self.owners[ngram_size - 1 :]
        )
        # The low bits of each key hold the position, so sorting groups a text's equal n-grams in order of occurrence.
        bits = len(is_repeat).bit_length()
        keys = mix64(ngrams[starts] + self.owners[starts].view(np.uint64) * GOLDEN)
        keys = np.sort(keys >> bits << bits | starts.view(np.uint64))
        is_repeat[
            (keys[~mark_run_starts(keys >> bits)] & (1 << bits) - 1) + (ngram_size - 1)
        ] = True
        return is_repeat


def corrupt_text(text: bytes, rng: np.random.Generator) -> bytes:
    """Apply a random corruption: repetition, random letters, uppercase with "!", symbol noise, or uppercase noise."""
    words, mode = text.split(), rng.integers(5)
    if mode == 0:
        period = rng.integers(1, len(words) // 5 + 2)
        return b" ".join(words[:period] * (len(words) // period))
    if mode == 1:
        codes = np.frombuffer(text, np.uint8)
        noise = rng.choice(np.frombuffer(LETTERS, np.uint8), len(text))
        return np.where(
            (codes >= LETTERS[0]) & (codes <= LETTERS[-1]), noise, codes
        ).tobytes()
    if mode == 2:
        return b"! ".join(words).upper()
    prefix, suffix = (
        bytes(rng.choice(list(_NOISE_CHARACTERS), rng.integers(1, 5)).tolist())
        for _ in range(2)
    )
    noisy_text = b" ".join(prefix + word + suffix for word in words)
    return noisy_text if mode == 3 else noisy_text.upper()


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds the fraction of words matching ``sign``, abstaining between the bounds."""

    sign: str
    good_up_to: float
    bad_from: float
    min_words: int = 1


def compute_votes(
    attributes: WordAttributes, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return the (text, labeller) vote matrix. A labeller abstains on texts shorter than its ``min_words``."""
    word_counts = np.diff(attributes.offsets)
    signal_counts = attributes.signs
    votes = np.full((len(word_counts), len(labellers)), ABSTAIN, np.uint8)
    for column, labeller in zip(votes.T, labellers):
        match_counts = signal_counts[labeller.sign]
        column[match_counts <= labeller.good_up_to * word_counts] = GOOD
        column[match_counts >= labeller.bad_from * word_counts] = BAD
        column[word_counts < labeller.min_words] = ABSTAIN
    return votes


@dataclass(frozen=True)
class LabelModel:
    """The prior P(good) and the conditional vote probabilities, shaped (true class: bad or good, labeller, vote)."""

    prior: float
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote rows and their counts (Dawid and Skene, 1979).

        Texts with any bad vote are initialised as bad. Each labeller is smoothed with pseudo-counts that favour
        correct votes, so that a corpus with very few bad texts is not split on a feature unrelated to quality.
        """
        one_hot_votes = np.eye(3)[votes]
        pseudo_counts = np.array([[1.0, 2.0, 4.0], [1.0, 6.0, 0.05]])[:, None]
        p_good = (votes != BAD).all(axis=1).astype(float)
        for _ in range(iterations):
            expected_counts = (
                np.tensordot([counts * (1 - p_good), counts * p_good], one_hot_votes, 1)
                + pseudo_counts
            )
            # Abstentions mostly reflect text length, so treat them as uninformative.
            expected_counts[..., ABSTAIN] = 0
            vote_probs = expected_counts / expected_counts.sum(axis=2, keepdims=True)
            vote_probs[..., ABSTAIN] = 1
            model = cls((counts @ p_good + 1) / (counts.sum() + 2), vote_probs)
            p_good = model.posterior(votes)
        return model

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        return (1 - self.prior) * self.vote_chances[
            0, :, BAD
        ] + self.prior * self.vote_chances[1, :, GOOD]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        bad_likelihood, good_likelihood = self.vote_chances[
            :, np.arange(votes.shape[1]), votes
        ].prod(axis=2)
        return (
            self.prior
            * good_likelihood
            / (self.prior * good_likelihood + (1 - self.prior) * bad_likelihood)
        )
