"""Static range asymmetric numeral systems (Duda, 2013), with many coders interleaved in one stream (Giesen, 2014)."""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from morrow.llm.kernels.arrays import lengths_to_offsets

# Renormalization keeps a coder's state between this bound and 2 ** 63 by writing or reading one word at a time.
STATE_LOWER_BOUND = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
WORD, STATE = np.dtype("<u4"), np.dtype("<u8")


class CorruptBlockError(ValueError):
    """Raised when a block's decoded tokens do not match its stored checksums."""


class EncodedBlock(NamedTuple):
    """A block of encoded tokens. Each segment starts at a checkpoint and can be decoded independently."""

    words: bytes
    # Per checkpoint: the states of all lanes, the word offset, and the CRC-32 of the segment's tokens.
    states: bytes
    cursors: list[int]
    checksums: list[int]


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to a power of two. Every observed token gets at least 1."""
    observed = counts > 0
    total = 1 << max(16, int(observed.sum()).bit_length() + 4)
    frequencies = observed + (
        counts / max(counts.sum(), 1) * (total - observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Interleaved rANS coder. Token ``i`` goes to lane ``i % lanes``, and a segment has ``steps`` tokens per lane."""

    def __init__(self, frequencies: np.ndarray, lanes: int, steps: int):
        total = int(np.sum(frequencies))
        self.bits = np.uint64(total.bit_length() - 1)
        self.lanes = lanes
        self.steps = steps
        self.stretch = lanes * steps
        # An extra token pads a block's last step. It spans the whole range, so it leaves the state unchanged.
        self.sizes = np.append(frequencies, total).astype(np.uint64)
        self.starts = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )

    def encode(self, tokens: np.ndarray) -> EncodedBlock:
        """Encode the tokens in reverse order so that decoding runs forwards."""
        padded = np.append(
            tokens, np.full(-len(tokens) % self.lanes, len(self.sizes) - 1)
        ).reshape(-1, self.lanes)
        frequencies = self.sizes.take(padded)
        starts = self.starts.take(padded)
        if not frequencies.all():
            raise ValueError("a token is not in the frequency table")
        limits = frequencies << (np.uint64(63) - self.bits)
        words = np.empty(padded.shape, WORD)
        is_written = np.empty(padded.shape, bool)
        state = np.full(self.lanes, STATE_LOWER_BOUND)
        checkpoints = []
        for step in reversed(range(len(padded))):
            words[step], is_written[step] = state, state >= limits[step]
            quotient, remainder = np.divmod(
                state >> is_written[step] * WORD_BITS, frequencies[step]
            )
            state = (quotient << self.bits) + remainder + starts[step]
            if step % self.steps == 0:
                checkpoints.append(state)
        cursors = lengths_to_offsets(is_written.sum(axis=1))[: -1 : self.steps].tolist()
        states = np.array(checkpoints[::-1], STATE)
        return EncodedBlock(
            words[is_written].tobytes(),
            states.tobytes(),
            cursors,
            self._checksums(tokens.astype(WORD)),
        )

    def decode(
        self, block: EncodedBlock, num_tokens: int, start: int, end: int
    ) -> np.ndarray:
        """Decode tokens ``[start, end)`` of a block of ``num_tokens``, processing their segments in lockstep."""
        segments = slice(start // self.stretch, -(-end // self.stretch))
        token_offset = segments.start * self.stretch
        state = np.frombuffer(block.states, STATE).reshape(-1, self.lanes)[segments]
        # Prepend a padding word so that the number of words read is also the index of the last one read.
        words = np.frombuffer(bytes(WORD.itemsize) + block.words, WORD)
        words_read = np.array(block.cursors, np.int64)[segments, None]
        tokens = np.empty((len(state), self.steps, self.lanes), WORD)
        slot_mask = self.sizes[-1] - np.uint64(1)
        for step in range(
            min(self.steps, -((token_offset - num_tokens) // self.lanes))
        ):
            slot = state & slot_mask
            tokens[:, step] = token = self._owners.take(slot.view(np.int64))
            state = (
                self.sizes.take(token) * (state >> self.bits)
                + slot
                - self.starts.take(token)
            )
            needs_renorm = state < STATE_LOWER_BOUND
            words_read = words_read[:, -1:] + needs_renorm.cumsum(axis=1)
            state = np.where(
                needs_renorm,
                state << WORD_BITS | words.take(words_read, mode="clip"),
                state,
            )
        tokens = tokens.ravel()[: num_tokens - token_offset]
        if self._checksums(tokens) != block.checksums[segments]:
            raise CorruptBlockError("the decoded tokens do not have their checksum")
        return tokens[start - token_offset : end - token_offset]

    @cached_property
    def _owners(self) -> np.ndarray:
        """Lookup table from each slot in the range to its token."""
        tokens = np.arange(
            len(self.sizes) - 1, dtype=np.min_scalar_type(len(self.sizes))
        )
        return tokens.repeat(self.sizes[:-1].view(np.int64))

    def _checksums(self, tokens: np.ndarray) -> list[int]:
        return [
            zlib.crc32(tokens[start : start + self.stretch])
            for start in range(0, len(tokens), self.stretch)
        ]
