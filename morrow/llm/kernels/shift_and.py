"""Multi-pattern glob matching with a single bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992)."""

from collections.abc import Sequence

import numpy as np

# Maximum number of state words held in memory for one batch of input strings.
MAX_STATE_WORDS = 1 << 18

_ANY_RUN, _ANY_CHARACTER = b"*?"


class GlobAutomaton:
    """Matches entire UTF-8 strings. ``*`` matches any run of characters and ``?`` any one, except ``separator``.

    Each pattern has a start bit plus one bit per character it consumes. All patterns are packed into one bit vector,
    so each input byte advances all of them with one shift and two masks.
    """

    def __init__(self, patterns: Sequence[bytes], separator: bytes):
        sizes = np.array(
            [1 + len(pattern) - pattern.count(_ANY_RUN) for pattern in patterns],
            np.int64,
        )
        self.last_bits = sizes.cumsum() - 1
        num_words = int(sizes.sum()) // 64 + 1
        self.start, self.accept = np.zeros((2, num_words), np.uint64)
        self.enter, self.stay = np.zeros((2, 256, num_words), np.uint64)

        non_separator = np.arange(256) != ord(separator)
        continuation = np.arange(256) >> 6 == 2
        for pattern, bit in zip(patterns, (self.last_bits - sizes + 1).tolist()):
            _set_mask_bit(self.start, bit)
            for byte in pattern:
                if byte == _ANY_RUN:
                    _set_mask_bit(self.stay, bit, non_separator)
                    continue
                bit += 1
                if byte == _ANY_CHARACTER:
                    _set_mask_bit(self.enter, bit, non_separator & ~continuation)
                    _set_mask_bit(self.stay, bit, continuation)
                else:
                    _set_mask_bit(self.enter, bit, byte)
            _set_mask_bit(self.accept, bit)

    def first_matches(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        longest_first = np.argsort([-len(string) for string in strings], kind="stable")
        matches = np.full(len(strings), -1)
        batch_size = max(1, MAX_STATE_WORDS // len(self.start))
        for start in range(0, len(strings), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run([strings[row] for row in rows])
            )
        return matches

    def _run(self, strings: list[bytes]) -> np.ndarray:
        """Return the final states. ``strings`` must be sorted longest first so that the active ones form a prefix."""
        lengths = np.array([len(string) for string in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        starts = lengths.cumsum() - lengths
        states = np.tile(self.start, (len(strings), 1))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:num_active]
            byte = data[starts[:num_active] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self.stay[byte]
            active |= shifted & self.enter[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_bit = word_index * 64 + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self.last_bits, lowest_bit), -1)


def _set_mask_bit(masks: np.ndarray, bit: int, byte_selector=...) -> None:
    masks[byte_selector, bit // 64] |= np.uint64(1 << bit % 64)
