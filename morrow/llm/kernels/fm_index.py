"""An FM-index over integer symbols that computes matching statistics by backward search."""

import numpy as np

from morrow.llm.kernels.suffix_array import build_lcp_array, build_suffix_array

SEPARATOR = 0
# A stream is split into lanes of this many symbols, which are processed in lockstep.
LANE_SYMBOLS = 128
_FAN_OUT = 16


class WaveletTree:
    """A sequence stored in as many bits per symbol as its alphabet needs, plus rank directories.

    The nodes of each level are concatenated into one bit vector (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            bits = np.packbits(
                np.append(is_set, np.zeros(64 - len(is_set) % 64, bool)),
                bitorder="little",
            ).view("<u8")
            popcounts = np.bitwise_count(bits)
            zero_indices = np.flatnonzero(~is_set)
            self.levels.append(
                (bits, popcounts.cumsum(dtype=np.int32) - popcounts, len(zero_indices))
            )
            symbols = symbols.take(
                np.concatenate([zero_indices, np.flatnonzero(is_set)])
            )

    def sorted_rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Count the symbols that are smaller than ``symbol``, or equal to it and before ``position``."""
        for level, (bits, ones_before, num_zeros) in enumerate(self.levels):
            word_index = position >> 6
            low_mask = (np.uint64(1) << (position & 63).view(np.uint64)) - 1
            num_ones = ones_before.take(word_index) + np.bitwise_count(
                bits.take(word_index) & low_mask
            )
            position = np.where(
                symbol & (1 << level), num_zeros + num_ones, position - num_ones
            )
        return position


class NextSmallerValueIndex:
    """A tree of block minima that finds the next value below a bound. The last value must be below every bound."""

    def __init__(self, values: np.ndarray):
        self.blocks = np.pad(values, (0, -len(values) % _FAN_OUT)).reshape(-1, _FAN_OUT)
        self.minima = (
            NextSmallerValueIndex(self.blocks.min(axis=1))
            if len(self.blocks) > 1
            else None
        )

    def first_from(self, position: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose value is below the corresponding bound."""
        block = position // _FAN_OUT
        bound = bound[:, None]
        is_below = (self.blocks[block] < bound) & (
            np.arange(_FAN_OUT) >= position[:, None] % _FAN_OUT
        )
        if len(unresolved := np.flatnonzero(~is_below.any(axis=1))):
            block[unresolved] = self.minima.first_from(
                block[unresolved] + 1, bound[unresolved, 0]
            )
            is_below[unresolved] = self.blocks[block[unresolved]] < bound[unresolved]
        return block * _FAN_OUT + is_below.argmax(axis=1)


class FmIndex:
    """The Burrows-Wheeler transform of texts that each end in ``SEPARATOR`` (Ferragina and Manzini, 2000).

    Stores only a wavelet tree and an LCP array capped at ``cap``, not the texts or their suffix array.
    """

    def __init__(self, symbols: np.ndarray, cap: int):
        suffix_array = build_suffix_array(symbols)
        self.size, self.cap = len(symbols), cap
        self.transform = WaveletTree(symbols.take(suffix_array - 1))
        self.shared = np.pad(build_lcp_array(symbols, suffix_array, cap), (0, 1))
        self.forwards, self.backwards = NextSmallerValueIndex(
            self.shared
        ), NextSmallerValueIndex(self.shared[::-1])

    def matching_statistics(
        self, stream: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, up to the cap.

        A match must appear at least ``occurrences`` times in the indexed texts. It is extended to the left by
        backward search. If that fails, it is truncated on the right to the next length with more occurrences and
        retried (Ohlebusch, Gog and Kügel, 2010). Matches never contain a separator or an unindexed symbol.
        """
        stream = np.where(stream >> len(self.transform.levels), SEPARATOR, stream)
        lengths = np.zeros(len(stream), np.int32)
        lane_start = np.arange(0, len(stream), LANE_SYMBOLS)
        cursor = np.minimum(lane_start + LANE_SYMBOLS + self.cap - 1, len(stream)) - 1
        match_len = np.zeros_like(cursor)
        intervals = np.array([[0], [self.size]]).repeat(len(cursor), axis=1)
        while len(cursor):
            symbol = stream.take(cursor)
            extended = self.transform.sorted_rank(symbol, intervals)
            can_extend = (extended[1] - extended[0] >= occurrences) & (
                symbol != SEPARATOR
            )
            resolved = can_extend | (match_len == 0)
            intervals = np.where(can_extend, extended, intervals)
            match_len = match_len + can_extend
            retry = np.flatnonzero(~resolved)
            match_len[retry], intervals[:, retry] = self._shortened(
                intervals[:, retry], symbol[retry] == SEPARATOR
            )
            should_emit = resolved & (cursor < lane_start + LANE_SYMBOLS)
            lengths[cursor[should_emit]] = match_len[should_emit]
            cursor = cursor - resolved
            if not (active := cursor >= lane_start).all():
                lane_start = lane_start[active]
                cursor = cursor[active]
                match_len = match_len[active]
                intervals = intervals[:, active]
        return np.minimum(lengths, self.cap)

    def _shortened(
        self, intervals: np.ndarray, at_separator: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and suffix array interval of the longest prefix that occurs more often than the match."""
        length = self.shared.take(intervals).max(axis=0) * ~at_separator
        parent = np.array([[0], [self.size]]).repeat(len(length), axis=1)
        non_root = np.flatnonzero(length)
        parent[0, non_root] = self.size - self.backwards.first_from(
            self.size - intervals[0, non_root], length[non_root]
        )
        parent[1, non_root] = self.forwards.first_from(
            intervals[1, non_root], length[non_root]
        )
        return length, parent
