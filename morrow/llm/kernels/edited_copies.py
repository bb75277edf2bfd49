"""Exact verification of candidate spans where a text may contain an edited copy of an item."""

from collections import Counter
from collections.abc import Iterator

import numpy as np

from morrow.llm.kernels.arrays import (
    GOLDEN,
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from morrow.llm.kernels.texts import Words

# Words are weighted by length, capped at this value, because longer words tend to be rarer.
MAX_WEIGHT = 8
SHINGLES_PER_PASS = 1 << 17


class ItemShingles:
    """Items as multisets of ``width``-word shingles, with per-item shingle ``counts`` and total ``weights``."""

    def __init__(self, items: Words, width: int):
        self.width = width
        self.counts = np.maximum(np.diff(items.offsets) - width + 1, 0)
        starts = concat_ranges(items.offsets[:-1], self.counts)
        offsets = lengths_to_offsets(self.counts)
        keys = _item_shingle_keys(
            offsets_to_segment_ids(offsets),
            window_hashes(items.hashes(), width)[starts],
        )
        prefix_sums = lengths_to_offsets(np.minimum(items.lengths, MAX_WEIGHT))
        weights = prefix_sums[starts + width] - prefix_sums[starts]
        keys, first_indices, self.copies = np.unique(
            keys, return_index=True, return_counts=True
        )
        self.keys = np.append(keys, ~np.uint64(0))
        self.weight_of = weights[first_indices]
        self.weights = segment_sums(weights, offsets)

    def overlaps(
        self,
        shingles: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the count and total weight of the hashed ``shingles`` that each item shares with its word range."""
        lengths = np.maximum(ends - starts - self.width + 1, 0)
        results = []
        splits = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(lengths)[:-1] // SHINGLES_PER_PASS)
        )[1:]
        for item, start, length in zip(
            *(np.split(values, splits) for values in (items, starts, lengths))
        ):
            keys = _item_shingle_keys(
                item.repeat(length), shingles.take(concat_ranges(start, length))
            )
            indices = self.keys.searchsorted(keys)
            hits = (
                offsets_to_segment_ids(lengths_to_offsets(length)) * len(self.keys)
                + indices
            )[self.keys.take(indices) == keys]
            hits, counts = np.unique(hits, return_counts=True)
            span_ids, key_ids = np.divmod(hits, len(self.keys))
            counts = np.minimum(counts, self.copies[key_ids])
            results.append(
                [
                    np.bincount(span_ids, weights, len(item))
                    for weights in (counts, counts * self.weight_of[key_ids])
                ]
            )
        return np.hstack(results)


def sliding_similarities(
    words: list[bytes], item: list[bytes], width: int
) -> Iterator[tuple[int, float]]:
    """Yield the start and weighted Jaccard similarity of each item-length window, including partial edge windows."""
    shingles, item_shingles = (
        list(zip(*(tokens[offset:] for offset in range(width))))
        for tokens in (words, item)
    )
    weights = {
        shingle: sum(min(len(word), MAX_WEIGHT) for word in shingle)
        for shingle in {*shingles, *item_shingles}
    }
    missing = Counter(item_shingles)
    intersection = 0
    total_weight = sum(map(weights.get, item_shingles))
    for start in range(1 - len(item_shingles), len(shingles)):
        if start > 0:
            outgoing = shingles[start - 1]
            missing[outgoing] += 1
            intersection -= weights[outgoing] * (missing[outgoing] > 0)
            total_weight -= weights[outgoing]
        if start + len(item_shingles) <= len(shingles):
            incoming = shingles[start + len(item_shingles) - 1]
            intersection += weights[incoming] * (missing[incoming] > 0)
            missing[incoming] -= 1
            total_weight += weights[incoming]
        yield start, intersection / (total_weight - intersection)


def edit_distances(words: list[bytes], item: list[bytes]) -> list[int]:
    """Return, for each position, the minimum word-level edit distance between the item and any span starting there.

    Uses the bit-parallel search of Myers (1999), run backwards.
    """
    word_masks = {}
    high_bit = 1 << len(item) - 1
    full_mask = (1 << len(item)) - 1
    for position, word in enumerate(reversed(item)):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    distances = []
    for word in reversed(words):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        distances.append(distance)
    return distances[::-1]


def _item_shingle_keys(items: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shingles + items.astype(np.uint64) * GOLDEN
