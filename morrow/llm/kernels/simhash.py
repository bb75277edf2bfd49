"""Sliding-window SimHash fingerprints, Hamming-distance search, and exact verification of candidate matches."""

from collections.abc import Iterator, Sequence

import numpy as np

from morrow.llm.kernels.arrays import lengths_to_offsets, concat_ranges, window_hashes
from morrow.llm.kernels.edited_copies import (
    MAX_WEIGHT,
    ItemShingles,
    edit_distances,
    sliding_similarities,
)
from morrow.llm.kernels.texts import Words

# Maximum window length for which the weighted bit counts fit in 16 bits.
MAX_WINDOW = 4095
# Window lengths form a geometric series with this ratio.
WINDOW_GROWTH_FACTOR = 1.25
WINDOWS_PER_PASS = 2048
MAX_LOOKUPS = 1 << 15
CANDIDATES_PER_PASS = 1 << 13
FINGERPRINT_BLOCKS = 4
# Start positions around a candidate are verified in steps of the item length divided by this value.
STEPS_PER_ITEM = 4

_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(int) * 2 - 1
)
# Row 256 * weight + byte holds, for each bit of the byte, MAX_WEIGHT + weight if set and MAX_WEIGHT - weight if not.
_VOTES = (
    (MAX_WEIGHT + np.arange(MAX_WEIGHT + 1)[:, None, None] * _SIGNS)
    .astype(np.uint16)
    .reshape(-1, 8)
)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_lengths: Sequence[int]
) -> list[np.ndarray]:
    """Compute the weighted SimHash (Charikar, 2002) of every sliding window of words, for each window length.

    A window's bit votes are the difference of two prefix sums. The sums are packed four per 64-bit integer and may
    overflow into adjacent lanes, but the subtraction cancels the overflow.
    """
    fingerprints = [
        np.empty(max(len(hashes) - length + 1, 0), np.uint64)
        for length in window_lengths
    ]
    for batch_start in range(0, len(hashes), WINDOWS_PER_PASS):
        span = slice(
            batch_start, batch_start + WINDOWS_PER_PASS + max(window_lengths, default=0)
        )
        votes = _VOTES.take(
            hashes[span].view(np.uint8).reshape(-1, 8) + 256 * weights[span, None],
            axis=0,
        )
        prefix_sums = np.zeros((len(votes) + 1, 16), np.uint64)
        np.cumsum(votes.reshape(-1, 64).view(np.uint64), axis=0, out=prefix_sums[1:])
        for length, output in zip(window_lengths, fingerprints):
            end_sums = prefix_sums[length : length + WINDOWS_PER_PASS]
            majority_bits = (end_sums - prefix_sums[: len(end_sums)]).ravel().view(
                np.uint16
            ) > MAX_WEIGHT * length
            output[batch_start : batch_start + WINDOWS_PER_PASS] = np.packbits(
                majority_bits
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing to find all fingerprints within ``radius`` bits of a query (Norouzi, Punjani and Fleet, 2012).

    By the pigeonhole principle, one of the four 16-bit blocks differs in at most ``radius // 4`` bits. Each block has
    a table that indexes a fingerprint under every value within that distance, so a query reads one bucket per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        flip_masks = block_flip_masks(radius)
        for block in fingerprints.view(np.uint16).reshape(-1, FINGERPRINT_BLOCKS).T:
            buckets = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(buckets, minlength=1 << 16).astype(np.int32)
            entries = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) for all pairs within the radius."""
        batch_size = max(1, MAX_LOOKUPS // (1 + (len(self.tables[0][2]) >> 16)))
        pairs = []
        for batch_start in range(0, len(queries), batch_size):
            blocks = (
                queries[batch_start : batch_start + batch_size]
                .view(np.uint16)
                .reshape(-1, FINGERPRINT_BLOCKS)
                .T.astype(np.intp, order="C")
            )
            for block, (is_occupied, offsets, entries) in zip(blocks, self.tables):
                query_ids = np.flatnonzero(is_occupied.take(block))
                buckets = block.take(query_ids)
                starts = offsets.take(buckets)
                counts = offsets.take(buckets + 1) - starts
                query_ids = np.repeat(batch_start + query_ids, counts)
                entry_ids = entries.take(concat_ranges(starts, counts))
                distances = np.bitwise_count(
                    queries.take(query_ids) ^ self.fingerprints.take(entry_ids)
                )
                within_radius = np.flatnonzero(distances <= self.radius)
                pairs.append(
                    query_ids[within_radius] * len(self.fingerprints)
                    + entry_ids[within_radius]
                )
            if sum(
                map(len, pairs)
            ) >= CANDIDATES_PER_PASS or batch_start + batch_size >= len(queries):
                yield np.divmod(
                    np.unique(np.concatenate(pairs)), len(self.fingerprints)
                )
                pairs = []


def block_flip_masks(radius: int) -> np.ndarray:
    """Return all XOR masks by which the closest block of two fingerprints within ``radius`` can differ."""
    masks = np.arange(1 << 16, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // FINGERPRINT_BLOCKS]


class BenchmarkIndex:
    """Index of benchmark items, keyed by each item's first and last window of the largest window length that fits.

    A text window with a nearby fingerprint gives a candidate start position for the item. SimHash ignores word order,
    so the position is approximate: every start in its step and in the two adjacent steps is verified exactly.
    """

    def __init__(
        self,
        items: Sequence[bytes],
        radius: int,
        shingle_words: int,
        threshold: float,
        max_edit_ratio: float,
    ):
        self.items = Words.folded(items)
        self.shingle_words = shingle_words
        self.threshold = threshold
        hashes = self.items.hashes()
        weights = np.minimum(self.items.lengths, MAX_WEIGHT)
        self.sizes = np.diff(self.items.offsets)
        by_length = {}
        for item in np.flatnonzero(self.sizes).tolist():
            size, item_span = int(self.sizes[item]), slice(
                *self.items.offsets[item : item + 2]
            )
            length = largest_window_length(size)
            (fingerprints,) = window_fingerprints(
                hashes[item_span], weights[item_span], [length]
            )
            by_length.setdefault(length, []).extend(
                (fingerprints[offset], (item, offset))
                for offset in sorted({0, size - length})
            )
        self.indexes = {
            n: HammingIndex(np.array([f for f, _ in rows]), radius)
            for n, rows in by_length.items()
        }
        self.origins = {
            n: np.array([origin for _, origin in rows]) for n, rows in by_length.items()
        }
        # Cap the edits so that at least one shingle stays intact.
        edit_caps = np.maximum(self.sizes // shingle_words - 1, 0)
        self.edits = np.minimum(
            np.ceil((max_edit_ratio * self.sizes).round(9)).astype(int), edit_caps
        )
        self.shingles, self.single_words = ItemShingles(
            self.items, shingle_words
        ), ItemShingles(self.items, 1)

    def matches(self, texts: Sequence[bytes]) -> list[dict[int, tuple[float, int]]]:
        """For each text, map every matching item to its best similarity and the word offset of that match."""
        words = Words.folded(texts)
        results = [{} for _ in texts]
        for row, item, first_start, last_start in sorted(set(self._stretches(words))):
            if (best_similarity := results[row].get(item, (0.0,))[0]) == 1:
                continue
            for similarity, start in self._copies(
                words, row, item, first_start, last_start
            ):
                if similarity > best_similarity:
                    best_similarity, results[row][item] = similarity, (
                        similarity,
                        start,
                    )
        return results

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, first start, last start) for each candidate range that passes the overlap prefilter.

        A window that meets the threshold contains at least that fraction of the item's shingle weight. A window
        within the edit limit loses at most one item word per edit, along with the shingles containing that word.
        """
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        for row, item, start in self._candidates(words, hashes):
            step = -(-self.sizes[item] // STEPS_PER_ITEM)
            text_start = words.offsets[row]
            first_start = start - (start - text_start) % step - step
            last_start = first_start + 3 * step - 1
            end = np.minimum(
                last_start + self.sizes[item] + self.edits[item], words.offsets[row + 1]
            )
            spans = np.array([item, np.maximum(first_start, text_start), end])
            max_edits = self.edits[item]
            shared_shingles, shared_weight = self.shingles.overlaps(shingles, *spans)
            may_match = (
                shared_shingles
                >= self.shingles.counts[item] - self.shingle_words * max_edits
            )
            shared_words, _ = self.single_words.overlaps(hashes, *spans[:, may_match])
            may_match[may_match] = (
                shared_words >= (self.sizes[item] - max_edits)[may_match]
            )
            may_match |= shared_weight >= np.floor(
                self.threshold * self.shingles.weights[item]
            )
            yield from zip(
                *(
                    values[may_match].tolist()
                    for values in (row, item, first_start, last_start)
                )
            )

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (rows, items, estimated starts) for windows whose fingerprint is near an item's."""
        fingerprints = window_fingerprints(
            hashes, np.minimum(words.lengths, MAX_WEIGHT), list(self.indexes)
        )
        for (length, index), queries in zip(self.indexes.items(), fingerprints):
            for window_start, entry_ids in index.near(queries):
                row, (item, offset) = (
                    words.offsets.searchsorted(window_start, "right") - 1,
                    self.origins[length][entry_ids].T,
                )
                in_bounds = window_start + length <= words.offsets[row + 1]
                yield row[in_bounds], item[in_bounds], (window_start - offset)[
                    in_bounds
                ]

    def _copies(
        self, words: Words, row: int, item: int, first_start: int, last_start: int
    ) -> Iterator[tuple[float, int]]:
        """Yield (similarity, word offset in the text) for each match that starts in ``[first_start, last_start]``."""
        (text_start, text_end), max_edits = words.offsets[row : row + 2].tolist(), int(
            self.edits[item]
        )
        item_words = self.items.between(*self.items.offsets[item : item + 2]).split()
        span_start = max(first_start, text_start)
        span_words = words.between(
            span_start, min(last_start + len(item_words) + max_edits, text_end)
        ).split()
        distances = edit_distances(span_words, item_words)
        for start, similarity in sliding_similarities(
            span_words, item_words, min(self.shingle_words, len(item_words))
        ):
            within_edit_limit = start >= 0 and distances[start] <= max_edits
            if first_start <= span_start + start <= last_start and (
                similarity >= self.threshold or within_edit_limit
            ):
                yield similarity, span_start + max(start, 0) - text_start


def largest_window_length(num_words: int) -> int:
    """Return the largest supported window length that fits in ``num_words`` words."""
    length = 1
    while (next_length := max(length + 1, int(length * WINDOW_GROWTH_FACTOR))) <= min(
        num_words, MAX_WINDOW
    ):
        length = next_length
    return length
