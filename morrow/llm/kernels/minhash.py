"""MinHash signatures and document comparison within a tile: signature matching followed by exact verification."""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np

from morrow.llm.kernels.arrays import (
    GOLDEN,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    window_codes,
    window_hashes,
)
from morrow.llm.kernels.texts import Words

# Candidates that can no longer reach the threshold are pruned after each batch of this many long posting lists.
LISTS_PER_SKIP = 32

# Takes a probe document and a mask of candidates, and returns the candidates linked to the probe.
PartnerFinder = Callable[[int, np.ndarray], np.ndarray]


def shingle_hashes(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the per-text offsets."""
    words = Words(texts, bytes.lower)
    hashes, offsets = _build_shingles(
        words.hashes(), words.offsets, shingle_words, window_hashes
    )
    return _deduplicate_segments(mix64(hashes), offsets)


def compute_signatures(
    texts: Sequence[bytes],
    shingle_words: int,
    num_coordinates: int,
    num_minima: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and its signature of ``num_coordinates`` values.

    Each coordinate combines the minimum shingle hashes under its own ``num_minima`` permutations.
    """
    hashes, offsets = shingle_hashes(texts, shingle_words)
    sizes = np.diff(offsets)
    signatures = np.zeros((num_coordinates, len(sizes)), np.uint64)
    starts = offsets[:-1][sizes > 0]
    multipliers = (
        mix64(np.arange(1, num_coordinates * num_minima + 1, dtype=np.uint64) * GOLDEN)
        | 1
    )
    min_hashes = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    signatures[:, sizes > 0] = (
        mix64(min_hashes).reshape(num_minima, num_coordinates, len(starts)).sum(axis=0)
    )
    return sizes, signatures.T.view(np.int64)


class PostingLists:
    """An inverted index from (coordinate, value) to documents, for finding signatures with enough matching values."""

    def __init__(self, signatures: np.ndarray, min_matches: int):
        self.size = len(signatures)
        self.matches = min_matches
        doc_indices = np.argsort(signatures.T, axis=1, kind="stable")
        is_list_start = mark_run_starts(
            np.take_along_axis(signatures.T, doc_indices, axis=1).ravel()
        )
        is_list_start[:: self.size] = True
        list_ids = (np.cumsum(is_list_start) - 1).reshape(doc_indices.shape)
        self.starts = np.flatnonzero(is_list_start)
        self.lengths = np.diff(self.starts, append=is_list_start.size)
        # Encode each posting as list id * size + document index, so the concatenated lists form one sorted array.
        self.postings = (list_ids * self.size + doc_indices).ravel()
        self.lists_of = np.empty_like(list_ids)
        np.put_along_axis(self.lists_of, doc_indices, list_ids, axis=1)

    def partners(self, probe: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the documents in ``candidate_mask`` that appear in at least ``self.matches`` of the probe's lists.

        A match must appear in some list other than the ``self.matches - 1`` longest, so only the shorter lists are
        merged. The resulting candidates are then looked up in the long lists by binary search (Li, Lu and Lu, 2008).
        """
        list_ids = self.lists_of[:, probe]
        list_ids = list_ids[np.argsort(self.lengths[list_ids])]
        num_short = len(list_ids) - self.matches + 1
        merged = (
            self.postings[
                concat_ranges(
                    self.starts[list_ids[:num_short]],
                    self.lengths[list_ids[:num_short]],
                )
            ]
            % self.size
        )
        counts = np.bincount(merged, minlength=self.size) * candidate_mask
        candidates = np.flatnonzero(counts)
        for start in range(num_short, len(list_ids), LISTS_PER_SKIP):
            if not len(candidates):
                break
            lookup_keys = (
                list_ids[start : start + LISTS_PER_SKIP, None] * self.size + candidates
            )
            found = self.postings.take(
                np.searchsorted(self.postings, lookup_keys), mode="clip"
            )
            counts[candidates] += (found == lookup_keys).sum(axis=0)
            candidates = candidates[
                counts[candidates] + len(list_ids[start + LISTS_PER_SKIP :])
                >= self.matches
            ]
        return candidates


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingle ids are derived from the words, so they cannot collide."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int, threshold: Fraction):
        words = Words(texts, bytes.lower)
        codes, offsets = _deduplicate_segments(
            *_build_shingles(
                words.codes() + 1, words.offsets, shingle_words, window_codes
            )
        )
        # A shingle unique to one text counts towards that text's set size but never appears in an intersection.
        is_shared = np.bincount(codes)[codes] > 1
        self.sizes = np.diff(offsets)
        self.n_shared = segment_sums(is_shared, offsets)
        self.shared = codes[is_shared]
        self.offsets = lengths_to_offsets(self.n_shared)
        self.alphabet = codes.max(initial=0) + 1
        self.threshold = threshold

    def partners(self, probe: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the other texts in ``candidate_mask`` whose Jaccard similarity to the probe meets the threshold."""
        candidates = np.flatnonzero(candidate_mask)
        candidates = candidates[
            self._enough(
                np.minimum(self.n_shared[probe], self.n_shared[candidates]),
                probe,
                candidates,
            )
        ]
        in_probe = np.zeros(self.alphabet, bool)
        in_probe[self.shared[self.offsets[probe] : self.offsets[probe + 1]]] = True
        hits = in_probe[
            self.shared[
                concat_ranges(self.offsets[candidates], self.n_shared[candidates])
            ]
        ]
        return candidates[
            self._enough(
                segment_sums(hits, lengths_to_offsets(self.n_shared[candidates])),
                probe,
                candidates,
            )
        ]

    def _enough(
        self, common: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = self.sizes[probe] + self.sizes[candidates] - common
        return common * self.threshold.denominator >= union * self.threshold.numerator


def merge_linked_groups(
    groups: np.ndarray, find_neighbors: PartnerFinder
) -> list[np.ndarray]:
    """Return the members of each connected component that links two or more of the existing document ``groups``.

    Each cluster grows from a seed by breadth-first search, comparing its members only with documents outside it. A
    thousand near-duplicates therefore take a thousand comparisons instead of half a million. Smaller groups are
    seeded first, so the largest never has to be a seed.
    """
    _, group_ids, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    unvisited = np.ones(len(sizes), bool)
    clusters = []
    for seed in np.argsort(sizes, kind="stable")[:-1].tolist():
        if not unvisited[seed]:
            continue
        unvisited[seed] = False
        members = np.flatnonzero(group_ids == seed).tolist()
        for probe in members:
            if not unvisited.any():
                break
            if len(neighbors := find_neighbors(probe, unvisited[group_ids])):
                reached = np.bincount(group_ids[neighbors], minlength=len(sizes)) > 0
                unvisited &= ~reached
                members += np.flatnonzero(reached[group_ids]).tolist()
        if len(members) > sizes[seed]:
            clusters.append(np.array(members))
    return clusters


def _build_shingles(
    values: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Build each text's ``width``-word shingles. Shorter non-empty texts are zero-padded to a single shingle."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], values.dtype)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = values
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return combine(padded, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def _deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = mark_run_starts(values) | mark_run_starts(
        offsets_to_segment_ids(offsets)
    )
    return values[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
