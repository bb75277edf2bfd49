"""Suffix array and longest common prefix (LCP) array construction, and merging of sorted runs."""

from collections.abc import Iterable, Iterator

import numpy as np

from morrow.llm.kernels.arrays import mark_run_starts
from morrow.llm.kernels.texts import sliding_uint64

# Sentinel ``start`` value for a run entry whose window has already been reported as a duplicate.
REPORTED = -1


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix start positions in sorted order. With ``depth``, sort by at least that many leading symbols.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same prefix form a group, ranked by its last
    position. Each pass sorts a group by the ranks of the suffixes that follow the prefix, doubling the sorted prefix
    length. Singleton groups are skipped in later passes.
    """
    size = len(symbols)
    keys, prefix_length = _pack_prefixes(symbols)
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    positions = suffixes = np.arange(size, dtype=np.int32)
    while len(positions):
        keys, sort_order = _sort_keys(keys, first_pass=suffixes is positions)
        suffixes = suffixes.take(sort_order)
        group_ends = np.flatnonzero(np.append(mark_run_starts(keys)[1:], True))
        group_sizes = np.diff(group_ends, prepend=-1)
        new_ranks = np.repeat(positions.take(group_ends) + 1, group_sizes)
        suffix_array[positions], ranks[suffixes] = suffixes, new_ranks
        if depth is not None and prefix_length >= depth:
            break
        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        positions = positions.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = new_ranks.take(unsorted).astype(
            np.int64
        ) << size.bit_length() | ranks.take(suffixes + prefix_length, mode="clip")
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``max_length``.

    Kasai et al. (2001) visit suffixes in text order, where the LCP drops by at most one per step. While the sorted
    predecessor also advances by one position, it drops by exactly one. Only one suffix in each such run is therefore
    compared directly, and the other lengths are derived from it.
    """
    size = len(symbols)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_derived = np.zeros(size, bool)
    is_derived[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        symbols[:-1] == symbols.take(predecessors[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~is_derived)
    match_ends = run_ends + _match_lengths(
        symbols, run_ends, predecessors[run_ends], max_length
    )
    permuted_lcp = np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(
        size
    )
    return (
        np.minimum(permuted_lcp, max_length)
        .astype(np.min_scalar_type(max_length))
        .take(suffix_array)
    )


def run_entry_dtype(window_bytes: int, key_bytes: int) -> np.dtype:
    """Return the dtype of a sorted run entry: the window's bytes, its text's key, and its start position."""
    return np.dtype(
        [("window", f"S{window_bytes}"), ("key", f"V{key_bytes}"), ("start", "<i4")]
    )


def merge_runs(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge sorted runs of distinct windows and yield the entries whose window occurs in more than one run.

    Runs of similar size are merged and deduplicated as they arrive, so memory scales with the distinct window count.
    """
    stack = []
    for run in runs:
        stack.append(run.copy())
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield _merge_top_runs(stack)
    while len(stack) > 1:
        yield _merge_top_runs(stack)


def _merge_top_runs(stack: list[np.ndarray]) -> np.ndarray:
    """Merge the top two runs on the stack using binary search and return the newly found duplicate entries."""
    upper, lower = stack.pop(), stack.pop()
    positions = np.searchsorted(lower["window"], upper["window"])
    is_duplicate = (
        lower["window"][np.minimum(positions, len(lower) - 1)] == upper["window"]
    )
    duplicates = np.concatenate([lower[positions[is_duplicate]], upper[is_duplicate]])
    lower["start"][positions[is_duplicate]] = REPORTED
    raw_dtype = np.dtype((np.void, lower.itemsize))
    stack.append(
        np.insert(
            lower.view(raw_dtype),
            positions[~is_duplicate],
            upper.view(raw_dtype)[~is_duplicate],
        ).view(lower.dtype)
    )
    return duplicates[duplicates["start"] != REPORTED]


def _pack_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack the longest prefix that fits into one sort key per suffix; return the keys and the prefix length.

    Zero marks the end of the input.
    """
    ranks = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    bits_per_symbol = max(1, int(ranks[-1]).bit_length())
    prefix_length = max(1, (63 - len(symbols).bit_length()) // bits_per_symbol)
    padded = np.append(ranks.take(symbols), np.zeros(prefix_length, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + len(symbols)]
    return keys, prefix_length


def _sort_keys(keys: np.ndarray, first_pass: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Later passes are nearly sorted, so they use merge sort."""
    if not first_pass:
        sort_order = np.argsort(keys, kind="stable")
        return keys.take(sort_order), sort_order
    index_bits = len(keys).bit_length()
    indexed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    return indexed_keys >> index_bits, indexed_keys & ((1 << index_bits) - 1)


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, capped at ``max_length``, comparing eight bytes at a time."""
    blocks = sliding_uint64(symbols.tobytes())
    width = symbols.itemsize
    limits = np.minimum(max_length, len(symbols) - np.maximum(left, right)) * width
    matched_bytes = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        diff_bits = (
            blocks[left[active] * width + matched_bytes[active]]
            ^ blocks[right[active] * width + matched_bytes[active]]
        )
        matched_bytes[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (matched_bytes[active] < limits[active])]
    return np.minimum(matched_bytes, limits) // width
