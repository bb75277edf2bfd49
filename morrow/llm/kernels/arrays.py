"""NumPy helpers for ragged arrays and rolling hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` already hashed values, doubling the window size on each pass."""
    hashes, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left = hashes[:-step]
        combined = left ^ (left >> 29)
        combined *= GOLDEN + np.uint64(2 * current_width)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Assign a zero-based id to each sliding window of ``width`` codes. Ids match if and only if the windows do."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        pairs = codes[:-step].astype(np.int64) << 32 | codes[step:]
        codes = np.unique(pairs, return_inverse=True)[1]
        current_width = current_width + step
    return codes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def regroup_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the integer column ``key`` into one batch per key value."""
    pending = []
    for batch in batches:
        boundaries = [
            *np.flatnonzero(mark_run_starts(batch[key].to_numpy())).tolist(),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if pending and (start > 0 or pending[0][key][0] != batch[key][0]):
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)
