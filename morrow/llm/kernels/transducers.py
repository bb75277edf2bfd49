"""Minimal acyclic finite-state transducers that map word sequences to counts."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrow.llm.kernels.arrays import (
    GOLDEN,
    mark_run_starts,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# An arc's weight is the count of the sequence that ends at that arc.
ARC_DTYPE = np.dtype([("label", "<i4"), ("target", "<i4"), ("weight", "<i8")])
EMPTY_WORDS = pa.array([], pa.binary())


class Paths(NamedTuple):
    """Word sequences, one per column of ``labels``. Label n refers to ``alphabet[n - 1]``, and 0 is padding."""

    alphabet: pa.Array
    labels: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Paths":
        """Build paths from an Arrow array of word lists."""
        words = lists.flatten().dictionary_encode()
        lengths = lists.value_lengths().to_numpy()
        labels = np.zeros((len(lists), lengths.max(initial=0)), np.int32)
        labels[np.arange(labels.shape[1]) < lengths[:, None]] = (
            words.indices.to_numpy() + 1
        )
        return cls(words.dictionary, labels.T)

    def to_lists(self) -> pa.Array:
        """Return the sequences as an Arrow array of word lists."""
        is_word = self.labels.T > 0
        return to_list_array(
            self.alphabet.take(self.labels.T[is_word] - 1),
            lengths_to_offsets(is_word.sum(axis=1)),
        )

    def take(self, indices: np.ndarray, shared: int = 0) -> "Paths":
        """Select sequences by index and drop unused words from the alphabet, always keeping the first ``shared``."""
        labels = self.labels.take(indices, axis=1)
        is_used = np.zeros(len(self.alphabet) + 1, bool)
        is_used[labels] = is_used[: shared + 1] = True
        used_indices = np.flatnonzero(is_used[1:])
        label_map = np.zeros(len(is_used), np.int32)
        label_map[used_indices + 1] = np.arange(1, len(used_indices) + 1)
        return Paths(self.alphabet.take(used_indices), label_map.take(labels))

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` words of each sequence. The result is independent of the alphabet."""
        checksums = np.fromiter(
            map(zlib.crc32, self.alphabet.to_numpy(zero_copy_only=False)), np.uint64
        )
        hashes = np.zeros(self.labels.shape[1], np.uint64)
        for salt, labels in zip(
            np.arange(1, length + 1, dtype=np.uint64) * GOLDEN, self.labels
        ):
            hashes += np.append(np.uint64(0), mix64(checksums + salt)).take(labels)
        return mix64(hashes)

    def sort_keys(self) -> np.ndarray:
        """Return integer keys that sort the sequences lexicographically by label, with prefixes first."""
        keys = np.zeros(self.labels.shape[1], np.int64)
        key_bound = 1
        base = len(self.alphabet) + 1
        for labels in self.labels:
            if key_bound * base >= 1 << 63:
                keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
            keys = keys * base + labels
            key_bound = key_bound * base
        return keys


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as one layer of states per depth, each state as ``ARC_DTYPE`` records sorted by label.

    The first layer holds only the start state, and states are unique within a layer. The first ``shared`` words of
    the ``alphabet`` are available to every reader, so they are not serialized.
    """

    alphabet: pa.Array
    layers: list[pa.Array]
    shared: int = 0

    @classmethod
    def build(
        cls, paths: Paths, weights: np.ndarray, min_count: int = 1, shared: int = 0
    ) -> "Transducer":
        """Build a transducer that maps each sequence to the sum of its weights, dropping sums below ``min_count``.

        In sorted order, a sequence adds arcs only after its common prefix with the previous one, and each finished
        state is replaced by an equivalent state from the register if one exists (Daciuk et al., 2000). These steps
        are vectorized over all sequences one layer at a time, deepest first, with dictionary encoding as the register.
        """
        keys = paths.sort_keys()
        order = keys.argsort()
        group_starts = np.flatnonzero(mark_run_starts(keys.take(order)))
        sums = np.add.reduceat(weights.take(order), group_starts)
        (alphabet, labels), sums = (
            paths.take(order.take(group_starts[sums >= min_count]), shared),
            sums[sums >= min_count],
        )

        has_diverged = np.zeros(len(sums), bool)
        path_ids_by_depth = [np.zeros(1, np.intp)]
        for layer_labels in labels:
            has_diverged |= mark_run_starts(layer_labels)
            path_ids_by_depth.append(np.flatnonzero(has_diverged & (layer_labels > 0)))
        lengths = np.count_nonzero(labels, axis=0)
        layers = []
        targets = 0
        for depth in range(len(labels), 0, -1):
            path_ids = path_ids_by_depth[depth]
            arcs = np.empty(len(path_ids_by_depth[depth]), ARC_DTYPE)
            arcs["label"], arcs["target"] = labels[depth - 1].take(path_ids), targets
            arcs["weight"] = sums.take(path_ids) * (lengths.take(path_ids) == depth)
            offsets = np.append(
                path_ids.searchsorted(path_ids_by_depth[depth - 1]), len(path_ids)
            )
            register = _to_binary_array(
                offsets * ARC_DTYPE.itemsize, arcs.view(np.uint8)
            ).dictionary_encode()
            layers = [register.dictionary, *layers]
            targets = register.indices.to_numpy()
        return cls(alphabet, layers, shared)

    @classmethod
    def from_bytes(
        cls, content: bytes, shared_words: pa.Array = EMPTY_WORDS
    ) -> "Transducer":
        """Deserialize the output of ``to_bytes``, given the shared words that it omitted."""
        decompressed = pa.input_stream(pa.py_buffer(content), compression="zstd").read()
        num_parts = int.from_bytes(decompressed[:8], "little")
        sizes = np.frombuffer(decompressed, "<i8", num_parts, 8)
        parts = np.split(
            np.frombuffer(decompressed, np.uint8, offset=8 + sizes.nbytes),
            sizes.cumsum()[:-1],
        )
        layers = []
        for degrees, label_deltas, target_deltas, weights in batched(
            map(_unpack_integers, parts[2:]), 4
        ):
            arcs = np.empty(len(label_deltas), ARC_DTYPE)
            arcs["label"], arcs["target"], arcs["weight"] = (
                label_deltas.cumsum(),
                target_deltas.cumsum(),
                weights,
            )
            layers.append(
                _to_binary_array(
                    lengths_to_offsets(degrees) * ARC_DTYPE.itemsize,
                    arcs.view(np.uint8),
                )
            )
        stored_words = _to_binary_array(
            lengths_to_offsets(_unpack_integers(parts[0])), parts[1]
        )
        return cls(
            pa.concat_arrays([shared_words, stored_words]), layers, len(shared_words)
        )

    def to_bytes(self) -> bytes:
        """Serialize and compress the word lengths, word bytes, and each layer's out-degrees and arc fields.

        Labels and targets mostly increase in small steps, so they are delta-encoded. Word bytes get their own zstd
        frame, because in a small transducer they would otherwise share an entropy coding table with the integers.
        """
        offsets, words = _get_binary_buffers(self.alphabet[self.shared :])
        parts = [_pack_integers(np.diff(offsets)), words]
        for offsets, arcs in map(_decode_arcs, self.layers):
            parts += map(
                _pack_integers,
                (
                    np.diff(offsets),
                    _delta_encode(arcs["label"]),
                    _delta_encode(arcs["target"]),
                    arcs["weight"],
                ),
            )
        header = np.array([len(parts), *map(len, parts)], "<i8")
        frames = [header, parts[0]], [words], parts[2:]
        return b"".join(
            pa.compress(b"".join(frame), "zstd", asbytes=True) for frame in frames
        )

    def weighted_paths(self) -> tuple[Paths, np.ndarray]:
        """Return all sequences with a positive count, along with their counts."""
        states = np.zeros(1, np.intp)
        prefixes = np.zeros((len(self.layers), 1), np.int32)
        path_labels = []
        weights = []
        for depth, (offsets, arcs) in enumerate(map(_decode_arcs, self.layers)):
            degrees = offsets.take(states + 1) - offsets.take(states)
            out_arcs = arcs.take(concat_ranges(offsets.take(states), degrees))
            prefixes = prefixes.repeat(degrees, axis=1)
            states, prefixes[depth] = out_arcs["target"], out_arcs["label"]
            path_labels.append(prefixes.compress(out_arcs["weight"] > 0, axis=1))
            weights.append(out_arcs["weight"][out_arcs["weight"] > 0])
        return Paths(self.alphabet, np.hstack(path_labels)), np.concatenate(weights)

    def compose(self, queries: Paths) -> np.ndarray:
        """Look up each query sequence's count (0 if absent) by composing its acceptor with the transducer."""
        label_map = np.append(
            0, pc.index_in(queries.alphabet, self.alphabet).fill_null(-1).to_numpy() + 1
        )
        lengths = np.count_nonzero(queries.labels, axis=0)
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        states = np.int64(0)
        for depth, (labels, (offsets, arcs)) in enumerate(
            zip(queries.labels, map(_decode_arcs, self.layers)), 1
        ):
            arc_keys = (
                np.arange(len(offsets) - 1).repeat(np.diff(offsets)) << 32
                | arcs["label"]
            )
            query_keys = states << 32 | label_map.take(labels[active])
            positions = arc_keys.searchsorted(query_keys)
            is_match = np.append(arc_keys, -1).take(positions) == query_keys
            active = active[is_match]
            matched_arcs = arcs.take(positions[is_match])
            states, counts[active] = matched_arcs["target"].astype(
                np.int64
            ), matched_arcs["weight"] * (lengths[active] == depth)
        return counts


def union(transducers: Sequence[Transducer]) -> tuple[Paths, np.ndarray]:
    """Concatenate the weighted paths of equal-depth transducers, remapped to a common alphabet.

    Duplicate paths are kept; ``Transducer.build`` sums their weights.
    """
    words = pa.concat_arrays([fst.alphabet for fst in transducers]).dictionary_encode()
    label_maps = np.split(
        words.indices.to_numpy() + 1,
        np.cumsum([len(fst.alphabet) for fst in transducers])[:-1],
    )
    paths, weights = zip(*(fst.weighted_paths() for fst in transducers))
    labels = [
        np.append(np.int32(0), label_map).take(fst_paths.labels)
        for fst_paths, label_map in zip(paths, label_maps)
    ]
    return Paths(words.dictionary, np.hstack(labels)), np.concatenate(weights)


def _delta_encode(numbers: np.ndarray) -> np.ndarray:
    return np.concatenate([numbers[:1], numbers[1:] - numbers[:-1]])


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Pack integers at the smallest width that fits: a width byte, then byte planes from least to most significant."""
    width = np.min_scalar_type(-1 - np.abs(numbers).max(initial=0)).itemsize
    return (
        bytes([width])
        + numbers.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )


def _unpack_integers(packed: np.ndarray) -> np.ndarray:
    return packed[1:].reshape(packed[0], -1).T.ravel().view(f"<i{packed[0]}")


def _to_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def _get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the concatenated bytes of a binary column."""
    if not len(column):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(column) + 1, 4 * column.offset
    )
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _decode_arcs(layer: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = _get_binary_buffers(layer)
    return offsets // ARC_DTYPE.itemsize, data.view(ARC_DTYPE)
