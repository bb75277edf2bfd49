"""Flat array representations of a batch of texts, with bytes or words as symbols."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrow.llm.kernels.arrays import (
    GOLDEN,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 17

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_IS_ALNUM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Split a binary column on row boundaries into chunks of about ``chunk_bytes``; yield (first row index, texts)."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = [
        *np.flatnonzero(mark_run_starts(starts // chunk_bytes)).tolist(),
        len(texts),
    ]
    for start_row, end_row in zip(boundaries, boundaries[1:]):
        yield start_row, texts.slice(start_row, end_row - start_row).to_pylist()


def map_chunks(
    texts: pa.Array,
    func: Callable[[list[bytes]], pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func``, which returns one value per text, to each chunk of a binary column and concatenate the results."""
    return pa.concat_arrays(
        [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)] or [func([])]
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset of ``data``, including the end offset."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


class ByteSequences:
    """A batch of texts as concatenated bytes. Text ``i`` starts at byte index ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte."""
        return np.frombuffer(self.data, np.uint8) * GOLDEN

    def between(self, start: int, end: int) -> bytes:
        """Return the text spanning symbols ``[start, end)``."""
        return self.data[start:end]


class Words:
    """A batch of texts split into words on ASCII whitespace. Text ``i`` starts at word index ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes], clean: Callable[[bytes], bytes] = bytes):
        """``clean`` is applied before splitting and may only replace bytes one for one."""
        self.data = clean(b" ".join([b"", *texts, b""]))
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        is_word_byte = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @classmethod
    def folded(cls, texts: Sequence[bytes]) -> "Words":
        """Case-fold the texts and split them on both whitespace and punctuation."""
        return cls(
            [text.decode(errors="replace").casefold().encode() for text in texts],
            _replace_punctuation_with_spaces,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its length and all of its bytes in 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_ids] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words and return their zero-based codes."""
        return self.array().dictionary_encode().indices.to_numpy()

    def array(self) -> pa.Array:
        """Return the words as an Arrow array."""
        bounds = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(bounds, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds), buffers)
        return words_and_gaps.take(np.arange(0, len(bounds), 2))

    def between(self, start: int, end: int) -> bytes:
        """Return the text spanning symbols ``[start, end)``."""
        return self.data[
            self.starts[start] : self.starts[end - 1] + self.lengths[end - 1]
        ]


class TextUnits(Words):
    """A batch of texts split into units: one per alphanumeric run, without normalization, and one per other byte.

    The only byte omitted is a single space directly before a run, which is treated as part of that run.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        is_alnum = np.frombuffer(self.data.translate(_IS_ALNUM_BYTE), bool)
        prev_is_alnum = np.roll(is_alnum, 1)
        next_is_alnum = np.roll(is_alnum, -1)
        is_standalone = ~is_alnum & ~(
            next_is_alnum & (np.frombuffer(self.data, np.uint8) == ord(" "))
        )
        is_standalone[self.text_starts] = False
        self.starts = np.flatnonzero(is_standalone | is_alnum & ~prev_is_alnum)
        self.lengths = (
            np.flatnonzero(is_standalone | is_alnum & ~next_is_alnum) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)


def _replace_punctuation_with_spaces(data: bytes) -> bytes:
    codes = np.frombuffer(data.translate(_PUNCTUATION_TO_SPACE), np.uint8).copy()
    # In UTF-8, Latin-1 punctuation starts with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    two_byte_starts = np.flatnonzero(codes == 0xC2)
    three_byte_starts = np.flatnonzero((codes[:-1] | 1 == 0xE3) & (codes[1:] == 0x80))
    codes[
        np.concatenate(
            [
                two_byte_starts,
                two_byte_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = ord(" ")
    return codes.tobytes()
