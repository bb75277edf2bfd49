"""Encode texts to token ids with the ``tokenizers`` library, caching ids so each distinct word is tokenized once."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from morrow.llm.kernels.arrays import lengths_to_offsets

# Per-task cache size. The ids of the first distinct pieces seen are cached, at about 40 bytes per entry.
MAX_REMEMBERED = 1_000_000
WORDS_PER_CALL = 256

# The byte-level pre-tokenizer regex always splits between a printable character and a following space or newline, and
# between a letter and a following ``.,;:!?``, and it splits the two sides independently. One bit marks each case.
_ENDS = bytes((32 < byte < 127) | bytes([byte]).isalpha() << 1 for byte in range(256))
_BEGINS = bytes((byte in b" \n") | (byte in b".,;:!?") << 1 for byte in range(256))
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_ENDS_NEXT = bytes(0xC3 <= byte <= 0xDF for byte in range(256))
# A space followed by Latin, Greek or Cyrillic letters, which the pre-tokenizer regex never splits.
_PLAIN_WORD = (
    "^ [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u03a3-\u03ce\u0400-\u045f]+$"
)
# A byte-level vocabulary represents each byte as one of these characters, unless an option in _VARIANTS is set.
_BYTE_LETTERS = pre_tokenizers.ByteLevel.alphabet()
_VARIANTS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON, the byte length of each token id, and whether texts can safely be encoded word by word."""

    content: str
    id_bytes: np.ndarray
    by_words: bool

    @classmethod
    def parse(cls, content: str) -> "TokenizerFile":
        """Parse the JSON content of a tokenizer file."""
        spec = json.loads(content)
        vocabulary = Tokenizer.from_str(content).get_vocab()
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_byte_level_bpe = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        is_byte_level_bpe = (
            is_byte_level_bpe
            and spec["model"].get("type") == "BPE"
            and vocabulary.keys() >= set(_BYTE_LETTERS)
        )
        alters_encoding = (
            spec.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(spec["model"].get, _VARIANTS))
        )
        spans_words = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _mark_word_boundaries(token["content"].encode()).any()
            for token in spec.get("added_tokens", ())
        )
        id_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        for token in spec.get("added_tokens", ()):
            id_bytes[vocabulary[token["content"]]] = len(token["content"].encode())
        return cls(
            content,
            id_bytes,
            bool(is_byte_level_bpe and not alters_encoding and not spans_words),
        )


class TextEncoder:
    """Encodes texts as packed unsigned ``id_type`` token ids, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_file: TokenizerFile, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(tokenizer_file.content)
        self.file = tokenizer_file
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the token ids of each text. Invalid UTF-8 is decoded as the replacement character."""
        if not self.file.by_words:
            return self._one_by_one(text.decode(errors="replace") for text in texts)
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _mark_word_boundaries(data)
        is_boundary[text_starts] = True
        piece_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self.pieces)
        dict_array = pa.concat_arrays(
            [self.pieces, _to_large_binary_array(piece_offsets, pa.py_buffer(data))]
        ).dictionary_encode()
        piece_ids = pa.concat_arrays(
            [
                self.ids,
                self._encode_pieces(
                    dict_array.dictionary[num_cached:].cast(pa.large_string())
                ),
            ]
        )
        self.pieces, self.ids = (
            dict_array.dictionary[:MAX_REMEMBERED],
            piece_ids[:MAX_REMEMBERED],
        )
        _, id_offsets, ids = piece_ids.take(dict_array.indices[num_cached:]).buffers()
        return _to_large_binary_array(
            np.frombuffer(id_offsets, np.int64)[
                piece_offsets.searchsorted(text_starts)
            ],
            ids,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        other_ids = self._one_by_one(pieces.filter(~is_word).to_pylist())
        word_ids = self._end_to_end(pieces.filter(is_word))
        positions = (
            np.where(is_word, len(other_ids) + is_word.cumsum(), (~is_word).cumsum())
            - 1
        )
        return pa.concat_arrays([other_ids, word_ids]).take(positions)

    def _one_by_one(self, texts: Iterable[str]) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts], pa.large_binary()
        )

    def _end_to_end(self, words: pa.Array) -> pa.Array:
        """Encode plain words in concatenated batches, skipping the regex split that they do not need.

        The result matches per-word encoding unless a token spans two words, in which case this falls back to it.
        """
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = "".join(words.to_numpy(zero_copy_only=False)).encode()
        batch_offsets = [*word_offsets[::WORDS_PER_CALL], word_offsets[-1]]
        self.tokenizer.pre_tokenizer.use_regex = False
        ids = np.concatenate(
            [
                self._ids(data[start:end].decode())
                for start, end in pairwise(batch_offsets)
            ]
        )
        self.tokenizer.pre_tokenizer.use_regex = True
        token_offsets = lengths_to_offsets(self.file.id_bytes[ids])
        split_indices = token_offsets.searchsorted(word_offsets)
        if not np.array_equal(token_offsets[split_indices], word_offsets):
            return self._one_by_one(words.to_pylist())
        return _to_large_binary_array(split_indices * ids.itemsize, pa.py_buffer(ids))

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.id_type)


def _mark_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, including the end offset, at which the text can safely be split."""
    padded = b"\0\0" + data + b"\0"
    ends_next, ends, begins = (
        np.frombuffer(padded.translate(table), np.uint8)
        for table in (_ENDS_NEXT, _ENDS, _BEGINS)
    )
    return (ends_next[:-2] | ends[1:-1]) & begins[2:] != 0


def _to_large_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
