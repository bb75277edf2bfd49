"""Round-trip tests for token IDs through the rANS coder and the block files."""

import json
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from morrow.llm import queries
from morrow.llm.kernels import tokenizing
from morrow.llm.kernels.rans import RansCoder, CorruptBlockError, normalise_frequencies
from morrow.llm.kernels.tokenizing import TextEncoder, TokenizerFile
from morrow.llm.token_blocks import BlockSettings, read_token_blocks, write_token_blocks
from morrow.sources.folders import Folder, require_current_version, new_version
from tests.llm.support import (
    make_documents_df,
    enumerate_texts,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

SMALL_BLOCK_SETTINGS = BlockSettings(block_tokens=2000, lanes=16, steps=8)


@pytest.fixture(scope="module")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def byte_level(tokenizers) -> str:
    return str(tokenizers / queries.TOKENIZER_FILE)


def reference_token_ids(path: str, texts: list[str | None], end_id: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, end_id], "<u4").tobytes() for ids in encoded]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=200),
    st.integers(1, 7),
    st.integers(1, 7),
    st.data(),
)
def test_any_block_range_decodes_to_original_tokens(tokens, lanes, steps, data):
    counts = np.bincount(tokens) * np.array([10**12, *[1] * max(tokens)])
    coder = RansCoder(normalise_frequencies(counts), lanes, steps)
    start = data.draw(st.integers(0, len(tokens)))
    block = coder.encode(np.array(tokens))
    end = data.draw(st.integers(start, len(tokens)))
    assert coder.decode(block, len(tokens), 0, len(tokens)).tolist() == tokens
    assert coder.decode(block, len(tokens), start, end).tolist() == tokens[start:end]


def test_block_size_is_near_entropy_and_reference_decoder_recovers_tokens():
    tokens = np.random.default_rng(0).zipf(1.3, 30_000) % 500
    counts = np.bincount(tokens)
    frequencies = normalise_frequencies(counts).tolist()
    block = RansCoder(np.array(frequencies), lanes=4, steps=2000).encode(tokens)
    assert 8 * len(block.words) == pytest.approx(
        -np.log2(counts[tokens] / len(tokens)).sum(), rel=0.005
    )

    slots = [
        (token, offset)
        for token, frequency in enumerate(frequencies)
        for offset in range(frequency)
    ]
    states = np.frombuffer(block.states, "<u8")[:4].tolist()
    words = iter(np.frombuffer(block.words, "<u4").tolist())
    for index, expected in enumerate(tokens):
        quotient, slot = divmod(states[index % 4], len(slots))
        token, offset = slots[slot]
        state = frequencies[token] * quotient + offset
        states[index % 4] = state if state >= 2**31 else state << 32 | next(words)
        assert token == expected
    assert states == [2**31] * 4


def test_corruption_is_detected_and_other_segments_still_decode():
    tokens = np.random.default_rng(0).integers(0, 300, 1000)
    coder = RansCoder(normalise_frequencies(np.bincount(tokens)), lanes=4, steps=25)
    block = coder.encode(tokens)
    # Deliberately corrupt the first word.
    corrupt_block = block._replace(
        words=bytes([block.words[0] ^ 255]) + block.words[1:]
    )
    assert (
        coder.decode(corrupt_block, 1000, 100, 1000).tolist() == tokens[100:].tolist()
    )
    with pytest.raises(CorruptBlockError):
        coder.decode(corrupt_block, 1000, 0, 100)


def test_per_word_encoding_matches_full_text_encoding(byte_level):
    tokenizer_file = TokenizerFile.parse(Path(byte_level).read_text())
    encoder = TextEncoder(tokenizer_file, np.dtype("<u2"))
    reference_tokenizer = Tokenizer.from_file(byte_level)
    fragments = st.sampled_from(
        [*"  \n\n\t\r.,!?'s1aZé😀  \x1c\x85\x00-", "the", "'ll", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(fragments, max_size=25).map("".join), max_size=6))
    def assert_encodings_match(texts):
        actual = encoder.encode([text.encode() for text in texts]).to_pylist()
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == expected

    assert tokenizer_file.by_words
    assert_encodings_match()


def test_all_two_byte_characters_match_full_text_encoding(byte_level, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 500)
    encoder = TextEncoder(
        TokenizerFile.parse(Path(byte_level).read_text()), np.dtype("<u4")
    )
    texts = [
        f" the{char}re {char} a{char}  {char}s{char}\n"
        for char in map(chr, range(0x80, 0x800))
    ]
    for _ in range(2):
        actual = encoder.encode([text.encode() for text in texts]).to_pylist()
        assert [ids + bytes(4) for ids in actual] == reference_token_ids(
            byte_level, texts, 0
        )


def test_bpe_merge_does_not_cross_word_boundaries(byte_level):
    spec = json.loads(Tokenizer.from_file(byte_level).to_str())
    spec["model"]["vocab"]["aĠ"] = 60_000
    spec["model"]["merges"].insert(0, ["a", "Ġ"])
    tokenizer_json = json.dumps(spec)
    text = " sofa area idea"
    (actual,) = (
        TextEncoder(TokenizerFile.parse(tokenizer_json), np.dtype("<u2"))
        .encode([text.encode()])
        .to_pylist()
    )
    assert (
        np.frombuffer(actual, "<u2").tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text).ids
    )


def test_multi_word_tokens_disable_per_word_encoding(byte_level):
    spec = json.loads(Path(byte_level).read_text())
    spec["added_tokens"][0]["content"] = "end of text"
    assert not TokenizerFile.parse(json.dumps(spec)).by_words


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, out, tokenizers, name, end_id
):
    rows = make_edge_case_rows()
    path = str(tokenizers / name)
    documents_df = add_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "ids", F.lit("mine")
    )
    write_token_blocks(documents_df, out, path, end_id, BlockSettings(block_tokens=500))
    decoded_rows = sorted(read_token_blocks(out).collect(), key=lambda row: row.start)
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(path, [row[1] for row in rows], end_id),
    )
    assert Counter((row.doc_id, row.ids) for row in decoded_rows) == Counter(expected)
    assert [row.doc_id for row in decoded_rows] == [row[0] for row in rows]
    assert [row.start for row in decoded_rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in decoded_rows[:-1]),
    ]


def test_multiple_runs_form_contiguous_stream_and_support_range_reads(
    spark, tmp_path, byte_level
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [prose(n, n % 90) for n in range(400)]
    out = Folder(session, str(tmp_path))
    write_token_blocks(
        make_documents_df(session, enumerate_texts(texts)),
        out,
        byte_level,
        2,
        SMALL_BLOCK_SETTINGS,
    )
    token_ids = reference_token_ids(byte_level, texts, 2)
    token_counts = [len(ids) // 4 for ids in token_ids]
    expected = list(
        zip(range(400), [0, *accumulate(token_counts)], token_counts, token_ids)
    )
    assert len(require_current_version(out).facts["run_starts"]) == 9
    assert to_sorted_tuples(read_token_blocks(out)) == expected
    assert to_sorted_tuples(read_token_blocks(out, (117, 203))) == expected[117:204]
    assert to_sorted_tuples(read_token_blocks(out, (500, 600))) == []

    original_version = require_current_version(out)
    with new_version(out) as version:
        # Deliberately corrupt the blocks.
        corrupt_blocks_df = session.read.parquet(
            original_version.folder.path
        ).withColumn("words", F.substring("words", 5, 10**6))
        corrupt_blocks_df.write.parquet(version.folder.path)
        version.facts.update(original_version.facts)
    with pytest.raises(PythonException, match="is damaged"):
        read_token_blocks(out).collect()


def test_empty_input_produces_no_blocks(spark, out, byte_level):
    write_token_blocks(make_documents_df(spark, []), out, byte_level, 2)
    assert read_token_blocks(out).collect() == []


def test_token_output_query_matches_reference_tokenizer(spark, small_feeds, byte_level):
    doc_ids, texts = zip(
        *to_sorted_tuples(
            pq.read_table(f"{small_feeds}/documents.parquet"), "doc_id", "text"
        )
    )
    token_ids = reference_token_ids(byte_level, texts, 2)
    token_counts = [len(ids) // 4 for ids in token_ids]
    expected = list(
        zip(
            doc_ids,
            [0, *accumulate(token_counts)],
            token_counts,
            map(zlib.crc32, token_ids),
        )
    )
    assert to_sorted_tuples(queries.token_output(spark, small_feeds)) == expected
