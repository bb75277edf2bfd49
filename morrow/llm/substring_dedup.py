"""Remove repeated word sequences with per-shard FM-indexes."""

from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import pack_documents, text_bytes, unpack_documents
from morrow.llm.kernels.arrays import (
    mix64,
    offsets_to_segment_ids,
    window_codes,
    window_hashes,
)
from morrow.llm.kernels.fm_index import SEPARATOR, FmIndex
from morrow.llm.kernels.texts import Words
from morrow.llm.repeats import (
    SlidingWindows,
    locate_positions,
    build_passage_table,
    remove_spans,
    search_shards,
    build_repeated_spans,
    find_candidate_passages,
    with_spans,
)
from morrow.sources.tables import staging

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_words(
    documents: DataFrame, min_words: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``spans`` (the maximal
    removed ranges as ``start`` and ``end`` word offsets) and ``kept_text`` (the remaining words joined by spaces). All
    occurrences are removed, including overlapping ones and those within a single document. ``shard_bytes`` limits
    per-task memory and does not affect the result.

    Each shard builds an FM-index and queries it with its own passages; a matching statistic of at least ``min_words``
    indicates a duplicate. When identical sequences may be split across shards, each shard emits its distinct sequences
    for another indexing round, partitioned by a hash of the full sequence.

    Null texts have no words, and very long texts are searched in full. Ids are ignored, so duplicate rows count as
    repeated text. Empty input produces empty output.
    """
    windows = SlidingWindows(Words, min_words)

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, windows)

    with staging(documents.sparkSession) as materialize:
        passages, round_results = (
            find_candidate_passages(documents, windows, materialize),
            [],
        )
        while not round_results or not passages.isEmpty():
            round_results.append(
                materialize(search_shards(passages, search, shard_bytes))
            )
            passages = round_results[-1].filter(F.isnotnull("home"))
        annotated_df = with_spans(
            documents, reduce(DataFrame.unionByName, round_results)
        )

    @F.arrow_udf("n_words long, spans array<struct<start int, end int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            _remove_word_spans(text.as_py(), text_spans)
            for text, text_spans in zip(texts, spans.to_pylist())
        )
        return pa.array(
            rows,
            pa.struct(
                {"n_words": pa.int64(), "spans": _SPANS_ARROW_TYPE, "kept": pa.binary()}
            ),
            size=len(texts),
        )

    packed_df = pack_documents(
        annotated_df, cut=remove_spans_udf(text_bytes(), "spans")
    )
    result_col = F.col("cut")
    return unpack_documents(
        packed_df,
        spans=result_col["spans"],
        n_words=result_col["n_words"],
        kept_text=result_col["kept"].cast("string"),
    )


def _search_shard(shard: pa.Table, windows: SlidingWindows) -> pa.Table:
    """Return a shard's repeated spans, plus its distinct windows as new passages if it is a split of a skewed key."""
    words = Words(shard["text"].to_pylist())
    codes = words.codes()
    offsets = words.offsets + np.arange(len(words.offsets))
    stream = np.full(offsets[-1], SEPARATOR, np.int32)
    stream[np.arange(len(codes)) + offsets_to_segment_ids(words.offsets)] = codes + 1

    in_duplicate_text = np.repeat(shard["copies"].to_numpy() > 1, np.diff(offsets))
    index = FmIndex(
        np.concatenate([stream, stream[in_duplicate_text]]), cap=windows.size
    )
    # Every sequence matches itself in the index, so a duplicate needs at least two occurrences.
    is_repeated = index.matching_statistics(stream, occurrences=2) >= windows.size
    spans = build_repeated_spans(shard, offsets, is_repeated, windows)
    if shard["parts"][0].as_py() == 1:
        return spans
    return pa.concat_tables([spans, _distinct_windows(shard, words, codes, windows)])


def _distinct_windows(
    shard: pa.Table, words: Words, codes: np.ndarray, windows: SlidingWindows
) -> pa.Table:
    starts = np.flatnonzero(windows.inside(words.offsets))
    starts = np.sort(
        starts[
            np.unique(window_codes(codes, windows.size)[starts], return_index=True)[1]
        ]
    )
    keys, text_positions = locate_positions(shard, words.offsets, starts)
    return build_passage_table(
        key=keys,
        start=text_positions,
        end=text_positions + windows.size,
        copies=np.ones(len(starts), np.int64),
        home=mix64(window_hashes(words.hashes(), windows.size)[starts]).view(np.int64),
        text=[words.between(start, start + windows.size) for start in starts.tolist()],
    )


def _remove_word_spans(text: bytes, spans: list[dict] | None) -> dict:
    words = text.split()
    kept_segments, merged_spans = remove_spans(words, spans)
    return {
        "n_words": len(words),
        "spans": merged_spans,
        "kept": b" ".join(chain.from_iterable(kept_segments)),
    }
