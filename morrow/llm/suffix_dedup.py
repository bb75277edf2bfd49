"""Remove repeated byte strings with per-shard suffix arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import KEY_BYTES, pack_documents, text_bytes, unpack_documents
from morrow.llm.kernels.arrays import mark_run_starts, mix64, window_hashes
from morrow.llm.kernels.suffix_array import (
    REPORTED,
    build_lcp_array,
    merge_runs,
    run_entry_dtype,
    build_suffix_array,
)
from morrow.llm.kernels.texts import ByteSequences
from morrow.llm.repeats import (
    PASSAGE_SCHEMA,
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

# Merge buckets per shard of a skewed key. Several are needed because each run entry stores its window's full bytes.
MERGES_PER_SHARD = 4

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``spans`` (the maximal removed ranges as ``start`` and ``end`` UTF-8 byte offsets) and ``kept_bytes`` (the
    remaining bytes). ``kept_bytes`` is binary because a span may end inside a multibyte character. All occurrences are
    removed, including overlapping ones and those within a single document; matches never cross document boundaries.
    ``shard_bytes`` limits per-task memory and does not affect the result.

    Each shard builds a suffix array and finds duplicates using the longest common prefix (LCP) array. When identical
    substrings may be split across shards, those shards' sorted runs are merged using binary search.

    Null texts are treated as empty, and very long texts are searched in full. Ids are ignored, so duplicate rows count
    as repeated text. Empty input produces empty output.
    """
    windows = SlidingWindows(ByteSequences, min_bytes)

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, windows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_shards(batches, windows)

    with staging(documents.sparkSession) as materialize:
        results_df = materialize(
            search_shards(
                find_candidate_passages(documents, windows, materialize),
                search,
                shard_bytes,
            )
        )
        runs_df = results_df.filter(F.isnotnull("home")).select("home", "text")
        annotated_df = with_spans(
            documents,
            results_df.unionByName(
                runs_df.groupBy("home").applyInArrow(merge, PASSAGE_SCHEMA)
            ),
        )

    @F.arrow_udf("spans array<struct<start int, end int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            remove_spans(text.as_py(), text_spans)
            for text, text_spans in zip(texts, spans.to_pylist())
        )
        rows = (
            {"spans": merged_spans, "kept": b"".join(kept_segments)}
            for kept_segments, merged_spans in results
        )
        return pa.array(
            rows,
            pa.struct({"spans": _SPANS_ARROW_TYPE, "kept": pa.binary()}),
            size=len(texts),
        )

    packed_df = pack_documents(
        annotated_df, cut=remove_spans_udf(text_bytes(), "spans")
    )
    return unpack_documents(
        packed_df, spans=F.col("cut.spans"), kept_bytes=F.col("cut.kept")
    )


def _search_shard(shard: pa.Table, windows: SlidingWindows) -> pa.Table:
    """Return a shard's repeated spans, plus its distinct windows as sorted runs if it is a split of a skewed key."""
    text = ByteSequences(shard["text"].to_pylist())
    symbols = np.frombuffer(text.data, np.uint8)
    suffix_array = build_suffix_array(symbols, depth=windows.size)
    # Adjacent suffixes whose common prefix covers a full window get the same group id.
    group_ids = np.cumsum(
        build_lcp_array(symbols, suffix_array, windows.size) < windows.size,
        dtype=np.int32,
    )
    valid_ranks = np.flatnonzero(windows.inside(text.offsets).take(suffix_array))
    starts = suffix_array.take(valid_ranks)
    is_first = mark_run_starts(group_ids.take(valid_ranks))

    is_repeated = windows.inside(text.offsets) & np.repeat(
        shard["copies"].to_numpy() > 1, np.diff(text.offsets)
    )
    is_repeated[starts[~(is_first & np.roll(is_first, -1))]] = True
    spans = build_repeated_spans(shard, text.offsets, is_repeated, windows)
    if shard["parts"][0].as_py() == 1:
        return spans
    return pa.concat_tables(
        [spans, _build_sorted_runs(shard, text, starts[is_first], is_repeated, windows)]
    )


def _build_sorted_runs(
    shard: pa.Table,
    text: ByteSequences,
    starts: np.ndarray,
    is_repeated: np.ndarray,
    windows: SlidingWindows,
) -> pa.Table:
    """Hash-partition suffix-sorted windows into their key's merge buckets, preserving sort order within each run."""
    bucket_ids = mix64(window_hashes(text.hashes(), windows.size)[starts]) % (
        MERGES_PER_SHARD * shard["parts"][0].as_py()
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    starts = starts[bucket_order]
    bucket_ids = bucket_ids[bucket_order].view(np.int64)
    keys, text_positions = locate_positions(shard, text.offsets, starts)

    entries = np.empty(len(starts), run_entry_dtype(windows.size, KEY_BYTES))
    window_bytes = sliding_window_view(
        np.frombuffer(text.data, np.uint8), windows.size
    )[starts]
    entries["window"] = window_bytes.view(entries.dtype["window"])[:, 0]
    entries["key"] = np.frombuffer(
        keys.combine_chunks().buffers()[2], entries.dtype["key"], len(starts)
    )
    entries["start"] = np.where(is_repeated[starts], REPORTED, text_positions)
    bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids))
    runs = [run.tobytes() for run in np.split(entries, bucket_starts[1:])]
    return build_passage_table(
        home=bucket_ids[bucket_starts] ^ shard["home"][0].as_py(), text=runs
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindows
) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs and yield the spans of windows that occur in more than one shard."""
    entry_dtype = run_entry_dtype(windows.size, KEY_BYTES)
    runs = (
        np.frombuffer(run.as_buffer(), entry_dtype)
        for batch in batches
        for run in batch["text"]
    )
    keys, starts = [], []
    for duplicates in merge_runs(runs):
        keys += duplicates["key"].tolist()
        starts += duplicates["start"].tolist()
    yield from build_passage_table(
        key=keys, start=starts, end=[start + windows.size for start in starts]
    ).to_batches()
