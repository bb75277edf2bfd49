"""Shard a corpus for substring indexing, co-locating identical windows without sending every document to every shard.

A window's anchor is the minimum hash of its half-length subwindows, so identical windows have the same anchor
(winnowing; Schleimer, Wilkerson and Aiken, 2003). A window with a unique anchor cannot be a duplicate and is not
indexed. All other windows are routed by their anchor's partition key, ``home``, which identifies one of the text blocks
containing that anchor. Adjacent anchors in a repeated passage usually share a partition key, so the passage is shuffled
as a single row. Hashes are only used for routing: the index detects duplicates by comparing the actual text.

A skewed key that exceeds the shard size, such as boilerplate found in a third of all documents, is split across
multiple shards. Each of those shards emits its distinct windows for cross-shard comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import text_bytes, text_key, join_results
from morrow.llm.kernels.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
    window_hashes,
    sliding_min,
)
from morrow.llm.kernels.texts import ByteSequences, Words, iter_text_chunks
from morrow.session import checkpoint

# Passage length limit, in multiples of the window size, so very long documents are distributed across many shards.
WINDOWS_PER_BLOCK = 32

# A passage is the symbol range ``start`` to ``end`` of the text ``key``, which occurs ``copies`` times in the corpus.
# Search results share this schema: ``home`` is null for repeated spans and set for rows needing cross-shard comparison.
PASSAGE_SCHEMA = "key binary, start int, end int, copies long, home long, text binary"
_PASSAGE_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "start": "int32",
        "end": "int32",
        "copies": "int64",
        "home": "int64",
        "text": pa.binary(),
    }
)


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``size`` consecutive ``symbols`` (bytes or words) over a text."""

    symbols: type[ByteSequences] | type[Words]
    size: int

    def __post_init__(self):
        if self.size < 2:
            raise ValueError(f"a window needs at least two symbols, got {self.size}")

    @property
    def block(self) -> int:
        """The maximum number of window start positions per passage."""
        return WINDOWS_PER_BLOCK * self.size

    def inside(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a full window starts, for texts delimited by ``offsets``."""
        lengths = np.diff(offsets)
        window_counts = np.maximum(lengths - self.size + 1, 0)
        return np.repeat(
            np.tile([True, False], len(window_counts)),
            np.column_stack([window_counts, lengths - window_counts]).ravel(),
        )


def find_candidate_passages(
    documents: DataFrame, windows: SlidingWindows, materialize: Callable[..., DataFrame]
) -> DataFrame:
    """Return ``PASSAGE_SCHEMA`` rows covering each potentially repeated window of each distinct text exactly once."""
    texts_df = documents.select(text_key().alias("key"), text_bytes().alias("text"))
    texts_df = texts_df.filter(F.octet_length("text") >= windows.size)
    anchors_df = materialize(
        texts_df.mapInArrow(
            lambda batches: _find_anchors(batches, windows),
            "key binary, start int, end int, anchor long",
        )
    )
    block_hash = F.xxhash64("key", F.floor(F.col("start") / windows.block))
    routing_df = anchors_df.groupBy("anchor").agg(
        F.count("*").alias("runs"), F.min(block_hash).alias("home")
    )
    routing_df = materialize(routing_df.filter(F.col("runs") > 1).drop("runs"))
    runs = F.array_sort(F.collect_set(F.struct("start", "end", "home"))).alias("runs")
    candidates_df = anchors_df.join(routing_df, "anchor").groupBy("key").agg(runs)
    distinct_texts_df = texts_df.groupBy("key").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    return materialize(
        distinct_texts_df.join(materialize(candidates_df), "key").mapInArrow(
            lambda batches: _extract_passages(batches, windows), PASSAGE_SCHEMA
        )
    )


def search_shards(
    passages: DataFrame, search_fn: Callable[[pa.Table], pa.Table], shard_bytes: int
) -> DataFrame:
    """Partition passages by ``home`` into shards of about ``shard_bytes`` and apply ``search_fn`` to each shard.

    If a shard's ``parts`` column is 1, it holds all passages for its keys. Otherwise it is one of ``parts`` splits of
    a single skewed key.
    """
    total_bytes = F.sum(F.octet_length("text"))
    # Keep several passages per split, however large, or later rounds would never reduce the number of passages.
    num_splits = F.least(F.ceil(total_bytes / shard_bytes), F.ceil(F.count("*") / 4))
    key_stats_df = checkpoint(
        passages.groupBy("home").agg(
            total_bytes.alias("size"), num_splits.alias("parts")
        )
    )
    num_shards = math.ceil(
        (key_stats_df.filter(F.col("parts") == 1).agg(F.sum("size")).first()[0] or 1)
        / shard_bytes
    )
    skewed_keys_df = key_stats_df.filter(F.col("parts") > 1).drop("size")
    sharded_df = passages.join(skewed_keys_df, "home", "left").fillna(1, "parts")
    salted_key = F.xxhash64("home", F.pmod(F.xxhash64("key", "start"), "parts"))
    sharded_df = sharded_df.withColumn(
        "shard",
        F.when(F.col("parts") > 1, salted_key).otherwise(
            F.pmod("home", F.lit(num_shards))
        ),
    )
    return sharded_df.groupBy("shard", "parts").applyInArrow(search_fn, PASSAGE_SCHEMA)


def build_passage_table(**columns) -> pa.Table:
    """Build an Arrow table matching ``PASSAGE_SCHEMA``, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {
            field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _PASSAGE_ARROW_SCHEMA
        },
        _PASSAGE_ARROW_SCHEMA,
    )


def build_repeated_spans(
    shard: pa.Table,
    offsets: np.ndarray,
    is_repeated: np.ndarray,
    windows: SlidingWindows,
) -> pa.Table:
    """Return the spans covered by the windows flagged in ``is_repeated``, given the shard's passage ``offsets``."""
    run_starts, run_ends = find_true_runs(is_repeated)
    keys, span_starts = locate_positions(shard, offsets, run_starts)
    return build_passage_table(
        key=keys,
        start=span_starts,
        end=span_starts + run_ends - run_starts + windows.size - 1,
    )


def locate_positions(
    shard: pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Map shard-relative ``positions`` to their text keys and their offsets within those texts."""
    passage_idx = np.searchsorted(offsets, positions, "right") - 1
    return (
        shard["key"].take(passage_idx),
        shard["start"].to_numpy()[passage_idx] + positions - offsets[passage_idx],
    )


def with_spans(documents: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add ``spans``, a sorted array of each document's repeated ``start``/``end`` ranges from ``results_df``."""
    spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_df = checkpoint(results_df.filter(F.isnull("home")).groupBy("key").agg(spans))
    return join_results(documents, text_key(), spans_df)


def remove_spans[T: (bytes, list)](
    symbols: T, spans: list[dict] | None
) -> tuple[list[T], list[dict]]:
    """Merge overlapping or adjacent sorted ``spans``; return the remaining ``symbols`` slices and the merged spans."""
    merged_spans = []
    for span in spans or []:
        if merged_spans and span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(span)
    starts = [0, *(span["end"] for span in merged_spans)]
    ends = [*(span["start"] for span in merged_spans), len(symbols)]
    return [symbols[start:end] for start, end in zip(starts, ends)], merged_spans


def _find_anchors(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindows
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor_runs = [
            _find_anchor_runs(windows.symbols(texts), windows, first_row)
            for first_row, texts in iter_text_chunks(batch["text"])
        ]
        if anchor_runs:
            row_idx, start, end, anchor = map(np.concatenate, zip(*anchor_runs))
            columns = [
                batch["key"].take(row_idx),
                start.astype(np.int32),
                end.astype(np.int32),
                anchor.view(np.int64),
            ]
            yield pa.record_batch(columns, ["key", "start", "end", "anchor"])


def _find_anchor_runs(
    symbols: ByteSequences | Words, windows: SlidingWindows, first_row: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end and anchor of each run of consecutive windows that share an anchor.

    In periodic text like "abab...", a run spans multiple occurrences of its anchor and may contain duplicates of its
    own windows, so it is emitted twice.
    """
    half_size = (windows.size + 1) // 2
    half_hashes = window_hashes(symbols.hashes(), half_size)
    anchors = sliding_min(half_hashes, windows.size - half_size + 1)
    text_starts = symbols.offsets[:-1]
    window_counts = np.maximum(np.diff(symbols.offsets) - windows.size + 1, 0)
    block_counts = -(-window_counts // windows.block)
    is_boundary = np.append(mark_run_starts(anchors), np.ones(windows.size, bool))
    is_boundary[
        np.repeat(text_starts, block_counts)
        + windows.block * concat_ranges(np.zeros_like(block_counts), block_counts)
    ] = True
    is_boundary[text_starts + window_counts] = True

    boundaries = np.flatnonzero(is_boundary)
    recurring_positions = np.flatnonzero(
        (half_hashes[: len(anchors)] == anchors) & ~is_boundary[1 : len(anchors) + 1]
    )
    run_idx = np.append(
        np.arange(len(boundaries) - 1),
        np.unique(np.searchsorted(boundaries, recurring_positions, "right") - 1),
    )
    row_idx = np.searchsorted(text_starts, boundaries[run_idx], "right") - 1
    start = boundaries[run_idx] - text_starts[row_idx]
    end = boundaries[run_idx + 1] - text_starts[row_idx]
    is_valid = start < window_counts[row_idx]
    return (
        first_row + row_idx[is_valid],
        start[is_valid],
        end[is_valid],
        anchors[boundaries[run_idx[is_valid]]],
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindows
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent candidate runs that share a partition key and extract them as passages."""
    for batch in batches:
        passage_tables = []
        for first_row, texts in iter_text_chunks(batch["text"]):
            chunk, symbols = batch.slice(first_row, len(texts)), windows.symbols(texts)
            row_idx = offsets_to_segment_ids(
                lengths_to_offsets(chunk["runs"].value_lengths().to_numpy())
            )
            start, end, partition_key = (
                field.to_numpy() for field in chunk["runs"].flatten().flatten()
            )
            is_passage_start = (
                mark_run_starts(row_idx)
                | mark_run_starts(partition_key)
                | (start % windows.block == 0)
                | (start != np.roll(end, 1))
            )
            row_idx, start, end, partition_key = (
                row_idx[is_passage_start],
                start[is_passage_start],
                end[np.roll(is_passage_start, -1)] + windows.size - 1,
                partition_key[is_passage_start],
            )
            text_starts = symbols.offsets[row_idx]
            text = [
                symbols.between(*span)
                for span in zip(
                    (text_starts + start).tolist(), (text_starts + end).tolist()
                )
            ]
            key = chunk["key"].take(row_idx)
            copies = chunk["copies"].take(row_idx)
            passage_tables.append(
                build_passage_table(
                    key=key,
                    start=start,
                    end=end,
                    copies=copies,
                    home=partition_key,
                    text=text,
                )
            )
        if passage_tables:
            yield from pa.concat_tables(passage_tables).combine_chunks().to_batches()
