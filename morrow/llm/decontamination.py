"""Find the documents that contain a benchmark item, verbatim or lightly edited."""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.llm.documents import (
    pack_documents,
    text_bytes,
    text_key,
    unpack_documents,
    join_results,
)
from morrow.llm.kernels.simhash import (
    FINGERPRINT_BLOCKS,
    BenchmarkIndex,
    block_flip_masks,
)
from morrow.llm.kernels.texts import map_chunks
from morrow.session import checkpoint

# Large enough that each index table is read many times while it is in the CPU cache.
CHUNK_BYTES = 1 << 20

_LEAKS_TYPE = "array<struct<item_id long, similarity double, first_word int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int32()}
    )
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A text window is a leak if its weighted similarity to an item, over shingles of ``shingle_words`` words, is at
    least ``threshold``. A few edits push a short item below any useful threshold, so a window is also a leak if its
    word-level edit distance (substitutions, insertions and deletions) is at most ``edit_share`` of the item's length.
    This limit is rounded up, but capped so that the edits cannot change every shingle: by default, one edit is
    allowed from 6 words, two from 9 and three from 12.

    Only positions where a window's 64-bit fingerprint is within Hamming distance ``radius`` of the item's are checked.
    Verbatim copies always qualify; for edited copies, recall improves as the share of changed words falls. Lookups per
    window grow with the number of items, 5 times as fast at radius 15 as at 11 and 41 times as fast as at 7. The
    index sent to each task is limited to about ``index_bytes``; a larger benchmark is searched in multiple passes.
    """

    threshold: float = 0.6
    shingle_words: int = 3
    radius: int = 15
    index_bytes: int = 1 << 26
    edit_share: float = 0.2

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.radius < 64
            and min(self.shingle_words, self.index_bytes) > 0
        ):
            raise ValueError(
                f"need a threshold in (0, 1], a radius from 0 to 63 and positive sizes, got {self}"
            )
        if not 0 <= self.edit_share < 1:
            raise ValueError(f"need a share of edits in [0, 1), got {self}")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, best ``similarity`` and ``first_word`` of each benchmark item in the document.

    Case and punctuation are ignored. Windows of roughly the items' lengths slide over the full text one word at a
    time. Where a window's SimHash is close to an item's, the surrounding text is verified by an exact comparison at
    the item's length. Documents are not shuffled unless the benchmark needs multiple passes.

    Null and empty texts never match, in either documents or items. A very short item matches wherever its words
    occur. If there are several verbatim copies, the first is reported. Ids may be null or duplicated, and empty input
    gives empty output.
    """
    # Estimated size per item: text, word boundaries and shingles, plus two fingerprints replicated in each block table.
    item_bytes = (
        12 * F.octet_length(text_bytes())
        + 2 * FINGERPRINT_BLOCKS * len(block_flip_masks(settings.radius)) * 4
    )
    num_passes = math.ceil(
        (benchmark.agg(F.sum(item_bytes)).first()[0] or 1) / settings.index_bytes
    )
    if num_passes == 1:
        return documents.withColumn(
            "leaks", _match_benchmark_items(benchmark, settings)
        )

    def search_bucket(bucket: int) -> DataFrame:
        items = benchmark.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == bucket
        )
        return checkpoint(
            documents.select(
                text_key().alias("key"),
                F.explode(_match_benchmark_items(items, settings)).alias("leak"),
            )
        )

    leaks = reduce(DataFrame.union, map(search_bucket, range(num_passes)))
    leaks_by_text = checkpoint(
        leaks.groupBy("key").agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    with_leaks = join_results(documents, text_key(), leaks_by_text)
    return with_leaks.withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(_LEAKS_TYPE))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak and return the rest unchanged."""
    with_leaks = find_leaks(
        pack_documents(documents, text=F.col("text")), benchmark, settings
    )
    return unpack_documents(with_leaks.filter(F.size("leaks") == 0))


def _match_benchmark_items(items: DataFrame, settings: LeakSettings) -> Column:
    """Return a column of the leaks found in each text. ``items`` must fit in a single index."""
    items = (
        items.select(F.col("item_id").cast("long"), text_bytes().alias("text"))
        .distinct()
        .toArrow()
    )
    item_ids = items["item_id"].to_pylist()
    item_texts = items["text"].to_pylist()
    index = BenchmarkIndex(
        item_texts,
        settings.radius,
        settings.shingle_words,
        settings.threshold,
        settings.edit_share,
    )

    def search_chunk(texts: list[bytes]) -> pa.Array:
        leaks = [
            [(item_ids[i], *best_match) for i, best_match in matches.items()]
            for matches in index.matches(texts)
        ]
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    @F.arrow_udf(_LEAKS_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, search_chunk, CHUNK_BYTES)

    return F.sort_array(F.array_distinct(search(text_bytes())))
