"""Exact counts of the frequent phrases (n-grams) in a corpus, stored as one count transducer per prefix hash range.

A path is a language followed by the words of a phrase; the language-only path holds that language's total word count.
Paths are partitioned into equal ranges by a hash of their first three words. This spreads a hot language, word or
bigram across all ranges, while phrases that extend the same trigram share transducer states.

The number of ranges grows with the corpus, so words must not be stored again in every range. The most common words
are stored once, in a vocabulary shared by all transducers. The longest of a path's other words is its anchor: it
determines the leading hash bits, which co-locates that word's paths.

Each text shard builds one transducer per range, and each range's transducers are merged by summing their weights.
With many ranges, merging takes several rounds of increasingly fine ranges to avoid tiny transducers and oversized
tasks. Unigrams and bigrams are counted first. A longer phrase is then counted only if all its bigrams may be frequent
(Apriori pruning), which never drops a frequent phrase.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.kernels.arrays import mark_run_starts
from morrow.llm.kernels.texts import Words, iter_text_chunks
from morrow.llm.kernels.transducers import Paths, Transducer, union
from morrow.session import broadcast_if_small

Materializer = Callable[[DataFrame], DataFrame]

# The language plus three words.
PREFIX_LENGTH = 4
# The anchor word determines only this many hash bits, so its paths spread further as ranges get finer.
LEADING_BITS = 8
# Any word outside this many most common words makes up under 0.1% of the text, too little to skew a range.
COMMON_WORDS = 1024
# Longer words are never used as common words or anchors.
SHORT_WORD_BYTES = 64
# Common words are estimated from roughly this fraction of the text, sampled in excerpts of bounded size.
SAMPLED_SHARE, EXCERPT_BYTES = 0.01, 10_000
# Each merge round splits a range into at most 2 ** ROUND_BITS subranges.
ROUND_BITS = 8
# The Bloom filter uses at least 16 bits per frequent bigram, capped at 32 MB. Past the cap, false positives increase.
MAX_FILTER_BITS = 28
LOOKUPS_PER_TASK = 500_000

# Translation table that lowercases A-Z and maps every phrase delimiter to a newline.
_FOLDED = bytes(
    10 if byte in b".,;:!?\n\v\f\r" else byte for byte in range(256)
).lower()
_TRANSDUCERS = "range long, lane long, transducer binary"


@dataclass(frozen=True)
class PhraseCounts:
    """The staged ``transducers`` of all frequent paths. A path's ``range`` is the leading ``bits`` of its hash."""

    transducers: DataFrame
    bits: int
    common: pa.Array

    def paths(self) -> DataFrame:
        """Return every ``path`` as a binary array, with its ``count`` and prefix ``hash``."""
        common = self.common

        def decode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for blob in batch["transducer"]:
                    paths, counts = Transducer.from_bytes(
                        blob.as_py(), common
                    ).weighted_paths()
                    hashes = paths.prefix_hashes(PREFIX_LENGTH).view(np.int64)
                    yield pa.record_batch(
                        {"path": paths.to_lists(), "count": counts, "hash": hashes}
                    )

        return self.transducers.mapInArrow(
            decode_paths, "path array<binary>, count long, hash long"
        )

    def look_up(self, rows: DataFrame, path: str, stage: Materializer) -> DataFrame:
        """Add the ``count`` of each row's ``path``, or 0 if the path is not frequent.

        Rows are cogrouped with their range's transducers. Hot ranges are salted (``lane``), and their transducers
        are replicated across several tasks.
        """
        bits = self.bits
        common = self.common
        columns = rows.columns

        @F.arrow_udf("long")
        def range_udf(path_lists: pa.Array) -> pa.Array:
            return pa.array(
                _assign_hash_ranges(Paths.from_lists(path_lists), common, bits)
            )

        def append_counts(queries: pa.Table, transducers: pa.Table) -> pa.Table:
            paths = Paths.from_lists(queries[path].combine_chunks())
            counts = (
                Transducer.from_bytes(blob.as_py(), common).compose(paths)
                for blob in transducers["transducer"]
            )
            return queries.select(columns).append_column(
                "count", pa.array(sum(counts, np.zeros(len(queries), np.int64)))
            )

        queries = stage(
            rows.withColumns(
                {
                    "range": range_udf(path),
                    "draw": F.xxhash64(F.monotonically_increasing_id()),
                }
            )
        )
        salt_counts = broadcast_if_small(
            queries.groupBy("range").agg(
                F.ceil(F.count("*") / LOOKUPS_PER_TASK).alias("lanes")
            )
        )
        salted = queries.join(salt_counts, "range").select(
            *columns, "range", F.pmod("draw", "lanes").alias("lane")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
        replicated = self.transducers.join(salt_counts, "range").select(
            "range", "transducer", all_salts
        )
        cogrouped = salted.groupBy("range", "lane").cogroup(
            replicated.groupBy("range", "lane")
        )
        return cogrouped.applyInArrow(
            append_counts, queries.select(columns).schema.add("count", "long")
        )


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    shard_bytes: int,
    stage: Materializer,
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words, given the binary columns ``lang`` and ``text``.

    Each task holds the phrases of about ``shard_bytes`` of text at a time. Phrases below ``min_count`` are dropped
    only after the final merge.
    """
    total_bytes, common = _profile_corpus(texts, shard_bytes)
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    bits = (num_shards - 1).bit_length()
    count_paths = partial(
        _count_frequent_paths,
        texts,
        common=common,
        bits=bits,
        min_count=min_count,
        shard_bytes=shard_bytes,
    )
    short_counts = PhraseCounts(
        stage(count_paths(_Shard.words_and_pairs)), bits, common
    )
    if max_words <= 2:
        return short_counts
    bigram_filter = _build_bloom_filter(
        stage(short_counts.paths().filter(F.size("path") == 3).select("hash"))
    )
    long_transducers = stage(
        count_paths(
            partial(
                _Shard.longer_phrases,
                may_be_frequent=bigram_filter,
                max_words=max_words,
            )
        )
    )
    return PhraseCounts(short_counts.transducers.union(long_transducers), bits, common)


class _Shard:
    """A chunk of tokenized texts, with words and their languages dictionary-encoded as integer labels.

    ``goes_on`` marks the words that are followed by another word with no phrase boundary in between.
    """

    def __init__(self, langs: list[bytes], texts: list[bytes], common: pa.Array):
        words = _split_words(texts)
        reserved = pa.array([*common.to_pylist(), *langs], pa.large_binary())
        encoded = pa.concat_arrays([reserved, words.array()]).dictionary_encode()
        self.alphabet = encoded.dictionary.cast(pa.binary())
        _, self.text_langs, self.words = np.split(
            encoded.indices.to_numpy() + 1, [len(common), len(reserved)]
        )
        self.text_sizes = np.diff(words.offsets)
        self.langs = self.text_langs.repeat(self.text_sizes)
        boundaries = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        continues_phrase = np.ones(len(self.words) + 1, bool)
        continues_phrase[words.offsets] = continues_phrase[
            words.starts.searchsorted(boundaries)
        ] = False
        self.goes_on = continues_phrase[1:]

    def words_and_pairs(self) -> tuple[Paths, np.ndarray]:
        """Return weighted paths for each text's language (by word count), each unigram and each bigram occurrence."""
        unigram_keys, counts = np.unique(
            self.langs.astype(np.int64) << 32 | self.words, return_counts=True
        )
        languages = self.text_langs[None]
        unigrams = np.array([unigram_keys >> 32, unigram_keys & 0xFFFFFFFF], np.int32)
        bigrams = self._phrases(np.flatnonzero(self.goes_on), 2)
        weights = np.concatenate(
            [self.text_sizes, counts, np.ones(bigrams.shape[1], np.int64)]
        )
        return self._together([languages, unigrams, bigrams]), weights

    def longer_phrases(
        self, may_be_frequent: np.ndarray, max_words: int
    ) -> tuple[Paths, np.ndarray]:
        """Return each occurrence of a phrase of three or more words whose bigrams all pass the Bloom filter."""
        bigrams = Paths(self.alphabet, self._phrases(np.flatnonzero(self.goes_on), 2))
        bit_indices = bigrams.prefix_hashes(PREFIX_LENGTH).view(np.int64) & (
            64 * len(may_be_frequent) - 1
        )
        passes_filter = self.goes_on.copy()
        passes_filter[self.goes_on] = (
            may_be_frequent.take(bit_indices >> 6) >> (bit_indices & 63) & 1
        )
        starts, ngrams = np.flatnonzero(passes_filter), []
        for length in range(3, max_words + 1):
            starts = starts[passes_filter[starts + length - 2]]
            ngrams.append(self._phrases(starts, length))
        paths = self._together(ngrams)
        return paths, np.ones(paths.labels.shape[1], np.int64)

    def _phrases(self, starts: np.ndarray, length: int) -> np.ndarray:
        return np.array(
            [
                self.langs.take(starts),
                *(self.words[offset:].take(starts) for offset in range(length)),
            ]
        )

    def _together(self, label_arrays: list[np.ndarray]) -> Paths:
        padded = [
            np.pad(labels, ((0, len(label_arrays[-1]) - len(labels)), (0, 0)))
            for labels in label_arrays
        ]
        return Paths(self.alphabet, np.hstack(padded))


def _split_words(texts: list[bytes]) -> Words:
    return Words(texts, lambda data: data.translate(_FOLDED))


def _profile_corpus(texts: DataFrame, shard_bytes: int) -> tuple[int, pa.Array]:
    """Return the total text size in bytes and the most common words in a sample.

    Both affect partitioning only, never the counts. The size is aggregated under an empty-word sentinel so that a
    single scan computes both.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"word": [b""], "count": [batch["size"].sum(min_count=0).as_py()]}
            )
            for _, chunk in iter_text_chunks(batch["excerpt"].drop_null(), shard_bytes):
                words, counts = _split_words(chunk).array().value_counts().flatten()
                yield pa.record_batch(
                    {"word": words.cast(pa.binary()), "count": counts}
                )

    size = F.octet_length("text")
    is_sampled = F.rand(0) < SAMPLED_SHARE * F.greatest(size / EXCERPT_BYTES, F.lit(1))
    excerpt = F.when(is_sampled, F.substring("text", 1, EXCERPT_BYTES))
    counts = texts.select(size.alias("size"), excerpt.alias("excerpt")).mapInArrow(
        count_words, "word binary, count long"
    )
    repeated = counts.filter(
        (F.col("count") > 1) & (F.octet_length("word") <= SHORT_WORD_BYTES)
    )
    ranked = (
        repeated.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "word")
    )
    word_counts = {bytes(word): count for word, count in ranked.take(COMMON_WORDS + 1)}
    total_bytes = word_counts.pop(b"", 0)
    return total_bytes, pa.array(list(word_counts), pa.binary())


def _count_frequent_paths(
    texts: DataFrame,
    collect: Callable[[_Shard], tuple[Paths, np.ndarray]],
    common: pa.Array,
    bits: int,
    min_count: int,
    shard_bytes: int,
) -> DataFrame:
    """Count the paths that ``collect`` extracts from each shard and return one transducer of frequent paths per range.

    While ranges are still coarse, each one is salted (``lane``) and merged in several groups. The salt is derived
    from the input partition id, so a retried task sends each count to the same group as before.
    """
    num_rounds = max(math.ceil(bits / ROUND_BITS), 1)
    bits_per_round = [
        bits * round_number // num_rounds for round_number in range(1, num_rounds + 1)
    ]

    def build_transducers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, chunk in iter_text_chunks(batch["text"], shard_bytes):
                weighted_paths = collect(
                    _Shard(
                        batch["lang"].slice(offset, len(chunk)).to_pylist(),
                        chunk,
                        common,
                    )
                )
                yield from _build_range_transducers(
                    *weighted_paths, common, bits_per_round[0], batch["lane"][0].as_py()
                ).to_batches()

    def make_merge_fn(
        current_bits: int, next_bits: int
    ) -> Callable[[pa.Table], pa.Table]:
        def merge_group(group: pa.Table) -> pa.Table:
            merged = union(
                [
                    Transducer.from_bytes(blob.as_py(), common)
                    for blob in group["transducer"]
                ]
            )
            if current_bits < bits:
                return _build_range_transducers(
                    *merged, common, next_bits, group["lane"][0].as_py()
                )
            frequent = Transducer.build(*merged, min_count, len(common))
            return group.select(["range", "lane"])[:1].append_column(
                "transducer", pa.array([frequent.to_bytes()])
            )

        return merge_group

    transducers = texts.withColumn("lane", F.spark_partition_id()).mapInArrow(
        build_transducers, _TRANSDUCERS
    )
    for current_bits, next_bits in zip(bits_per_round, [*bits_per_round[1:], bits]):
        grouped = transducers.withColumn(
            "lane", F.col("lane") % (1 << bits - current_bits)
        ).groupBy("range", "lane")
        transducers = grouped.applyInArrow(
            make_merge_fn(current_bits, next_bits), _TRANSDUCERS
        )
    return transducers


def _select_anchor_labels(paths: Paths, common: pa.Array) -> np.ndarray:
    """Return the label of each path's longest prefix word that is neither common nor too long, or 0 if none is."""
    lengths = pc.binary_length(paths.alphabet).to_numpy()
    is_eligible = (lengths <= SHORT_WORD_BYTES) & ~pc.is_in(
        paths.alphabet, common
    ).to_numpy(zero_copy_only=False)
    lengths = np.append(0, lengths * is_eligible).astype(np.uint8)
    anchors = np.zeros(paths.labels.shape[1], np.int32)
    for labels in paths.labels[1:PREFIX_LENGTH]:
        anchors = np.where(
            lengths.take(labels) > lengths.take(anchors), labels, anchors
        )
    return anchors


def _assign_hash_ranges(paths: Paths, common: pa.Array, bits: int) -> np.ndarray:
    hashes = paths.prefix_hashes(PREFIX_LENGTH)
    anchors = _select_anchor_labels(paths, common)
    words = Paths(paths.alphabet, np.arange(len(paths.alphabet) + 1)[None])
    hashes >>= (anchors > 0) * np.uint8(LEADING_BITS)
    hashes ^= words.prefix_hashes(1)[anchors]
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _build_range_transducers(
    paths: Paths, weights: np.ndarray, common: pa.Array, bits: int, lane: int
) -> pa.Table:
    """Build one transducer per non-empty hash range, as a table with the ``_TRANSDUCERS`` schema.

    The alphabet of ``paths`` must start with ``common``.
    """
    ranges = _assign_hash_ranges(paths, common, bits)
    build = partial(Transducer.build, shared=len(common))
    order = ranges.astype(np.min_scalar_type(1 << bits)).argsort(kind="stable")
    range_starts = np.flatnonzero(mark_run_starts(ranges.take(order)))
    blobs = [
        build(
            paths._replace(labels=paths.labels.take(indices, axis=1)),
            weights.take(indices),
        ).to_bytes()
        for indices in np.split(order, range_starts)[1:]
    ]
    salts = np.full(len(blobs), lane, np.int64)
    return pa.table(
        {
            "range": ranges[order[range_starts]],
            "lane": salts,
            "transducer": pa.array(blobs, pa.binary()),
        }
    )


def _build_bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter, packed into 64-bit words and indexed by the low bits of each ``hash``."""
    bits = min(max(hashes.count().bit_length() + 4, 6), MAX_FILTER_BITS)
    bit_indices = hashes.select(
        F.col("hash").bitwiseAND((1 << bits) - 1).alias("place")
    )
    bitmasks = (
        bit_indices.groupBy(F.shiftright("place", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(1 << bits - 6, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset
