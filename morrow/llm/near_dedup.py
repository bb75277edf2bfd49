"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each distinct text is indexed under every (coordinate, value) pair of its signature. With pairs sorted by ascending
frequency, two signatures with enough matches must share one of their first few pairs, so only that prefix is joined
(prefix filtering). Each posting list maps to a bucket (the ``home`` column) identified by its smallest node id.
Near-duplicates share most posting lists and therefore land in one or two buckets. Within a bucket, a task counts
signature collisions and verifies candidates on their full shingle sets. Tasks emit spanning edges, never all pairs.

A bucket too large for one task is hash-partitioned into tiles in two different ways, which connects a large cluster
of near-duplicates in linear work. If it still holds several groups, as with pages built from one template, its texts
are reassigned to much smaller buckets by their rarest shingles. Texts outside such a bucket's largest group are then
compared with the rest of the bucket, tile by tile, so no edge is missed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.llm.components import connected_components
from morrow.llm.digest_filter import DigestBloomFilter
from morrow.llm.documents import (
    select_kept_documents,
    row_key,
    text_bytes,
    text_key,
    unpack_documents,
)
from morrow.llm.kernels.arrays import regroup_batches, to_list_array, mix64
from morrow.llm.kernels.minhash import (
    PartnerFinder,
    PostingLists,
    ShingleSets,
    merge_linked_groups,
    shingle_hashes,
    compute_signatures,
)
from morrow.llm.kernels.texts import map_chunks
from morrow.llm.salting import join_salted
from morrow.session import checkpoint
from morrow.sources.tables import staging

Materializer = Callable[[DataFrame], DataFrame]

# Unrelated texts rarely collide on a signature value that covers this many words.
SELECTIVE_WORDS = 5
# Added to each text's shingle count when sizing tiles, which caps the number of short texts per tile.
TEXT_OVERHEAD = 2048
CLUSTERS_PER_BATCH = 1000


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.
    ``miss_rate`` bounds the false negative rate for a pair exactly at the threshold; more similar pairs are missed far
    less often. ``tile_shingles`` limits memory per task and does not affect the result.

    In a large corpus no two-word shingle is rare, so every posting list would grow with the corpus. For short
    shingles, each coordinate therefore combines several MinHash values (super-shingles; Broder et al., 1997).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    tile_shingles: int = 400_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.coordinates, self.tile_shingles) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold must lie in (0, 1], got {self}"
            )
        if not 0 < self.matches <= self.coordinates:
            raise ValueError(
                f"so few coordinates cannot keep that miss rate, got {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons against it are exact."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def minima(self) -> int:
        """The number of MinHash values combined into each signature coordinate."""
        return math.ceil(SELECTIVE_WORDS / self.shingle_words)

    @property
    def matches(self) -> int:
        """The number of matching coordinates required of a candidate pair: the highest that ``miss_rate`` allows."""
        n = self.coordinates
        p = self.threshold**self.minima
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def find_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true where ``doc_id``
    equals it. Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a
    single shingle of all its words.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated. Null ids sort
    last, and duplicate rows match each other and get identical results. Empty input produces empty output.
    """
    return _mark_duplicates(documents, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component.

    Rows are returned unchanged, and only one is kept per component even if that id is duplicated.
    """
    marked = _mark_duplicates(documents, settings).withColumn(
        "kept", F.col("kept") & F.col("leads")
    )
    return unpack_documents(select_kept_documents(documents, marked))


def _mark_duplicates(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    with staging(documents.sparkSession) as stage:
        texts = stage(_compute_text_signatures(documents, settings))
        components = _find_components(documents, texts, settings, stage)
        grouped = stage(_with_group(texts.drop("signature"), components))
        sort_key = F.struct(F.isnull("first_id").alias("last"), "first_id", "key")
        representatives = stage(
            grouped.groupBy("group").agg(F.min(sort_key).alias("leader"))
        )
        results = checkpoint(
            join_salted(grouped, representatives, ["group"]).select(
                "key", "n_shingles", "leader"
            )
        )

    df = documents.select("doc_id", row_key().alias("row_key"), text_key().alias("key"))
    df = join_salted(df, results, ["key"], "left")
    component_id = F.when(F.isnull("leader"), F.col("doc_id")).otherwise(
        F.col("leader.first_id")
    )
    is_canonical = F.isnull("leader") | (F.col("leader.key") == F.col("key"))
    new_cols = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("doc_id")),
        "leads": is_canonical,
    }
    return df.withColumns(new_cols).fillna(0, "n_shingles")


def _compute_text_signatures(
    documents: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compute the MinHash signature of each distinct text that contains words.

    Returns ``key``, ``first_id``, ``n_shingles``, ``signature`` and a compact surrogate id, ``node``.
    """

    def minhash_chunk(texts: list[bytes]) -> pa.Array:
        sizes, values = compute_signatures(
            texts, settings.shingle_words, settings.coordinates, settings.minima
        )
        signatures = to_list_array(
            values.ravel(), np.arange(len(texts) + 1) * settings.coordinates
        )
        return pa.StructArray.from_arrays(
            [sizes, signatures], ["n_shingles", "signature"]
        )

    @F.arrow_udf("n_shingles long, signature array<long>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, minhash_chunk)

    hashed = documents.select(
        "doc_id", text_key().alias("key"), minhash_udf(text_bytes()).alias("signed")
    )
    texts = hashed.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("signed").alias("signed")
    )
    texts = texts.select(
        F.monotonically_increasing_id().alias("node"), "key", "first_id", "signed.*"
    )
    return texts.filter(F.col("n_shingles") > 0)


def _find_components(
    documents: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
    stage: Materializer,
) -> DataFrame:
    candidates = stage(
        _fetch_candidate_texts(
            documents, texts, stage(_assign_prefix_buckets(texts, settings, stage))
        )
    )
    weight = (F.col("n_shingles") + TEXT_OVERHEAD).alias("weight")
    members = candidates.select(
        "node", weight, "signature", F.explode("homes").alias("home")
    )
    buckets = members.groupBy("home").agg(
        _num_blocks(F.sum("weight"), settings).alias("blocks")
    )
    oversized = stage(buckets.filter(F.col("blocks") > 1))

    components = connected_components(
        _links(_build_initial_tiles(members, oversized), candidates, settings), stage
    )
    grouped = stage(
        _with_group(
            join_salted(members.drop("signature"), oversized, ["home"], "semi"),
            components,
        )
    )
    unresolved = join_salted(
        grouped, _find_multi_group_buckets(grouped, settings), ["home"], "semi"
    )
    unresolved = stage(unresolved.select("node", "group").distinct())
    if unresolved.isEmpty():
        return components
    grouped = stage(
        _assign_rare_shingle_buckets(
            candidates.join(unresolved, "node"), settings, stage
        ).select("*", weight)
    )
    multi_group_buckets = stage(_find_multi_group_buckets(grouped, settings))
    if multi_group_buckets.isEmpty():
        return components
    tiles = _build_remaining_tiles(grouped, multi_group_buckets).join(
        candidates.select("node", "signature"), "node"
    )
    return connected_components(
        _links(tiles, candidates, settings).union(components), stage
    )


def _fetch_candidate_texts(
    documents: DataFrame, texts: DataFrame, node_buckets: DataFrame
) -> DataFrame:
    """Join each bucketed node to the ``text`` of its first document.

    A Bloom filter keeps most other texts out of the shuffle.
    """
    bucketed = node_buckets.join(texts, "node")
    first_id_filter = DigestBloomFilter(
        bucketed.select(F.xxhash64("first_id").alias("digest"))
    )
    prefiltered = first_id_filter.passing(
        documents.select("text", F.xxhash64("doc_id").alias("digest"))
    )
    distinct_texts = prefiltered.groupBy(text_key().alias("key")).agg(
        F.first(text_bytes()).alias("text")
    )
    return bucketed.join(distinct_texts, "key").select(
        "node", "n_shingles", "homes", "signature", "text"
    )


def _assign_prefix_buckets(
    texts: DataFrame, settings: NearDedupSettings, stage: Materializer
) -> DataFrame:
    """Return the buckets (``homes``) of the posting lists in each ``node``'s prefix.

    Nodes whose prefix shares no posting list with another text are dropped.
    """
    postings = texts.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"), F.min("node").alias("home")
    )
    shared = join_salted(
        postings, stage(list_stats.filter(F.col("length") > 1)), ["list"]
    )
    rarest_first = shared.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("length", "home"))).alias("lists")
    )
    # The prefix excludes the ``matches`` - 1 longest posting lists.
    prefix_length = F.size("lists") - settings.matches + 1
    buckets = F.array_distinct(F.slice("lists.home", 1, prefix_length))
    return rarest_first.filter(prefix_length > 0).select("node", buckets.alias("homes"))


def _assign_rare_shingle_buckets(
    texts: DataFrame, settings: NearDedupSettings, stage: Materializer
) -> DataFrame:
    """Assign each text to the buckets (``home``) where it could match a text from another ``group``.

    Uses exact prefix and positional filtering (Xiao et al., 2008). With shingles sorted by ascending frequency, the
    whole overlap of two matching texts lies at or after their first shared shingle, which bounds the size of either
    text's match. At that position the smaller text could also match a text of its own size, which makes it an anchor
    of that shingle's posting list. Lists without an anchor are pruned, and a template's lists have none unless the
    template makes up nearly all of a page.
    """
    numerator, denominator = settings.ratio.as_integer_ratio()
    size, group = F.col("n_shingles"), F.col("group")

    def hash_chunk(texts: list[bytes]) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, settings.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, hash_chunk)

    def can_reach_threshold(other_size: Column) -> Column:
        return (
            F.col("remaining") * (numerator + denominator)
            >= (size + other_size) * numerator
        )

    postings = stage(
        texts.select("node", group, size, F.explode(shingles_udf("text")).alias("list"))
    )
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"), (F.min(group) < F.max(group)).alias("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("length"), "list")
    shared = join_salted(postings, stage(list_stats.filter("mixed")), ["list"])
    shared = shared.withColumn(
        "remaining", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = stage(
        shared.filter(F.col("remaining") * denominator >= size * numerator)
    )
    anchors = prefixes.filter(can_reach_threshold(size)).groupBy("list")
    anchors = stage(
        anchors.agg(F.min(size).alias("smallest"), F.min("node").alias("home"))
    )
    bucketed = join_salted(prefixes, anchors, ["list"]).filter(
        can_reach_threshold(F.col("smallest"))
    )
    return bucketed.select("node", group, size, "home").distinct()


def _num_blocks(weight: Column, settings: NearDedupSettings) -> Column:
    return F.ceil(weight / settings.tile_shingles)


def _with_group(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
        .drop("component")
    )


def _build_initial_tiles(members: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Build one tile per bucket, hash-partitioning oversized buckets in two ways so that their tiles overlap."""
    df = join_salted(members, oversized_buckets, ["home"], "left").fillna(1, "blocks")
    df = df.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    tile = F.xxhash64(
        "home", "deal", F.pmod(F.xxhash64("node", "home", "deal"), "blocks")
    )
    return df.select(
        tile.alias("tile"), "node", F.col("node").alias("group"), "signature"
    )


def _find_multi_group_buckets(
    grouped: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the buckets that contain more than one group.

    Each row has the ``largest`` group, its block count (``inner``) and the block count of the rest (``outer``).
    """
    group_weights = grouped.groupBy("home", "group").agg(
        F.sum("weight").alias("weight")
    )
    buckets = group_weights.groupBy("home").agg(
        F.max(F.struct("weight", "group"))["group"].alias("largest"),
        _num_blocks(F.max("weight"), settings).alias("inner"),
        _num_blocks(F.sum("weight") - F.max("weight"), settings).alias("outer"),
    )
    return buckets.filter(F.col("outer") > 0)


def _build_remaining_tiles(
    grouped: DataFrame, multi_group_buckets: DataFrame
) -> DataFrame:
    """Build one tile for each pairing of an outer block with any block of the same bucket, including itself."""
    in_largest = F.col("group") == F.col("largest")
    node_hash = F.xxhash64("node")
    num_outer = F.col("outer")
    block = F.when(in_largest, num_outer + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, num_outer).otherwise(num_outer + F.col("inner")) - 1,
    )
    df = join_salted(grouped, multi_group_buckets, ["home"]).withColumn(
        "other", F.explode(paired_blocks)
    )
    tile = F.xxhash64("home", F.least(block, "other"), F.greatest(block, "other"))
    return df.select(tile.alias("tile"), "node", "group")


def _links(
    tiles: DataFrame, suspects: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components within each tile.

    Texts are joined in from ``suspects`` only for nodes that pass the signature comparison.
    """

    def match_by_signature(tile: pa.RecordBatch) -> PartnerFinder:
        return PostingLists(
            tile["signature"].flatten().to_numpy().reshape(len(tile), -1),
            settings.matches,
        ).partners

    def match_by_shingles(tile: pa.RecordBatch) -> PartnerFinder:
        return ShingleSets(
            tile["text"].to_pylist(), settings.shingle_words, settings.ratio
        ).partners

    candidates = _cluster_tiles(tiles, match_by_signature).select(
        F.col("cluster").alias("tile"), "node", "group"
    )
    candidates = candidates.repartition("node").distinct()
    verified = _cluster_tiles(
        candidates.join(suspects.select("node", "text"), "node"), match_by_shingles
    )
    return verified.select(F.col("least_group").alias("a"), F.col("group").alias("b"))


def _cluster_tiles(
    tiles: DataFrame, build_matcher: Callable[[pa.RecordBatch], PartnerFinder]
) -> DataFrame:
    """Return the members of each cluster that merges groups within a tile.

    Clusters with the same members get the same id.
    """

    def iter_clusters(tile: pa.RecordBatch) -> Iterator[np.ndarray]:
        nodes = tile["node"].to_numpy()
        groups = tile["group"].to_numpy()
        for members in (
            merge_linked_groups(groups, build_matcher(tile))
            if groups.min() < groups.max()
            else ()
        ):
            cluster_id = mix64(~nodes[members].view(np.uint64)).view(np.int64).sum()
            yield np.stack(
                np.broadcast_arrays(
                    cluster_id, nodes[members], groups[members], groups[members].min()
                )
            )

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        clusters = (
            cluster
            for tile in regroup_batches(batches, "tile")
            for cluster in iter_clusters(tile)
        )
        for chunk in batched(clusters, CLUSTERS_PER_BATCH):
            yield pa.record_batch(
                list(np.hstack(chunk)), ["cluster", "node", "group", "least_group"]
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        cluster_partition, "cluster long, node long, group long, least_group long"
    )
