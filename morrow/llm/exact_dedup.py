"""Exact deduplication by merging sorted runs of digests along binomial trees.

Each input partition starts as a lane (a logical partition) with one run. Lane ids are written in a fixed radix. In
each round, lanes whose ids differ in one digit exchange entries, routed by the same digit of each entry's digest. Every
digest therefore follows its own merge tree to the lane that its digits identify. Lanes stay balanced through the last
round, and duplicates cause no skew: a merge receives at most one entry per text from each incoming run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.llm.digest_filter import DigestBloomFilter
from morrow.llm.documents import (
    SPACES,
    select_kept_documents,
    row_key,
    unpack_documents,
    text_or_empty,
)
from morrow.llm.ordering import integer_divide
from morrow.llm.salting import join_salted
from morrow.session import checkpoint

# Runs are sorted by the short digest. To guard against collisions, entries merge only if length and SHA-256 match too.
_IDENTITY = ["digest", "text_bytes", "text_sha256"]


class DigestCollisionError(RuntimeError):
    """Raised when two different texts match in length and in both digests."""


def exact_duplicates(
    documents: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space;
    ``text_sha256`` is the digest of that normalized form. The row with the smallest id in each group is kept. Each
    round merges up to ``fan_in`` runs. With ``compare_texts``, a final check compares the members of each group byte
    for byte and raises ``DigestCollisionError`` on a mismatch. This costs one shuffle of the duplicated texts.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Exactly one row per group is
    kept, even if its id or the entire row is duplicated. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError(f"a merge needs at least two runs, got {fan_in}")
    texts = documents.select(
        "doc_id", row_key().alias("row_key"), _normalised_text().alias("text")
    )
    # The row id only breaks ties between otherwise identical rows. The checkpoint keeps it and the lane stable.
    rank = F.struct(
        F.isnull("doc_id").alias("last"),
        "doc_id",
        "row_key",
        F.monotonically_increasing_id().alias("row"),
    )
    entries = checkpoint(
        texts.select(
            *_identity(), rank.alias("rank"), F.spark_partition_id().alias("lane")
        )
    )

    runs = entries.groupBy("lane", *_IDENTITY).agg(
        F.min("rank").alias("keeper"), F.count("*").alias("group_size")
    )
    radix, rounds = _tree_shape(
        (entries.agg(F.max("lane")).first()[0] or 0) + 1, fan_in
    )
    for level in range(rounds):
        runs = _merge_sorted_runs(_shuffle_runs(runs, radix, level, rounds))
    groups = checkpoint(runs.drop("lane"))
    if compare_texts:
        _check_digest_collisions(texts, groups)

    return join_salted(entries, groups, _IDENTITY).select(
        "rank.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("keeper.row")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
        "rank.row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns unchanged."""
    return unpack_documents(
        select_kept_documents(
            documents, exact_duplicates(documents, fan_in, compare_texts)
        )
    )


def _normalised_text() -> Column:
    return F.regexp_replace(text_or_empty(), SPACES, " ")


def _identity() -> list[Column]:
    values = F.xxhash64("text"), F.octet_length("text"), F.unhex(F.sha2("text", 256))
    return [value.alias(name) for name, value in zip(_IDENTITY, values)]


def _tree_shape(lanes: int, fan_in: int) -> tuple[int, int]:
    """Return (radix, rounds): the smallest radix that covers ``lanes`` in the fewest rounds ``fan_in`` allows."""
    rounds = 1
    while fan_in**rounds < lanes:
        rounds += 1
    return (
        next(radix for radix in range(2, fan_in + 1) if radix**rounds >= lanes),
        rounds,
    )


def _shuffle_runs(runs: DataFrame, radix: int, level: int, rounds: int) -> DataFrame:
    """Repartition entries by replacing digit ``level`` of each lane id with the same digit of the entry's digest."""
    lanes, stride = radix**rounds, radix**level
    current, target = (
        integer_divide(value, stride) % radix
        for value in (F.col("lane"), F.pmod("digest", F.lit(lanes)))
    )
    target_lane = (F.col("lane") + (target - current) * stride).cast("int")
    return runs.withColumn("lane", target_lane).repartitionById(lanes, "lane")


def _merge_sorted_runs(runs: DataFrame) -> DataFrame:
    """Merge each lane's runs into one sorted run with the smallest id and total count for each text."""
    text_window = Window.partitionBy("lane", *_IDENTITY).orderBy("keeper")
    group_size = F.sum("group_size").over(
        text_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    merged = runs.withColumns(
        {"place": F.row_number().over(text_window), "group_size": group_size}
    )
    return merged.filter(F.col("place") == 1).drop("place")


def _check_digest_collisions(texts: DataFrame, groups: DataFrame) -> None:
    """Raise ``DigestCollisionError`` if any group contains more than one distinct text.

    Equal texts always share a group, so it is enough to compare the number of groups with the number of distinct
    texts. Singleton groups need no check. Both sides go through the same Bloom filter of the larger groups' digests,
    so false positives affect both counts equally.
    """
    bloom = DigestBloomFilter(groups.filter("group_size > 1"))
    distinct_texts = (
        bloom.passing(texts.select("text", *_identity())).select("text").distinct()
    )
    if num_collisions := distinct_texts.count() - bloom.passing(groups).count():
        raise DigestCollisionError(
            f"{num_collisions} texts were grouped with different texts that have equal digests"
        )
