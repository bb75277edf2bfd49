"""Mine collocations per language: phrases whose words co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.llm.documents import text_bytes
from morrow.llm.ordering import integer_divide
from morrow.llm.phrase_counts import count_phrases
from morrow.session import broadcast_if_small, checkpoint
from morrow.sources.tables import staging

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1000
# Hash buckets per language for the first pass of a two-stage top-k, which bounds the size of the final ranking.
HEATS = 256


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for collocation mining.

    Candidates are phrases of 2 to ``max_words`` words that occur at least ``min_count`` times. A candidate is dropped
    if a longer candidate containing it accounts for at least ``absorbed_percent`` of its occurrences. The ``top``
    phrases are returned per language. ``shard_bytes`` limits task memory and does not affect the result.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    top: int = 2000
    shard_bytes: int = 1 << 23

    def __post_init__(self):
        if (
            self.max_words < 2
            or min(self.min_count, self.absorbed_percent, self.top, self.shard_bytes)
            < 1
        ):
            raise ValueError(
                f"need phrases of two words or more and positive sizes, got {self}"
            )


def mine_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top phrases per ``lang``: ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ASCII letters are lowercased. Texts are split into clauses at ``.,;:!?`` and line breaks, then into words at spaces
    and tabs. ``a`` is the phrase count within clauses, including overlaps, and ``n`` is the language's total word
    count. Splitting a phrase in two gives parts with counts ``l`` and ``r``, and a ``score`` of 1000 a n / (l r),
    computed exactly and rounded down. The lowest-scoring split is used, with ties going to the first. Phrases are
    ranked by score, then by ``a``, then by byte order.

    A null language becomes 'und'. Null and empty texts contribute nothing, long texts are not truncated, and duplicate
    rows are all counted. Columns other than ``lang`` and ``text`` are ignored. Languages without candidates produce no
    rows.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).cast("binary")
    texts = documents.select(lang.alias("lang"), text_bytes().alias("text"))
    with staging(documents.sparkSession) as stage:
        phrase_counts = count_phrases(
            texts, settings.max_words, settings.min_count, settings.shard_bytes, stage
        )
        frequent_phrases = stage(phrase_counts.paths().drop("hash"))
        parts = stage(
            phrase_counts.look_up(
                _split_candidates(frequent_phrases.filter(F.size("path") > 2)),
                "part",
                stage,
            )
        )
        word_totals = frequent_phrases.filter(F.size("path") == 1).select(
            _language_from_path(), F.col("count").alias("n")
        )

        is_subsumed = (
            _as_decimal("a") * 100 >= _as_decimal("count") * settings.absorbed_percent
        )
        subsumed = (
            parts.filter((F.size("part") > 2) & is_subsumed)
            .select(F.col("part").alias("path"))
            .distinct()
        )
        scored = _find_weakest_splits(
            parts.join(subsumed, "path", "anti"), broadcast_if_small(word_totals)
        )
        top_per_bucket = _ranked(
            scored, settings.top, F.pmod(F.xxhash64("phrase"), F.lit(HEATS))
        )
        top_phrases = _ranked(top_per_bucket, settings.top)
        return checkpoint(
            top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def _language_from_path() -> Column:
    return F.col("path")[0].cast("string").alias("lang")


def _as_decimal(col_name: str) -> Column:
    """Cast a count to decimal so that products have 38 digits of precision."""
    return F.col(col_name).cast("decimal(19, 0)")


def _split_candidates(candidates: DataFrame) -> DataFrame:
    """Emit two rows per candidate and split position (``cut``): the left and right ``part``, both as paths."""
    word_count, cut = F.size("path") - 1, F.col("cut")
    splits = candidates.select(
        "path",
        F.col("count").alias("a"),
        F.explode(F.sequence(F.lit(1), word_count - 1)).alias("cut"),
    )
    left = F.slice("path", 1, cut + 1)
    right = F.concat(F.slice("path", 1, 1), F.slice("path", cut + 2, word_count))
    return splits.select("*", F.posexplode(F.array(left, right)).alias("side", "part"))


def _find_weakest_splits(parts: DataFrame, word_totals: DataFrame) -> DataFrame:
    side_counts = (
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    splits = (
        parts.repartition("path")
        .groupBy("path", "a", "cut")
        .agg(*side_counts)
        .select("*", _language_from_path())
    )
    score = integer_divide(
        _as_decimal("a") * _as_decimal("n") * SCORE_SCALE,
        _as_decimal("l") * _as_decimal("r"),
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    phrase = F.array_join(
        F.slice("path", 2, F.size("path")).cast("array<string>"), " "
    ).alias("phrase")
    return (
        splits.join(word_totals, "lang")
        .groupBy("path", "lang", "a", "n")
        .agg(weakest_split)
        .select("*", phrase, "weakest.*")
    )


def _ranked(phrases: DataFrame, top_k: int, *bucket_cols: Column) -> DataFrame:
    window = Window.partitionBy("lang", *bucket_cols).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    return phrases.withColumn("rank", F.row_number().over(window).cast("long")).filter(
        F.col("rank") <= top_k
    )
