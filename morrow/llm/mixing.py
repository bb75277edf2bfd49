"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its slots go to
each source. A source's slots are numbered across shards and mapped to blocks by a per-source permutation. Planning
uses only document sizes; texts are joined in on demand.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.llm.documents import select_kept_documents, row_key, unpack_documents, words
from morrow.llm.ordering import permute_index, integer_divide, with_running_total
from morrow.session import broadcast_if_small, checkpoint, get_shuffle_partitions


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. The mix has ``volume`` times the corpus word count, with at most ``max_epochs`` per source."""

    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.volume, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"volume and epochs must not be negative, nor blocks and shards empty, got {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``stream`` wraps the source in a struct to make it a null-safe join key."""

    corpus: DataFrame
    # One row per source: stream, source_size and target.
    sources: DataFrame
    # One row per document: doc_id, row_key, stream, size and ``before`` (its word offset in the stream).
    layout: DataFrame
    # One row per document segment in a slot: shard, slot, stream, epoch, row_key, before, first_word and n_words.
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        join_keys = ["stream", "before", "row_key"]
        words_taken_df = self.segments.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = (
            self.layout.join(self.sources, "stream")
            .join(words_taken_df, join_keys, "left")
            .fillna(0, "taken")
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "stream.source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block, with its ``shard``, ``slot``, ``source`` and ``words``."""
        doc_segments_df = self.segments.groupBy("row_key").agg(
            F.collect_list(F.struct("*")).alias("stretches")
        )
        segments_with_words = _map_text_slices(
            lambda segment, segment_words: segment.withField("words", segment_words)
        )
        segment_words_df = self._with_texts(doc_segments_df).select(
            F.inline(segments_with_words)
        )
        sorted_segments = F.array_sort(F.collect_list(F.struct("before", "words")))
        return segment_words_df.groupBy("shard", "slot", "stream.source").agg(
            F.flatten(sorted_segments["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as corpus rows, with one row per document for each epoch that samples words from it.

        Fully sampled documents are unchanged. For the rest, ``text`` holds the sampled words joined by spaces.
        """
        sorted_segments = F.array_sort(
            F.collect_list(F.struct("first_word", "n_words"))
        ).alias("stretches")
        is_complete = (F.sum("n_words") == F.max("size")).alias("whole")
        doc_epochs_df = self.segments.groupBy("row_key", "before", "epoch").agg(
            sorted_segments, is_complete
        )
        excerpt = F.array_join(
            F.flatten(_map_text_slices(lambda _, segment_words: segment_words)), " "
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(excerpt)
        return unpack_documents(self._with_texts(doc_epochs_df), text=text)

    def _with_texts(self, df: DataFrame) -> DataFrame:
        corpus_rows_df = select_kept_documents(
            self.corpus, self.layout.withColumn("kept", F.lit(True)), "source"
        )
        return corpus_rows_df.join(df, "row_key").withColumn("text", F.col("row.text"))


def mix_sources(
    documents: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``documents`` by ``source``, using the ``source`` and ``weight`` columns of ``weights_df``.

    The volume is allocated to sources in proportion to their weights. Each source is capped at ``max_epochs``, and
    any excess is redistributed to the others. A source contributes exactly its target, rounded down to a whole word,
    and repeats blocks only after all have been used. Blocks are full, except for the last in a source's stream and the
    last sampled from it. The plan is deterministic given the rows and seed, regardless of row order or partitioning.

    Null is a valid source. Sources without a positive weight contribute nothing. Null and empty texts have no words,
    and long texts span multiple blocks. Duplicate rows and rows without an ID are treated as ordinary documents.
    Empty input produces empty output.
    """
    stream = F.struct(F.col("source").alias("source")).alias("stream")
    size = F.size(words()).cast("long").alias("size")
    doc_sizes_df = checkpoint(
        documents.select("doc_id", row_key("source").alias("row_key"), stream, size)
    )
    hashed_df = doc_sizes_df.withColumn(
        "draw", F.xxhash64("row_key", F.lit(settings.seed))
    )
    layout_df = checkpoint(
        with_running_total(hashed_df, F.col("size"), ["row_key"], ["stream"]).drop(
            "draw", "total"
        )
    )

    source_sizes_df = doc_sizes_df.groupBy("stream").agg(
        F.sum("size").alias("source_size")
    )
    weighted_df = source_sizes_df.join(
        weights_df.groupBy(stream).agg(F.sum("weight").alias("weight")),
        "stream",
        "left",
    )
    sources_df = broadcast_if_small(
        _with_draws(_with_targets(weighted_df, settings), settings)
    )

    joined_df = _map_documents_to_blocks(layout_df, settings).join(
        _assign_slots(sources_df, settings), ["stream", "block"]
    )
    n_words = F.least("n_words", F.col("block_length") - F.col("in_block"))
    segments_df = joined_df.withColumn("n_words", n_words).filter(F.col("n_words") > 0)
    return MixPlan(
        documents,
        sources_df,
        layout_df,
        segments_df.drop("block", "block_length", "in_block"),
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    pattern_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(pattern)
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(w) for w in pattern])[pattern_idx])
    )


def _with_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: ``min(cap, weight * level)``, at the level where targets sum to the volume.

    Sources reach their caps in ascending order of cap / weight. Assuming that exactly the first k are capped
    underestimates the level for every k but the correct one, so the true level is the maximum over all k.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(
        weight > 0, F.col("source_size") * float(settings.max_epochs)
    ).otherwise(0.0)
    global_window = Window.partitionBy()
    cap_order_window = Window.orderBy(F.try_divide(cap, weight), "stream")
    volume = F.sum("source_size").over(global_window) * float(settings.volume)
    capped_volume = (
        F.sum(cap).over(cap_order_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("stream"))
    )
    levels_df = sources_df.withColumn(
        "level", F.try_divide(volume - capped_volume, remaining_weight)
    )
    target = F.least(cap, F.max("level").over(global_window) * weight)
    return levels_df.select("stream", "source_size", target.alias("target"))


def _with_draws(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's block count, the ``draws`` needed to meet its target, their global offset and the total."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.floor("target")
    num_blocks = _num_blocks(size, settings)
    num_draws = integer_divide(quota, size) * num_blocks + _num_blocks(
        quota % size, settings
    )
    counts_df = sources_df.withColumns({"blocks": num_blocks, "draws": num_draws})
    draw_offset = F.sum("draws").over(Window.orderBy("stream")) - F.col("draws")
    return counts_df.withColumns(
        {
            "first_draw": draw_offset,
            "all_draws": F.sum("draws").over(Window.partitionBy()),
        }
    )


def _num_blocks(n_words: Column, settings: MixSettings) -> Column:
    return integer_divide(n_words + settings.block_words - 1, settings.block_words)


def _compute_shard_counts(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the ``count`` of slots allocated to each ``stream`` in each ``shard``.

    Permuting all draws across all shards makes each shard's counts multinomial, conditioned on every source's total
    matching its target. Unconditioned sampling would miss a small source's target by a wide margin.
    """
    num_draws = F.col("draws")
    shard_size = F.lit(settings.shard_blocks)
    batches_df = sources_df.filter(num_draws > 0).withColumn(
        "batch", F.explode(F.sequence(F.lit(0), num_draws - 1, shard_size))
    )
    draw_indices = F.sequence(
        "batch", F.least(F.col("batch") + shard_size, num_draws) - 1
    )
    draws_df = _repartition_for_explode(batches_df, "batch").withColumn(
        "ticket", F.explode(draw_indices)
    )
    position = permute_index(
        F.col("first_draw") + F.col("ticket"), F.col("all_draws"), F.lit(settings.seed)
    )
    return draws_df.groupBy(
        "stream", integer_divide(position, shard_size).alias("shard")
    ).count()


def _repartition_for_explode(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition before an explode. The input is so small that Spark would otherwise process it in a single task."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "stream", partition_col
    )


def _assign_slots(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a ``stream``, ``epoch``, ``block`` and the ``block_length`` to read."""
    count = F.col("count")
    shard_window = Window.partitionBy("shard")
    window_columns = {
        "in_stream": F.sum(count).over(Window.partitionBy("stream").orderBy("shard"))
        - count,
        "in_shard": F.sum(count).over(shard_window.orderBy("stream")) - count,
        "shard_size": F.sum(count).over(shard_window),
    }
    counts_df = _repartition_for_explode(
        _compute_shard_counts(sources_df, settings).withColumns(window_columns), "shard"
    ).join(sources_df, "stream")
    slot = permute_index(
        F.col("in_shard") + F.col("nth"),
        F.col("shard_size"),
        F.xxhash64("shard", F.lit(settings.seed)),
    )
    slots_df = counts_df.withColumn("nth", F.explode(F.sequence(F.lit(0), count - 1)))
    slots_df = slots_df.withColumns(
        {"slot": slot, "index": F.col("in_stream") + F.col("nth")}
    )

    source_size = F.col("source_size")
    block_size = settings.block_words
    epoch = integer_divide(F.col("index"), F.col("blocks"))
    index_in_epoch = F.col("index") % F.col("blocks")
    # A stream's trailing partial block stays last in every epoch, so the word count before any draw is known.
    num_full_blocks = integer_divide(source_size, block_size)
    epoch_seed = F.xxhash64("stream", epoch, F.lit(settings.seed))
    block = F.when(
        index_in_epoch < num_full_blocks,
        permute_index(index_in_epoch, num_full_blocks, epoch_seed),
    ).otherwise(index_in_epoch)
    remaining_words = (
        F.floor("target") - epoch * source_size - index_in_epoch * block_size
    )
    block_length = F.least(F.lit(block_size), remaining_words).alias("block_length")
    return slots_df.select(
        "shard",
        "slot",
        "stream",
        epoch.alias("epoch"),
        block.alias("block"),
        block_length,
    )


def _map_documents_to_blocks(layout_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Explode each document into one row per ``block`` it overlaps. ``in_block`` is its word offset in that block."""
    start = F.col("before")
    end = F.col("before") + F.col("size")
    block_size = settings.block_words
    block_ids = F.sequence(
        integer_divide(start, block_size), integer_divide(end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    segment_start = F.greatest(start, block_start)
    segment_columns = {
        "first_word": segment_start - start,
        "in_block": segment_start - block_start,
        "n_words": F.least(end, block_start + block_size) - segment_start,
    }
    return (
        layout_df.drop("doc_id")
        .filter(end > start)
        .withColumn("block", F.explode(block_ids))
        .withColumns(segment_columns)
    )


def _map_text_slices(func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(segment, segment_words)`` to each segment in ``stretches``, splitting the text only once."""

    def map_segments(doc_words: Column) -> Column:
        return F.transform(
            "stretches",
            lambda segment: func(
                segment,
                F.slice(doc_words, segment["first_word"] + 1, segment["n_words"]),
            ),
        )

    return F.transform(F.array(words()), map_segments)[0]
