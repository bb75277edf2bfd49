"""Queries that apply each corpus operator, with production settings, to a full table in the data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrow.llm.collocations import mine_collocations
from morrow.llm.conversations import repair_segments, extract_repaired_turns
from morrow.llm.decontamination import find_leaks
from morrow.llm.documents import read_table, text_bytes
from morrow.llm.exact_dedup import exact_duplicates
from morrow.llm.lm_scoring import score_pseudo_likelihood, train_language_model
from morrow.llm.mixing import MixPlan, MixSettings, assign_cyclic_weights, mix_sources
from morrow.llm.near_dedup import NearDedupSettings, find_near_duplicates
from morrow.llm.quality import score_quality, train_quality_model
from morrow.llm.sharding import assign_shards
from morrow.llm.substring_dedup import remove_repeated_words
from morrow.llm.suffix_dedup import remove_repeated_bytes
from morrow.llm.token_blocks import read_token_blocks, write_token_blocks
from morrow.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from morrow.sources.folders import resolve_output_folder

REPEAT_WORDS = 35
REPEAT_BYTES = 200
SHARDS = 40
# Per-document storage overhead in a shard, excluding the text.
RECORD_BYTES = 16
WORD_PAIRS = NearDedupSettings(shingle_words=2, threshold=0.8)
SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixSettings(volume=1.5, max_epochs=2)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words in repeated sequences, and hash of the remaining text."""
    deduped_df = remove_repeated_words(_read_texts(spark, data_dir), REPEAT_WORDS)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_words", _total_span_length("spans").alias("n_removed"), digest
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, number of repeated bytes and spans, and hash of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's duplicate group, comparing whitespace-normalized text."""
    return exact_duplicates(_read_texts(spark, data_dir)).drop("row_key")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on two-word shingles, and whether the document is kept."""
    return find_near_duplicates(_read_texts(spark, data_dir), WORD_PAIRS)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids, and highest similarity."""
    leaks_df = find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        (F.size("leaks") == 0).alias("kept"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus's weak labels and return each document's quality score and keep flag."""
    documents = _read_texts(spark, data_dir)
    return score_quality(documents, train_quality_model(documents)).drop("text")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on the full corpus and return each document's pseudo-likelihood and perplexity."""
    documents = _read_texts(spark, data_dir)
    return score_pseudo_likelihood(documents, train_language_model(documents)).drop(
        "text"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL host and path, matching rule, and verdict. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the number of words used in the mix."""
    return build_production_mix(read_table(spark, data_dir, "documents")).usage()


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    Shards are balanced by row count, so ``grown_shard`` is null: adding a shard would reassign nearly every row.
    """
    size = F.octet_length(text_bytes()).cast("long") + RECORD_BYTES
    checksum = F.crc32(text_bytes())
    sharded_df = assign_shards(
        _read_texts(spark, data_dir).withColumns(
            {"size": size, "text_crc32": checksum}
        ),
        SHARDS,
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str | None = None
) -> DataFrame:
    """Write the tokenized documents to ``tokens``, then read back each one's offset, length and checksum.

    ``tokenizer`` is a file path. It defaults to the byte-level tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    tokens_dir = resolve_output_folder(spark, output_dir) / "tokens"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_blocks(_read_texts(spark, data_dir), tokens_dir, tokenizer, END_ID)
    return read_token_blocks(tokens_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after applying the minimum-cost edits that make roles alternate correctly."""
    return extract_repaired_turns(
        repair_segments(read_table(spark, data_dir, "conversations"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations of two to five words per language, with their counts and scores."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def build_production_mix(documents: DataFrame) -> MixPlan:
    """Build the source mixing plan using the production weights."""
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _total_span_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
