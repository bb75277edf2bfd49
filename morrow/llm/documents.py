"""Shared document helpers for all operators: tokenization, key derivation and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrow.llm.digest_filter import DigestBloomFilter
from morrow.session import checkpoint

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
KEY_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def words() -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)


def text_key() -> Column:
    """Return 128 bits of the text's SHA-256 as a shuffle key. Unlike an id, it is never null or ambiguous."""
    return _truncated_sha256(text_bytes())


def row_key(*columns: str) -> Column:
    """Return a key that two rows share if and only if their ``doc_id``, text and ``columns`` match (null-safe)."""
    return _truncated_sha256(
        F.concat(text_key(), F.to_json(F.struct("doc_id", *columns)).cast("binary"))
    )


def join_results(documents: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to the documents on ``key``. Unmatched documents get nulls in the result columns.

    Spark splits a skewed join key across tasks, provided that ``results`` is already materialized.
    """
    result_columns = [name for name in results.columns if name != "key"]
    joined = pack_documents(documents, key=key).join(results, "key", "left")
    return unpack_documents(joined, **{name: F.col(name) for name in result_columns})


def select_kept_documents(
    documents: DataFrame, decisions: DataFrame, *columns: str
) -> DataFrame:
    """Return one packed document, with its ``row_key(*columns)``, for each row key that is kept.

    ``decisions`` has one row per document, with its ``doc_id``, ``row_key`` and ``kept`` flag. Only documents whose
    id may belong to a dropped or duplicated row are shuffled; all others bypass the shuffle.
    """
    digest = F.xxhash64("doc_id").alias("digest")
    key_stats = decisions.groupBy("row_key", digest).agg(
        F.count("*").alias("copies"), F.bool_or("kept").alias("kept")
    )
    flagged = checkpoint(key_stats.filter("copies > 1 OR NOT kept"))
    bloom = DigestBloomFilter(flagged)
    rows = pack_documents(documents, digest=digest, row_key=row_key(*columns))
    deduplicated = _one_per_key(bloom.passing(rows)).join(
        flagged.filter("NOT kept"), "row_key", "anti"
    )
    return bloom.failing(rows).unionByName(deduplicated).drop("digest")


def pack_documents(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct so that its column names cannot collide with the helper ``columns``."""
    return documents.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten rows from ``pack_documents`` back into documents, adding ``results`` as columns."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def tie_break_key(row: Column) -> Column:
    """Return a sort key that orders document structs with equal texts by their other columns, of any type."""
    return F.to_json(row.withField("text", row["text"].isNull()))


def _one_per_key(rows: DataFrame) -> DataFrame:
    """Deduplicate packed rows by ``row_key``, keeping the first when ordered by their other columns."""
    rank = F.row_number().over(
        Window.partitionBy("row_key").orderBy(tie_break_key(F.col("row")))
    )
    return rows.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def _truncated_sha256(content: Column) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * KEY_BYTES))
