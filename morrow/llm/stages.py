"""Pipeline stages that turn raw documents into training shards. Each stage consumes the previous stage's output.

All stages process full texts and return empty output for empty input. Extra columns pass through regardless of name,
except that the final stage overwrites ``shard`` and ``slot``. Rows with a null id or source are processed normally.
Null texts and texts with no words fail the quality filter and contribute nothing to the mix, but other stages keep
them. Duplicate rows are collapsed by near-deduplication and treated as independent rows everywhere else.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrow.llm.decontamination import LeakSettings, drop_contaminated
from morrow.llm.documents import read_table
from morrow.llm.near_dedup import NearDedupSettings, drop_near_duplicates
from morrow.llm.quality import QualitySettings, drop_low_quality, train_quality_model
from morrow.llm.queries import MIX, SHARDS, SOURCE_WEIGHTS, build_production_mix
from morrow.llm.sharding import assign_shards, write_shards
from morrow.sources.folders import (
    find_current_version,
    new_version,
    resolve_output_folder,
)
from morrow.sources.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


@dataclass(frozen=True)
class StageSpec:
    """Decorator declaring the ``settings`` and extra input ``tables`` a stage depends on, and its ``write`` function."""

    settings: tuple = ()
    tables: tuple[str, ...] = ()
    write: Callable[[DataFrame, str], None] = _write_parquet

    def __call__(self, stage: Stage) -> Stage:
        stage.recipe = self
        return stage


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, writing each result to a table that the next stage reads.

    Each table stores a fingerprint of its lineage: the input files' paths, sizes and modification times, plus the names
    and settings of all stages so far. When rerun with the same ``output_dir``, a stage is recomputed only if its table
    is missing or its fingerprint has changed. This lets an interrupted run resume, and a benchmark update does not
    invalidate the earlier stages.
    """
    output_root = resolve_output_folder(spark, output_dir)
    documents = read_table(spark, data_dir, "documents")
    fingerprint = _fingerprint_files(documents)
    for name, stage in stages:
        table_dir, spec = output_root / name, getattr(stage, "recipe", StageSpec())
        dependency_fingerprints = [
            _fingerprint_files(read_table(spark, data_dir, table_name))
            for table_name in spec.tables
        ]
        fingerprint = hashlib.sha256(
            repr((fingerprint, name, spec.settings, dependency_fingerprints)).encode()
        ).hexdigest()
        version = find_current_version(table_dir)
        if version is None or version.facts.get("fingerprint") != fingerprint:
            result_df = stage(spark, documents, data_dir)
            with new_version(table_dir) as version:
                spec.write(result_df, version.folder.path)
                version.facts.update(
                    schema=result_df.schema.jsonValue(), fingerprint=fingerprint
                )
        # Restore the original columns: sharded output adds a partition column, and partition columns are read last.
        stored_df, column_names = (
            load_table(table_dir),
            StructType.fromJson(version.facts["schema"]).names,
        )
        documents = stored_df.to(
            StructType([stored_df.schema[column] for column in column_names])
        )
    return documents


def _fingerprint_files(df: DataFrame) -> str:
    metadata = df.metadataColumn("_metadata")
    file_hashes_df = df.select(
        F.xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        ).alias("file")
    )
    return str(file_hashes_df.distinct().agg(F.bit_xor("file")).first()[0])


@StageSpec(settings=(QualitySettings(),))
def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop low-quality ones, including texts with no words."""
    return drop_low_quality(docs, train_quality_model(docs))


@StageSpec(settings=(NearDedupSettings(),))
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


@StageSpec(settings=(LeakSettings(),), tables=("benchmark",))
def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


@StageSpec(settings=(SOURCE_WEIGHTS, MIX))
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample, repeat and truncate documents according to the mixing plan, recomputing ``n_chars`` if present."""
    mixed_df = build_production_mix(docs).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


@StageSpec(settings=(SHARDS,), write=write_shards)
def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of the same document are scattered across the output."""
    return assign_shards(docs, SHARDS)
