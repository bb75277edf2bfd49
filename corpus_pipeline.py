"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard."""

from pyspark.sql import DataFrame, SparkSession

from morrow.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_quality),
    ("minhash_near_dedup", stages.keep_one_of_near_copies),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("source_mixing", stages.mix_to_weights),
    ("sharding", stages.deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)
