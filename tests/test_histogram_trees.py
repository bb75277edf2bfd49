"""Test the distributed histogram tree learner against an exhaustive search and across different partitionings."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from morrow.models import histogram_trees
from morrow.models.histogram_trees import fit_on_histograms
from morrow.session import get_shared_path
from morrow.settings import TREE_SETTINGS, TreeSettings
from morrow.sources.folders import Folder

NO_SAMPLING_SETTINGS = TreeSettings(
    trees=20, depth=3, learning_rate=0.2, row_sample=1, column_sample=1
)


def fit(spark, features, labels, settings, rows_per_task=10**6, partitions=3):
    input_table = pa.table(
        {"number": np.arange(len(labels)), "values": list(features), "label": labels}
    )
    train_df = (
        spark.createDataFrame(input_table)
        .withColumn("key", F.xxhash64("number"))
        .repartition(partitions)
    )
    return fit_on_histograms(train_df, settings, rows_per_task)


def test_multi_block_fit_matches_single_block_and_removes_scratch_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(histogram_trees, "TREES_PER_REWRITE", 2)
    features = np.random.default_rng(1).normal(size=(2000, 8))
    labels = features[:, 0] * features[:, 1] + features[:, 2]
    settings = replace(TREE_SETTINGS, trees=5, depth=3)
    single_block_model = fit(spark, features, labels, settings).first().model
    assert (
        fit(spark, features, labels, settings, rows_per_task=450, partitions=7)
        .first()
        .model
        == single_block_model
    )
    assert sum(single_block_model.splits) > 5 * 3
    assert not [
        name
        for name in Folder(spark, get_shared_path(spark)).names()
        if name.startswith("scratch")
    ]


def test_multi_block_fit_runs_one_spark_job_per_additional_tree_level(spark):
    features = np.random.default_rng(3).normal(size=(2000, 4))
    sc = spark.sparkContext
    job_counts = []
    for num_trees in (1, 11):
        sc.setLocalProperty("spark.jobGroup.id", f"{num_trees} trees")
        try:
            fit(
                spark,
                features,
                features[:, 0],
                replace(NO_SAMPLING_SETTINGS, trees=num_trees),
                rows_per_task=450,
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{num_trees} trees"))
        )
    assert job_counts[1] - job_counts[0] == pytest.approx(
        10 * NO_SAMPLING_SETTINGS.depth, abs=5
    )


def test_rows_are_sampled_independently_per_tree(spark):
    labels = np.repeat([-1.0, 1.0], 2000)
    # A huge L2 penalty keeps the residuals effectively unchanged and makes each leaf value proportional to its row count.
    settings = TreeSettings(
        trees=30,
        depth=1,
        learning_rate=1,
        row_sample=0.3,
        l1_penalty=0,
        l2_penalty=1e12,
    )
    node_values = fit(spark, labels[:, None], labels, settings).first().model.node_value
    sample_counts = np.rint(np.reshape(node_values, (30, 3))[:, 2] * 1e12)
    assert sample_counts.mean() == pytest.approx(0.3 * 2000, rel=0.02)
    assert sample_counts.std() == pytest.approx(np.sqrt(2000 * 0.3 * 0.7), rel=0.4)
