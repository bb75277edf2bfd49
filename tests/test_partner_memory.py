"""Tests for per-task memory usage in the correlation partner search."""

import tracemalloc

import numpy as np
import pyarrow as pa

from morrow.models import correlation
from morrow.models.correlation import PartnerSearchSettings, build_series_vectors
from morrow.operators.series import TRADING_DAYS
from tests.support import create_closes_df, random_walk


def test_large_tile_returns_only_top_partners_within_memory_limit():
    values = np.random.default_rng(0).normal(size=(3200, 60)).cumsum(axis=1)
    names = np.array([f"s{i:04}" for i in range(3200)])
    is_left = np.arange(3200) % 2 == 0
    points = pa.StructArray.from_arrays(
        [[np.arange(60, dtype="i4")] * 3200, list(values)], ["day", "value"]
    )
    tile = pa.table(
        {
            "name": names,
            "points": points,
            "row": [0] * 3200,
            "col": [1] * 3200,
            "is_left": is_left,
        }
    )
    tracemalloc.start()
    try:
        top_partners = correlation._top_partners_in_tile(
            tile, PartnerSearchSettings(top=2, min_shared=20), among_themselves=True
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30e6
    strength = np.abs(np.corrcoef(values)) * (is_left[:, None] != is_left)
    ranked = top_partners.sort_by([("name", "ascending"), ("strength", "descending")])
    assert ranked["partner"].to_pylist() == list(
        names[np.argsort(-strength)[:, :2]].ravel()
    )


def test_block_count_scales_with_series_length(spark):
    cores = spark.sparkContext.defaultParallelism
    settings = PartnerSearchSettings(top=1, min_shared=20, points_per_block=200)
    for days in (50, 100):
        closes = create_closes_df(
            spark, **{f"s{seed}": random_walk(seed, days) for seed in range(4 * cores)}
        )
        assigned_df, num_blocks = correlation._assign_blocks(
            build_series_vectors(closes, TRADING_DAYS, "price"), settings
        )
        assert (assigned_df.count(), num_blocks) == (4 * cores, cores * days // 50)
