"""Per-series correlation matrices and top-k search for the most strongly correlated series."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrow.models.kernels.dependence import pairwise_correlations
from morrow.operators.series import SeriesSpec
from morrow.session import checkpoint
from morrow.sources.tables import staging

MAX_TASKS_PER_CORE = 64
# Tiles are processed in square chunks of this many series per side, so working memory does not grow with block size.
SERIES_PER_SQUARE = 256

_FIND = np.dtype(
    [("partner", "i8"), ("pair_rows", "i8"), ("correlation", "f8"), ("strength", "f8")]
)


@dataclass(frozen=True)
class PartnerSearchSettings:
    """Settings for the top-k partner search.

    A pair needs at least ``min_shared`` overlapping dates, over which both series vary by more than ``min_spread``.

    ``series_per_block`` and ``points_per_block`` bound task memory regardless of series length, and
    ``copies_per_pass`` bounds shuffle disk usage. None of these three affects the result.
    """

    top: int
    min_shared: int
    min_spread: float = 0.0
    series_per_block: int = 12_000
    copies_per_pass: int = 16
    points_per_block: int = 2_000_000


def correlation_matrix(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the correlation of every ordered pair of columns within each series.

    Each pair uses the rows where both columns are non-null, counted in ``pair_rows``. The correlation
    is null if either column is constant over those rows. A few matrix products per series cover all
    pairs, which is much cheaper than one aggregate per pair.
    """

    def correlate(series: pa.Table) -> pa.Table:
        values = np.array([series[name].to_numpy() for name in columns], float)
        pair_counts, correlation = pairwise_correlations(
            values, values, min_shared=2, min_spread=0
        )
        pair_columns = {
            "column_a": np.repeat(columns, len(columns)),
            "column_b": np.tile(columns, len(columns)),
            "pair_rows": pair_counts.ravel(),
            "correlation": pa.array(correlation.ravel(), from_pandas=True),
        }
        return pa.table(
            {key: pa.repeat(series[key][0], pair_counts.size) for key in keys}
            | pair_columns
        )

    pair_schema = StructType.fromDDL(
        "column_a string, column_b string, pair_rows bigint, correlation double"
    )
    output_schema = StructType([*rows.select(*keys).schema, *pair_schema])
    return (
        rows.select(*keys, *columns)
        .groupBy(*keys)
        .applyInArrow(correlate, output_schema)
    )


def build_series_vectors(rows: DataFrame, spec: SeriesSpec, column: str) -> DataFrame:
    """Build the input to ``find_strongest_partners``: one row per series with its ``name`` and non-null ``points``."""
    (key,) = spec.keys
    point = F.struct(F.unix_date(spec.time).alias("day"), F.col(column).alias("value"))
    return (
        rows.where(F.isnotnull(column))
        .groupBy(F.col(key).alias("name"))
        .agg(F.collect_list(point).alias("points"))
    )


def find_strongest_partners(
    series: DataFrame,
    settings: PartnerSearchSettings,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return each series' top-k partners by absolute correlation. ``candidates`` defaults to the other series.

    Correlations use the overlapping dates of each pair. Ties at nine decimal places are broken by name.

    The search is exact but never materialises the cross join. Both sides are hash-partitioned into blocks.
    Each task takes a tile (one block from each side), compares the blocks using matrix products and emits
    only the top-k per series. A block is replicated once per tile, so large searches run in multiple passes.
    Each pass merges its matches into the running top-k and then releases its shuffle files.
    """
    left, num_left_blocks = _assign_blocks(series, settings)
    if is_self_join := candidates is None:
        # Correlation is symmetric, so one tile covers both of its blocks and only the upper triangle is needed.
        num_tiles = num_left_blocks * (num_left_blocks + 1) // 2
        replication_factor = num_left_blocks
        tiled_df = _replicate_across_blocks(left, num_left_blocks).selectExpr(
            "name",
            "points",
            "least(block, other) AS row",
            "greatest(block, other) AS col",
            "block <= other AS is_left",
        )
    else:
        right, num_right_blocks = _assign_blocks(candidates, settings)
        num_tiles = num_left_blocks * num_right_blocks
        replication_factor = (
            2
            * num_left_blocks
            * num_right_blocks
            / (num_left_blocks + num_right_blocks)
        )
        left = _replicate_across_blocks(left, num_right_blocks).selectExpr(
            "name", "points", "block AS row", "other AS col", "true AS is_left"
        )
        right = _replicate_across_blocks(right, num_left_blocks).selectExpr(
            "name", "points", "other AS row", "block AS col", "false AS is_left"
        )
        tiled_df = left.unionByName(right)

    cores = series.sparkSession.sparkContext.defaultParallelism
    num_passes = min(
        math.ceil(replication_factor / settings.copies_per_pass),
        math.ceil(num_tiles / cores),
    )
    num_tasks = min(math.ceil(num_tiles / num_passes), MAX_TASKS_PER_CORE * cores)

    def search_pass(pass_index: int) -> DataFrame:
        return (
            tiled_df.where((F.col("row") + F.col("col")) % num_passes == pass_index)
            .repartition(num_tasks, "row", "col")
            .groupBy("row", "col")
            .applyInArrow(
                lambda tile: _top_partners_in_tile(tile, settings, is_self_join),
                "name string, partner string, pair_rows bigint, correlation double, strength double",
            )
        )

    top_k = _ranked(search_pass(0), settings.top)
    if num_passes > 1:
        with staging(series.sparkSession) as stage:
            for pass_index in range(1, num_passes):
                top_k = _ranked(
                    stage(top_k.drop("rank")).union(search_pass(pass_index)),
                    settings.top,
                )
            top_k = checkpoint(top_k)
    return top_k.select("name", "rank", "partner", "pair_rows", "correlation")


def _ranked(finds: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("strength"), "partner")
    )
    return finds.withColumn("rank", rank).where(F.col("rank") <= top)


def _assign_blocks(
    series: DataFrame, settings: PartnerSearchSettings
) -> tuple[DataFrame, int]:
    """Drop series too short or too flat to match, and hash the rest into enough blocks to use all cores."""
    has_spread = (
        F.array_max("points.value") - F.array_min("points.value") > settings.min_spread
    )
    series = series.where((F.size("points") >= settings.min_shared) & has_spread)
    # A struct of two primitive arrays is a third of the size of an array of structs.
    series = checkpoint(
        series.withColumn(
            "points", F.expr("struct(points.day AS day, points.value AS value)")
        )
    )
    cores = series.sparkSession.sparkContext.defaultParallelism
    num_series, num_points = series.agg(
        F.count("*"), F.sum(F.size("points.day"))
    ).first()
    num_blocks = math.ceil(
        max(
            num_series / settings.series_per_block,
            (num_points or 0) / settings.points_per_block,
            math.sqrt(cores),
        )
    )
    return (
        series.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(num_blocks))),
        num_blocks,
    )


def _replicate_across_blocks(series: DataFrame, blocks: int) -> DataFrame:
    return series.withColumn("other", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))


def _top_partners_in_tile(
    tile: pa.Table, settings: PartnerSearchSettings, among_themselves: bool
) -> pa.Table:
    """Return the top partners within one tile. Series are indexed in name order, and each keeps a running top-k."""
    name_order = pc.sort_indices(tile["name"]).to_numpy()
    is_left = tile["is_left"].to_numpy()[name_order]
    left_chunks, right_chunks = (
        np.split(side, range(SERIES_PER_SQUARE, len(side), SERIES_PER_SQUARE))
        for side in (np.flatnonzero(is_left), np.flatnonzero(~is_left))
    )
    on_diagonal = among_themselves and tile["row"][0] == tile["col"][0]
    points = tile["points"].combine_chunks()
    top_k = np.full(
        (len(tile), min(settings.top, len(tile))),
        np.array((0, 0, np.nan, np.nan), _FIND),
    )
    for rows, columns in (
        combinations_with_replacement(left_chunks, 2)
        if on_diagonal
        else product(left_chunks, right_chunks)
    ):
        values = np.split(
            _pivot_by_day(points.take(name_order[np.append(rows, columns)])),
            [len(rows)],
        )
        pair_counts, correlation = pairwise_correlations(
            *values, settings.min_shared, settings.min_spread
        )
        if rows is columns:
            correlation = (correlation + correlation.T) / 2
            np.fill_diagonal(correlation, np.nan)
        elif among_themselves:
            top_k[columns] = _update_top_partners(
                top_k[columns], rows, pair_counts.T, correlation.T
            )
        top_k[rows] = _update_top_partners(
            top_k[rows], columns, pair_counts, correlation
        )
    series_idx, rank_idx = np.nonzero(~np.isnan(top_k["strength"]))
    matches = {field: top_k[field][series_idx, rank_idx] for field in _FIND.names}
    names = tile["name"].take(name_order)
    return pa.table(
        {"name": names.take(series_idx)}
        | matches
        | {"partner": names.take(matches["partner"])}
    )


def _pivot_by_day(points: pa.StructArray) -> np.ndarray:
    """Pivot points into a matrix with one row per series and one column per day present in any series."""
    days = points.field("day").flatten().to_numpy()
    days = days - days.min(initial=0)
    is_present = np.bincount(days) > 0
    values = np.full((len(points), is_present.sum()), np.nan)
    values[
        pc.list_parent_indices(points.field("day")), (is_present.cumsum() - 1)[days]
    ] = points.field("value").flatten()
    return values


def _update_top_partners(
    top_k: np.ndarray, partners: np.ndarray, shared: np.ndarray, correlation: np.ndarray
) -> np.ndarray:
    """Merge new ``partners`` into each row's ``top_k``. Partners must be in name order, which breaks ties."""
    strength = np.abs(correlation).round(9)
    k = top_k.shape[1]
    top_idx = np.argsort(-strength, axis=1, kind="stable")[:, :k]
    fields = (
        np.take_along_axis(matrix, top_idx, axis=1)
        for matrix in (shared, correlation, strength)
    )
    merged = np.hstack(
        [top_k, np.rec.fromarrays([partners[top_idx], *fields], dtype=_FIND)]
    )
    return np.take_along_axis(
        merged, np.lexsort((merged["partner"], -merged["strength"]))[:, :k], axis=1
    )
