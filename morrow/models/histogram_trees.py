"""Distributed histogram-based gradient boosting: tasks build partial histograms and Spark aggregates them.

The objective, settings and output ``MODEL`` schema match ``morrow.models.trees``. Bin edges come from each feature's
global quantiles. Rows are binned once into blocks of about one byte per value, which are cached on the executors.
Only histograms are transferred during training, and their size depends on the settings rather than the row count.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.jvm import JavaFunctions, call_with_struct, java_row
from morrow.models.trees import HELPERS, MODEL, settings_struct
from morrow.settings import TreeSettings
from morrow.sources.tables import staging

BINS = 256
# Histogram size doubles with each tree level, reaching half a megabyte per feature at this depth.
MAX_DEPTH = 8
# Checkpoint interval for the blocks, in trees. A lost block is recovered by replaying the trees since the last write.
TREES_PER_REWRITE = 100

_NODE = np.dtype([("feature", "<f8"), ("value", "<f8"), ("gain", "<f8")])
_ENCODE = "morrow_encode_bins"
_GROW_ALONE = "morrow_grow_alone"
_KERNEL = JavaFunctions(
    "morrow.models.kernels.PooledTrees",
    {_ENCODE: ("Encode", "binary"), _GROW_ALONE: ("GrowAlone", "binary")},
    HELPERS,
)


def fit_on_histograms(
    examples: DataFrame,
    settings: TreeSettings,
    rows_per_task: int,
    first_rate: float | None = None,
) -> DataFrame | None:
    """Train on all ``examples`` and return a single row with the ``model``, or None if the input is empty.

    Each example needs an array of finite feature ``values``, a finite ``label``, and a 64-bit hash ``key`` that
    determines which trees sample it. The input is scanned several times, so it should be a table or a checkpoint.
    The model is independent of row order and of ``rows_per_task``, which only limits the block size.
    If set, ``first_rate`` overrides the learning rate for the first tree.
    """
    if settings.depth > MAX_DEPTH:
        raise ValueError(
            f"trees on histograms can be {MAX_DEPTH} deep at most, got {settings.depth}"
        )
    spark = examples.sparkSession
    num_rows, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if not num_rows:
        return None
    # Fixed-point unit chosen so that the sum of all residuals fits in 64 bits with 32x headroom.
    unit = 2.0 ** (math.frexp(num_rows * (max_label - min_label))[1] - 58)
    shifted_label_sum = F.sum(F.rint((F.col("label") - min_label) / unit).cast("long"))
    base_score = (
        min_label + examples.agg(shifted_label_sum).first()[0] * unit / num_rows
    )
    bin_edges, medians = _compute_bin_edges_and_medians(examples, num_rows)

    _KERNEL.register(spark)
    residual = F.col("label") - base_score
    record = call_with_struct(
        _ENCODE,
        values=F.col("values"),
        cuts=bin_edges.tobytes(),
        key=F.col("key"),
        residual=residual,
    )
    # Each tree level waits for the slowest core, so give every core the same number of blocks to avoid stragglers.
    cores = spark.sparkContext.defaultParallelism
    num_tasks = (
        1
        if num_rows <= rows_per_task
        else cores * math.ceil(num_rows / (cores * rows_per_task))
    )
    records = examples.select(
        F.pmod("key", F.lit(num_tasks)).cast("int").alias("task"),
        record.alias("record"),
    )
    blocks = (
        records.repartitionById(num_tasks, "task")
        .groupBy("task")
        .agg(F.listagg("record").alias("block"))
    )
    booster = _Booster(
        settings, first_rate or settings.learning_rate, len(bin_edges), unit
    )
    nodes = (
        booster.grow_alone(blocks)
        if num_tasks == 1
        else booster.grow_together(blocks, cores)
    )

    summary = {
        "train_rows": min(num_rows, 2**31 - 1),
        "target_min": min_label,
        "target_max": max_label,
        "base": base_score,
    }
    fields = summary | {"medians": medians} | _build_tree_fields(nodes, bin_edges)
    model = spark.createDataFrame(
        pa.table({name: [value] for name, value in fields.items()})
    )
    return model.select(F.struct("*").cast(MODEL).alias("model"))


@dataclass(frozen=True)
class _Booster:
    """Trains trees on blocks of binned rows with ``width`` features, returning a node array with one row per tree."""

    settings: TreeSettings
    first_rate: float
    width: int
    unit: float

    def grow_alone(self, blocks: DataFrame) -> np.ndarray:
        """Train all trees in one Spark job, since a single block needs no synchronisation."""
        nodes = self._leaves(self.settings.trees)
        trained_nodes = call_with_struct(
            _GROW_ALONE, block=F.col("block"), **self._arguments(nodes, 0)
        )
        (row,) = blocks.select(trained_nodes.alias("nodes")).collect()
        return np.frombuffer(row.nodes, _NODE).reshape(nodes.shape)

    def grow_together(self, blocks: DataFrame, cores: int) -> np.ndarray:
        """Train with one Spark job per tree level. Blocks are cached, and staged to survive executor loss."""
        spark, tree_batches = blocks.sparkSession, []
        grower = _KERNEL.instance(spark, "GrowTogether")
        schema = blocks._jdf.schema()
        with ExitStack() as resources:
            for tree_offset in range(0, self.settings.trees, TREES_PER_REWRITE):
                # Release the previous blocks as soon as the new ones are written.
                with resources.pop_all():
                    staged = resources.enter_context(staging(spark))(blocks)
                    cached_blocks = grower.hold(
                        staged.repartitionById(cores, "task")._jdf.javaRDD(), self.width
                    )
                    resources.callback(grower.release, cached_blocks)
                nodes = self._leaves(
                    min(TREES_PER_REWRITE, self.settings.trees - tree_offset)
                )
                trained_nodes = grower.grow(
                    cached_blocks,
                    java_row(spark, **self._arguments(nodes, tree_offset)),
                )
                tree_batches.append(
                    np.frombuffer(trained_nodes, _NODE).reshape(nodes.shape)
                )
                residual_rdd = grower.subtract(
                    cached_blocks,
                    java_row(spark, **self._arguments(tree_batches[-1], tree_offset)),
                )
                blocks = DataFrame(
                    spark._jsparkSession.createDataFrame(residual_rdd, schema), spark
                )
        return np.concatenate(tree_batches)

    def _leaves(self, trees: int) -> np.ndarray:
        return np.full(
            (trees, 2 ** (self.settings.depth + 1) - 1), np.array((-1, 0, 0), _NODE)
        )

    def _arguments(
        self, nodes: np.ndarray, earlier: int
    ) -> dict[str, Column | bytes | float]:
        """Build the JVM kernel arguments for the trees in ``nodes``. ``earlier`` is the number of preceding trees."""
        return vars(self) | {
            "settings": settings_struct(self.settings),
            "nodes": nodes.tobytes(),
            "earlier": earlier,
        }


def _compute_bin_edges_and_medians(
    examples: DataFrame, rows: int
) -> tuple[np.ndarray, list[float]]:
    """Return each feature's ``BINS`` ascending bin edges, padded with infinity, and its median.

    Values are counted at single precision, which bounds each feature's cardinality, and the counts make the quantiles
    exact and deterministic. A feature with at most ``BINS`` distinct values gets one bin per value.
    """
    feature_values = examples.select(
        F.posexplode(F.col("values").cast("array<float>")).alias("feature", "value")
    )
    counts = feature_values.groupBy(
        "feature", F.col("value").cast("double").alias("value")
    ).count()
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    cumulative_count = F.sum("count").over(ordered_window)
    quantile_bin = F.floor((cumulative_count - F.col("count") / 2) * BINS / rows)
    bin_id = F.when(
        F.count("*").over(feature_window) <= BINS, F.row_number().over(ordered_window)
    ).otherwise(quantile_bin)
    binned = counts.withColumns(
        {
            "bin": bin_id,
            "upper_half": F.when(2 * cumulative_count > rows, F.col("value")),
        }
    )
    is_bin_end = F.lead("bin").over(ordered_window) > F.col("bin")
    next_value = F.lead("value").over(ordered_window)
    with_edges = binned.withColumn(
        "cut", F.when(is_bin_end, (F.col("value") + next_value) / 2)
    )
    feature_stats = sorted(
        with_edges.groupBy("feature")
        .agg(F.sort_array(F.collect_list("cut")), F.min("upper_half"))
        .collect()
    )
    bin_edges = [
        edges + [math.inf] * (BINS - len(edges)) for _, edges, _ in feature_stats
    ]
    return np.array(bin_edges, "<f8"), [median for _, _, median in feature_stats]


def _build_tree_fields(nodes: np.ndarray, cuts: np.ndarray) -> dict[str, np.ndarray]:
    """Build the tree fields of a ``MODEL``, converting bin indices to split thresholds."""
    num_trees, nodes_per_tree = nodes.shape
    feature = nodes["feature"].astype(int).ravel()
    value = nodes["value"].flatten()
    gain = nodes["gain"].ravel()
    is_split = feature >= 0
    value[is_split] = cuts[feature[is_split], value[is_split].astype(int)]
    return {
        "splits": np.bincount(feature[is_split], minlength=len(cuts)),
        "gain": np.bincount(feature[is_split], gain[is_split], len(cuts)),
        "roots": np.arange(num_trees) * nodes_per_tree,
        "node_feature": feature,
        "node_child": np.tile(np.arange(1, nodes_per_tree + 1), num_trees),
        "node_value": value,
    }
