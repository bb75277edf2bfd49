"""Distributed training of NumPy models by local gradient descent and parameter averaging (McDonald et al., 2010)."""

import math
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.ordering import integer_divide
from morrow.session import releasing_shuffles, get_shuffle_partitions
from morrow.sources.tables import staging

# Parameter deltas are summed in fixed point at this resolution, so task completion order cannot affect the model.
RESOLUTION = 2.0**-24
# Number of worker deltas summed at each node of the tree aggregation.
FAN_IN = 8

# Maps (parameters it may mutate, one worker's examples, fraction of rounds completed) to updated parameters.
Fit = Callable[[np.ndarray, pa.Table, float], np.ndarray]


def train_by_averaging(
    examples: DataFrame,
    start: np.ndarray,
    fit: Fit,
    *,
    rounds: int,
    epochs: int,
    worker_size: int
) -> np.ndarray:
    """Train for ``epochs`` passes over ``examples`` and return the final parameters.

    Each example needs a ``draw`` hash and a ``size``. The hash partitions examples into ``rounds``, and each round
    into workers with a total size of about ``worker_size``. Every worker runs ``fit`` from the current parameters,
    and the averaged result initialises the next round. The model depends only on the examples, not on the cluster.

    Examples are deduplicated, and empty input returns ``start``. Worker deltas are combined by tree aggregation, so
    each task sums only a few and the driver collects a single total, regardless of the number of workers.
    """
    spark, parameters = examples.sparkSession, start
    with staging(spark) as stage:
        examples = stage(
            examples.distinct().withColumn("round", F.pmod("draw", F.lit(rounds))),
            "round",
        )
        round_sizes = sorted(examples.groupBy("round").agg(F.sum("size")).collect())
        for step, (epoch, (round_id, size)) in enumerate(
            product(range(epochs), round_sizes)
        ):
            num_workers = max(1, math.ceil(size / worker_size))
            round_df = examples.filter(F.col("round") == round_id).withColumn(
                "draw", F.xxhash64("draw", F.lit(epoch))
            )
            round_df = round_df.withColumn(
                "worker", F.pmod("draw", F.lit(num_workers)).cast("int")
            )
            round_df = round_df.repartitionById(
                min(num_workers, get_shuffle_partitions(spark)), "worker"
            )
            parameters = _run_averaging_round(
                round_df,
                num_workers,
                parameters,
                fit,
                step / (epochs * len(round_sizes)),
            )
    return parameters


def _run_averaging_round(
    round_df: DataFrame,
    num_workers: int,
    parameters: np.ndarray,
    fit: Fit,
    progress: float,
) -> np.ndarray:
    def compute_delta(examples: pa.Table) -> pa.Table:
        # The appended 1.0 sums to the worker count, which is the divisor for the average.
        delta = np.append(
            fit(parameters.copy(), examples.sort_by("draw"), progress) - parameters, 1.0
        )
        quantised_delta = np.rint(delta / RESOLUTION).astype(np.int64)
        return pa.table(
            {"worker": examples["worker"][:1], "steps": [quantised_delta.tobytes()]}
        )

    def sum_deltas(deltas: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(delta.as_buffer(), np.int64) for delta in deltas["steps"]
        )
        return pa.table({"worker": deltas["worker"][:1], "steps": [total.tobytes()]})

    partial_sums = round_df.groupBy("worker").applyInArrow(
        compute_delta, "worker int, steps binary"
    )
    while num_workers > 1:
        parent_id = integer_divide(F.col("worker"), FAN_IN).cast("int")
        num_workers = math.ceil(num_workers / FAN_IN)
        by_parent = partial_sums.withColumn("worker", parent_id).repartitionById(
            num_workers, "worker"
        )
        partial_sums = by_parent.groupBy("worker").applyInArrow(
            sum_deltas, partial_sums.schema
        )
    with releasing_shuffles(round_df.sparkSession):
        (root,) = partial_sums.collect()
    totals = np.frombuffer(root.steps, np.int64)
    return (parameters + totals[:-1] / totals[-1]).astype(parameters.dtype)
