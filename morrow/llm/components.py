"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.llm.salting import join_salted

# Edges are far fewer and smaller than the documents that the session's partition count is tuned for.
EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``node`` and its ``component`` for the graph with edges between columns ``a`` and ``b``.

    A component is identified by its smallest node, which gets no row of its own. Each step reconnects edges to
    smaller nodes without increasing the edge count, until every component is a star. Adjacency lists are never
    collected: minimum neighbours are aggregated and joined back with salting, which spreads the edges of high-degree
    nodes across tasks.
    """
    low = F.col("low")
    high = F.col("high")
    least = F.col("least")
    edges = stage(
        input_edges.select(
            F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
        ).filter(low < high)
    )
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_TASK),
        input_edges.sparkSession.sparkContext.defaultParallelism,
    )

    def find_min_neighbours(edges: DataFrame) -> DataFrame:
        min_neighbours = edges.groupBy("high").agg(
            F.min(low).alias("least"), (F.min(low) < F.max(low)).alias("forks")
        )
        return stage(min_neighbours.coalesce(num_partitions))

    while True:
        min_neighbours = find_min_neighbours(edges)
        needs_small_star = not min_neighbours.filter("forks").isEmpty()
        if needs_small_star:
            # Small star: connect each node and its smaller neighbours to the smallest of them.
            small_star = join_salted(edges, min_neighbours, ["high"]).coalesce(
                num_partitions
            )
            small_star = small_star.select(
                least.alias("low"),
                F.when(low == least, high).otherwise(low).alias("high"),
            )
            edges = stage(small_star.distinct().coalesce(num_partitions))
            min_neighbours = find_min_neighbours(edges)
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        large_star = join_salted(
            edges, min_neighbours.select(high.alias("low"), least), ["low"], "left"
        ).coalesce(num_partitions)
        large_star = large_star.groupBy(
            F.coalesce(least, low).alias("low"), "high"
        ).agg(F.count(least).alias("moves"))
        edges = stage(large_star.coalesce(num_partitions))
        if not needs_small_star and edges.filter(F.col("moves") > 0).isEmpty():
            return edges.select(high.alias("node"), low.alias("component"))
