"""K-core decomposition by iterated h-indices (Lü et al. 2016).

A vertex's upper bound is initialized to its degree, then updated to the largest h such that h of its
neighbors have a bound of at least h. Bounds never increase, and converge to the core numbers for all k at once.

One decrease can cascade into many others, so large graphs need many iterations and run on packed blocks.
On small graphs, job startup overhead dominates, so a join-based version runs several iterations per job.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brocante.graph.blocks import Block, block_graph
from brocante.graph.links import (
    Graph,
    cached_graph,
    iterate_until_converged,
    is_self_message,
    is_small_graph,
    own,
)
from brocante.scratch import passing_tables
from brocante.session import in_own_session


@in_own_session
def core_numbers(links: DataFrame) -> DataFrame:
    """Return each vertex's ``degree`` and ``core_number``, the largest k whose k-core contains it."""
    with passing_tables(links.sparkSession) as materialize:
        links = materialize(links)
        bounds = (
            _compute_cores_with_joins(links)
            if is_small_graph(links)
            else _compute_cores_in_blocks(links)
        )
    return bounds.select(
        "id", "degree", F.col("value").cast("int").alias("core_number")
    )


def _compute_cores_in_blocks(links: DataFrame) -> DataFrame:
    with block_graph(links) as graph:
        bounds = graph.state_of(F.col("degree").cast("int"))
        while True:
            bounds = graph.step(
                bounds,
                _compute_h_indices,
                report=lambda block, updated: [np.sum(updated < block.values)],
            )
            if bounds.filter(F.col("figures")[0] > 0).isEmpty():
                return graph.rows(bounds, "value")


def _compute_h_indices(block: Block) -> np.ndarray:
    """Return a block's updated bounds, recomputing only those with too few supporting neighbors."""
    bounds = block.values.copy()
    arcs = [
        (np.repeat(tile.members, tile.sizes), tile.received) for tile in block.tiles
    ]
    support = block.degrees.astype(np.int64)
    for receivers, neighbor_bounds in arcs:
        np.subtract.at(support, receivers[neighbor_bounds < bounds.take(receivers)], 1)
    is_stale = support < bounds
    if is_stale.any():
        # Build a histogram of neighbor bounds per stale vertex, with bins from its own bound down to 1.
        levels = np.where(is_stale, bounds, 0).astype(np.int32)
        ends = np.cumsum(levels, dtype=np.int32)
        bins = np.zeros(ends[-1], np.int32)
        for receivers, neighbor_bounds in arcs:
            arc_indices = np.flatnonzero(is_stale.take(receivers))
            targets = receivers[arc_indices]
            np.add.at(
                bins,
                ends[targets]
                - np.minimum(neighbor_bounds[arc_indices], levels[targets]),
                np.int32(1),
            )
        levels = levels[is_stale]
        ends = ends[is_stale]
        degrees = block.degrees[is_stale]
        bins[ends[:-1]] -= degrees[:-1]
        is_supported = np.cumsum(bins, out=bins) >= np.repeat(ends, levels) - np.arange(
            len(bins), dtype=np.int32
        )
        bounds[is_stale] = np.add.reduceat(is_supported, ends - levels, dtype=np.int32)
    return bounds.astype(np.min_scalar_type(bounds.max()))


def _compute_cores_with_joins(links: DataFrame) -> DataFrame:
    with cached_graph(links) as graph:
        initial_state = graph.vertices.toDF("id", "value").withColumn(
            "is_open", F.lit(True)
        )
        bounds = iterate_until_converged(
            graph, initial_state, _tighten_bounds, _may_be_affected
        )
    return graph.vertices.join(bounds, "id")


def _tighten_bounds(graph: Graph, bounds: DataFrame) -> DataFrame:
    # Pre-aggregate neighbors by bound. A graph with m links has fewer than 2 * sqrt(m)
    # distinct bounds, so the window sort stays small even for a hub.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("value"))
    )
    is_open = F.max("is_open")
    previous = F.max("before")
    bound = F.when(is_open, F.max("value")).otherwise(previous)
    return (
        graph.send(bounds.select("id", "value", "is_open"))
        .groupBy("id", "value")
        .agg(
            F.count_if(~is_self_message()).alias("count"),
            own("value").alias("before"),
            own("is_open").alias("is_open"),
        )
        .withColumn("value", F.least("value", cumulative_count))
        .groupBy("id")
        .agg(
            bound.alias("value"),
            previous.alias("before"),
            is_open.alias("is_open"),
            (bound < previous).alias("changed"),
        )
    )


def _may_be_affected(changed: DataFrame) -> Column:
    """Return a predicate matching the bounds that may still decrease.

    A decrease from a to b can only lower bounds in the range (b, a], and never below b.
    """
    min_bound, max_bound = changed.agg(F.min("value"), F.max("before")).first()
    return F.col("value").between(min_bound + 1, max_bound)
