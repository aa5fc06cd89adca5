"""Undirected graph representation for the graph algorithms, optimized for iterative joins.

Arcs are partitioned and sorted by sender once. Each iteration joins them to one row per vertex
without reshuffling them, and shuffles only each task's partial aggregates per receiver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows
from brocante.operators.joins import HotKeys, compute_skew_threshold
from brocante.scratch import checkpointed, materialize_to_parquet
from brocante.session import overrides

STEPS_PER_CHECKPOINT = 5

# Use one partition per core, unless the number of links per partition would fall outside this range.
MIN_LINKS_PER_PARTITION = 25_000
MAX_LINKS_PER_PARTITION = 2_000_000


def to_undirected(edges: DataFrame) -> DataFrame:
    """Deduplicate edges into links with ``src <= dst``. Self-loops are kept so no vertex is dropped."""
    return edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def build_event_links(events: DataFrame) -> DataFrame:
    """Build undirected product-user and product-seller links from cleaned events."""
    participant_id = F.explode(F.array("user_id", "seller_id"))
    return to_undirected(
        events.select(participant_id.alias("src"), F.col("product_id").alias("dst"))
    )


def to_bidirectional(links: DataFrame) -> DataFrame:
    """Explode each link into two (``id``, ``neighbor``) rows, one per direction."""
    src, dst = F.col("src"), F.col("dst")
    return links.select(
        explode_rows({"id": src, "neighbor": dst}, {"id": dst, "neighbor": src})
    )


def get_vertex_degrees(links: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``id`` in the output of `to_undirected`, not counting self-loops."""
    return (
        to_bidirectional(links)
        .groupBy("id")
        .agg(F.count_if(F.col("id") != F.col("neighbor")).alias("degree"))
    )


@dataclass(frozen=True)
class Arcs:
    """Cached (``id``, ``neighbor``) rows, with each hub's rows salted across partitions.

    With ``by_receiver``, partitions are sorted by receiver, so a task aggregates one receiver at a
    time and keeps only its senders in memory. This is worthwhile for wide rows.
    """

    rows: DataFrame
    hubs: HotKeys
    by_receiver: bool

    def send(self, values: DataFrame) -> DataFrame:
        """Send each vertex's row along its arcs, as messages from ``sender`` to the receiver ``id``."""
        payload_columns = [name for name in values.columns if name != "id"]
        senders = self.hubs.copy(values, ["id"])
        if self.by_receiver:
            senders = senders.hint("shuffle_hash")
        return self.rows.join(senders, self.hubs.join_key(["id"])).select(
            F.col("neighbor").alias("id"), F.col("id").alias("sender"), *payload_columns
        )

    def gather(self, values: DataFrame, **aggregates: Column) -> DataFrame:
        """Call `send` and aggregate the messages by receiver."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.send(values).groupBy("id").agg(*agg_exprs)


@dataclass(frozen=True)
class Graph(Arcs):
    """Arcs in both directions for every link, plus the materialized ``vertices`` (``id``, ``degree``).

    Every vertex, even an isolated one, also has a self-loop that delivers its own row (see `own`).
    """

    vertices: DataFrame


def is_self_message() -> Column:
    """Return a predicate matching messages that a vertex sent to itself."""
    return F.col("id") == F.col("sender")


def own(name: str) -> Column:
    """Return an aggregate that selects column ``name`` from a vertex's self-message."""
    return F.max(F.when(is_self_message(), F.col(name)))


def neighbor_value(value: Column) -> Column:
    """Return ``value``, or null for self-messages so that aggregates skip them."""
    return F.when(~is_self_message(), value)


def is_small_graph(links: DataFrame) -> bool:
    """Return whether there are too few materialized links to benefit from parallelism."""
    return links.count() < MIN_LINKS_PER_PARTITION


def get_num_partitions(spark: SparkSession, count: int, most: int) -> int:
    """Return the number of partitions for ``count`` links, with no more than ``most`` per partition."""
    parallelism = min(
        count // MIN_LINKS_PER_PARTITION + 1, spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(count / most))


@contextmanager
def planned_for(
    links: DataFrame, per_partition: int = MAX_LINKS_PER_PARTITION
) -> Iterator[int]:
    """Temporarily configure the session for iterating over materialized links, and yield the link count.

    Algorithms call this under `in_own_session`, so the caller's other queries are unaffected.
    All iterations use the same partition count, sized to the links, so their tables stay co-partitioned.
    AQE and broadcast joins are then unnecessary, and every iteration can reuse the same generated code.
    """
    spark = links.sparkSession
    num_links = links.count()
    num_partitions = get_num_partitions(spark, num_links, per_partition)
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with overrides(spark, conf):
        yield num_links


@contextmanager
def cached_arcs(
    arcs: DataFrame, hubs: HotKeys | None = None, by_receiver: bool = False
) -> Iterator[Arcs]:
    """Partition, sort and temporarily cache materialized arcs as `Arcs`. Use inside `planned_for`."""
    hubs = hubs or HotKeys.find(arcs, ["id"])
    join_key = hubs.join_key(["id"])
    sort_key = ["neighbor"] if by_receiver else join_key
    conf = {"spark.sql.execution.replaceHashWithSortAgg": "true"} if by_receiver else {}
    cached_df = (
        hubs.scatter(arcs, ["id"])
        .repartition(*join_key)
        .sortWithinPartitions(*sort_key)
        .persist()
    )
    try:
        with overrides(arcs.sparkSession, conf):
            yield Arcs(cached_df, hubs, by_receiver)
    finally:
        cached_df.unpersist()


@contextmanager
def cached_graph(
    links: DataFrame,
    by_receiver: bool = False,
    per_partition: int = MAX_LINKS_PER_PARTITION,
) -> Iterator[Graph]:
    """Cache the output of `to_undirected` as a `Graph` for the duration of the context.

    If an executor is lost, its partitions are recomputed from tables on shared storage. Checkpoints
    do not work here: Spark ignores a cache built on a partitioned checkpoint when a plan reads it twice.
    """
    links = materialize_to_parquet(links)
    is_not_loop = F.col("id") != F.col("neighbor")
    with planned_for(links, per_partition) as num_links:
        vertices = materialize_to_parquet(get_vertex_degrees(links))
        self_loops = vertices.select("id", F.col("id").alias("neighbor"))
        hubs = HotKeys.largest(
            vertices,
            ["id"],
            "degree",
            compute_skew_threshold(links.sparkSession, 2 * num_links),
        )
        with cached_arcs(
            to_bidirectional(links).filter(is_not_loop).unionByName(self_loops),
            hubs,
            by_receiver,
        ) as arcs:
            yield Graph(arcs.rows, hubs, by_receiver, vertices)


Step = Callable[[DataFrame], DataFrame]


def iterate(
    state: DataFrame, step: Step, times: int = STEPS_PER_CHECKPOINT
) -> DataFrame:
    """Apply ``step`` for ``times`` iterations, checkpointing periodically and after the last one."""
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == times:
            state = checkpointed(state)
    return state


def iterate_until_converged(
    graph: Graph,
    state: DataFrame,
    step: Callable[[Graph, DataFrame], DataFrame],
    may_change: Callable[[DataFrame], Column],
) -> DataFrame:
    """Apply ``step`` until no vertex is marked ``changed``, pruning the graph as vertices converge.

    The state has a non-increasing ``value`` and an ``is_open`` flag for vertices that may still change.
    ``may_change`` takes the changed rows and returns a predicate on ``value`` that must match all such
    active vertices, including those with no state yet. Once at most half of the links touch an active
    vertex, iteration continues on that subgraph. Returns ``id`` and ``value`` for every vertex with a value.
    """
    (total_degree,) = graph.vertices.agg(F.sum("degree")).first()
    while True:
        state = iterate(state, partial(step, graph))
        changed = state.filter("changed")
        if changed.isEmpty():
            return state.select("id", "value")
        is_open = F.coalesce("is_open", F.lit(True)) & may_change(changed)
        active_vertices = graph.vertices.join(state, "id", "left").filter(is_open)
        if 4 * (active_vertices.agg(F.sum("degree")).first()[0] or 0) < total_degree:
            break
    links = to_undirected(
        graph.send(active_vertices.select("id"))
        .filter(~is_self_message())
        .toDF("src", "dst")
    )
    with cached_graph(links) as subgraph:
        initial_state = state.withColumn("is_open", is_open).join(
            subgraph.vertices, "id", "left_semi"
        )
        updates = iterate_until_converged(
            subgraph, materialize_to_parquet(initial_state), step, may_change
        )
    return materialize_to_parquet(
        state.select("id", "value")
        .union(updates)
        .groupBy("id")
        .agg(F.min("value").alias("value"))
    )
