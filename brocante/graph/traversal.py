"""Single-source breadth-first search."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.graph.links import (
    Graph,
    cached_graph,
    iterate_until_converged,
    is_self_message,
    iterate,
    own,
    to_undirected,
)
from brocante.operators.joins import salted_lookup_join
from brocante.schema import EDGE_COLUMNS, OFFER
from brocante.scratch import checkpointed
from brocante.session import in_own_session


@in_own_session
def hop_distances(links: DataFrame, source: str | None = None) -> DataFrame:
    """Return each vertex's ``hops`` from the source and ``via``, its lowest-id shortest-path predecessor.

    Both are null for unreachable vertices. The source defaults to the vertex with the highest
    degree.
    """
    with cached_graph(links) as graph:
        initial_state = _init_search(graph.vertices, "degree", source)
        reached = iterate_until_converged(
            graph, initial_state, _expand_frontier, lambda _: F.col("value").isNull()
        ).toDF("id", "hops")
        predecessor = F.min(F.struct("hops", "sender"))["sender"]
        paths = graph.gather(
            reached, hops=own("hops"), via=F.when(own("hops") > 0, predecessor)
        )
        return checkpointed(graph.vertices.select("id").join(paths, "id", "left"))


@in_own_session
def seller_neighborhood(
    edges: DataFrame, seller: str | None = None, radius: int = 3
) -> DataFrame:
    """Return the edges with both endpoints within ``radius`` hops of a seller, ignoring direction.

    Defaults to the seller who offers the most products.
    """
    edges = checkpointed(edges)
    offer_counts = (
        edges.filter(F.col("relationship") == OFFER)
        .groupBy(F.col("src").alias("id"))
        .count()
    )
    with cached_graph(to_undirected(edges)) as graph:
        reached = iterate(
            _init_search(offer_counts, "count", seller),
            partial(_expand_frontier, graph),
            radius,
        )
    hops = reached.select("id", "value")
    return salted_lookup_join(
        edges, src=hops.toDF("src", "src_hops"), dst=hops.toDF("dst", "dst_hops")
    ).select(*EDGE_COLUMNS, "src_hops", "dst_hops")


def _init_search(
    candidates: DataFrame, sort_column: str, source_id: str | None
) -> DataFrame:
    """Return the initial search state for ``source_id``.

    If it is None, use the candidate with the highest ``sort_column``, breaking ties by lowest id.
    """
    if source_id is not None:
        candidates = candidates.filter(F.col("id") == source_id)
    source = candidates.orderBy(F.desc(sort_column), "id").limit(1)
    return source.select("id", F.lit(0).alias("value"), F.lit(True).alias("changed"))


def _expand_frontier(graph: Graph, reached: DataFrame) -> DataFrame:
    """Expand the frontier by one hop and mark newly visited vertices as ``changed``."""
    hops = F.min(F.col("value") + (~is_self_message()).cast("int"))
    return (
        graph.send(reached)
        .filter(F.col("changed") | is_self_message())
        .groupBy("id")
        .agg(
            hops.alias("value"),
            F.bool_and(~is_self_message()).alias("changed"),
            F.lit(False).alias("is_open"),
        )
    )
