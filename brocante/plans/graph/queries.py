"""Analyses of the graph built from the clean interactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.graph import components, ranking, traversal
from brocante.graph.cores import core_numbers
from brocante.graph.layout import force_layout
from brocante.graph.links import build_event_links, to_undirected
from brocante.graph.reach import estimate_reach
from brocante.operators import graph_tables
from brocante.operators.sketches import SAMPLE_RATES, sample_graph_edges
from brocante.plans.inputs import read_clean_interactions
from brocante.scratch import create_scratch_folder
from brocante.sources.store import Store
from brocante.sources.tables import read_table


def graph_edges_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted edge per vertex pair, labeled with its highest-precedence relationship."""
    return graph_tables.aggregate_edges(read_clean_interactions(spark, data_dir))


def graph_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of each vertex to identify hubs."""
    return graph_tables.compute_vertex_degrees(read_clean_interactions(spark, data_dir))


def graph_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth of the cumulative graph by vertex and edge type."""
    return graph_tables.daily_growth(read_clean_interactions(spark, data_dir))


def graph_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the edges added, retained and removed between consecutive daily graphs."""
    return graph_tables.compute_daily_edge_churn(
        read_clean_interactions(spark, data_dir)
    )


def graph_edge_sample(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] = SAMPLE_RATES,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible edge sample, stratified so that rare purchases are represented."""
    return sample_graph_edges(read_clean_interactions(spark, data_dir), rates, seed)


def graph_seller_neighborhood(
    spark: SparkSession, data_dir: str, seller: str | None = None
) -> DataFrame:
    """Return a seller's three-hop subgraph. Defaults to the seller with the most products."""
    edges = graph_tables.build_edges(read_clean_interactions(spark, data_dir))
    return traversal.seller_neighborhood(edges, seller)


def graph_hop_distances(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute hop distances and shortest paths from a source, by default the highest-degree vertex."""
    return traversal.hop_distances(_load_links(spark, data_dir), source)


def graph_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, including isolated groups that only trade among themselves."""
    return components.connected_components(_load_links(spark, data_dir))


def graph_components_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Initialize the component table from the stored graph, then update it with the interactions."""
    store = Store(spark, work_dir or create_scratch_folder(spark), "components")
    if not store.batch_count():
        components.update_components(
            store, to_undirected(read_table(spark, data_dir, "stored_edges"))
        )
    return components.update_components(store, _load_links(spark, data_dir))


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every user, product and seller."""
    return ranking.pagerank(_load_links(spark, data_dir))


def graph_category_affinity(
    spark: SparkSession, data_dir: str, category: str = "Camping"
) -> DataFrame:
    """Score the affinity of every user, product and seller to the products in a category."""
    events = read_clean_interactions(spark, data_dir)
    seeds = events.filter(F.col("product_cat") == category).select("product_id")
    return ranking.seed_affinity(build_event_links(events), seeds)


def graph_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by their buyers (authorities) and buyers by their sellers (hubs)."""
    return ranking.hubs_and_authorities(read_clean_interactions(spark, data_dir))


def graph_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number to distinguish regular from occasional participants."""
    return core_numbers(_load_links(spark, data_dir))


def graph_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within two and three hops."""
    return estimate_reach(_load_links(spark, data_dir))


def graph_force_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D force-directed layout for visualizing the full graph."""
    return force_layout(_load_links(spark, data_dir))


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_event_links(read_clean_interactions(spark, data_dir))
