"""Connected components using randomized label propagation and graph contraction.

Each vertex starts with a random label and takes the minimum label within a few hops. Vertices with
the same label are then contracted into one vertex of a much smaller graph. The number of contraction
rounds is logarithmic in the graph's size and does not depend on its diameter.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.graph.links import cached_graph, iterate, to_undirected
from brocante.operators.graph_tables import get_endpoint_ids
from brocante.operators.joins import skew_aware_join, salted_join, salted_lookup_join
from brocante.scratch import materialize_to_parquet
from brocante.session import in_own_session
from brocante.sources.store import Store, Table
from brocante.sources.tables import conform_to_schema

COMPONENTS = Table(
    "components",
    "id string, old_component string, component string, nb_merged bigint",
    whole=True,
)


def connected_components(links: DataFrame) -> DataFrame:
    """Return each vertex's ``component`` (the smallest id in it) and ``component_size``."""
    return assign_group_ids(_label_components(links), "component")


def update_components(store: Store, links: DataFrame) -> DataFrame:
    """Incrementally update the stored components with new edges and commit the result.

    Each row also includes the vertex's ``old_component`` and ``nb_merged``, the number of previous
    components merged into its new one.
    """
    if store.batch_count():
        components_df = _merge_new_links(
            store.read(COMPONENTS), materialize_to_parquet(links)
        )
    else:
        components_df = conform_to_schema(
            connected_components(links), COMPONENTS.schema
        ).fillna({"nb_merged": 0})
    with store.next_batch() as batch:
        return batch.write(COMPONENTS, components_df)


def assign_group_ids(members: DataFrame, group_col: str) -> DataFrame:
    """Replace ``label`` in materialized ``members`` with the group's smallest id, and add the group size."""
    groups = members.groupBy("label").agg(
        F.min("id").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return skew_aware_join(members, groups, "label").drop("label")


def _merge_new_links(existing_df: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components using only the new edges, contracting each existing component to its ``anchor`` vertex."""
    members = materialize_to_parquet(
        existing_df.select("id", F.col("component").alias("old_component"))
        .join(get_endpoint_ids(links), "id", "full")
        .withColumn("anchor", F.coalesce("old_component", "id"))
    )
    anchors = members.select("id", "anchor")
    contracted_links = salted_lookup_join(
        links, src=anchors.toDF("src", "a"), dst=anchors.toDF("dst", "b")
    )
    labels = _label_components(
        to_undirected(contracted_links.select("a", "b").toDF("src", "dst"))
    )
    groups = (
        labels.join(members, "id")
        .groupBy("label")
        .agg(
            F.min("id").alias("component"), F.count("old_component").alias("nb_merged")
        )
    )
    updates_df = salted_join(labels, groups, "label").withColumnRenamed("id", "anchor")
    return (
        salted_join(members, updates_df, "anchor", "left")
        .withColumn("component", F.coalesce("component", "old_component"))
        .fillna({"nb_merged": 1})
    )


@in_own_session
def _label_components(links: DataFrame, is_contracted: bool = False) -> DataFrame:
    """Return a materialized table mapping each vertex id to a numeric component ``label``."""
    # xxhash64 is one-to-one on a single 64-bit value, so initial labels cannot collide.
    initial_label = (
        F.col("id") if is_contracted else F.xxhash64(F.monotonically_increasing_id())
    )
    with cached_graph(links) as graph:
        initial_state = graph.vertices.select("id", initial_label.alias("label"))
        labels = iterate(initial_state, partial(graph.gather, label=F.min("label")))
        neighbor_labels = (
            graph.send(labels).select("id", F.col("label").alias("dst")).distinct()
        )
        label_pairs = salted_join(
            neighbor_labels, labels.toDF("id", "src"), "id", hot=graph.hubs
        )
        contracted_links = materialize_to_parquet(
            label_pairs.filter(F.col("src") < F.col("dst")).drop("id").distinct()
        )
    if contracted_links.isEmpty():
        return labels
    contracted_labels = _label_components(contracted_links, is_contracted=True).toDF(
        "label", "deeper"
    )
    joined_df = skew_aware_join(labels, contracted_labels, "label", "left")
    return materialize_to_parquet(
        joined_df.select("id", F.coalesce("deeper", "label").alias("label"))
    )
