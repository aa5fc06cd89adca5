"""Vertex and edge tables for the interaction graph, and their daily growth and churn.

Each clean event produces a user-to-product edge for its action and a seller-to-product offer
edge. Every function in this module scans the events once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows, position_in_order, translate
from brocante.functions.times import utc_day
from brocante.schema import (
    ACTIONS,
    EDGE_COLUMNS,
    OFFER,
    PRODUCT,
    PURCHASE,
    ROLE_FIELDS,
    SELLER,
    RELATIONSHIP_PRECEDENCE,
    USER,
)
from brocante.scratch import checkpointed
from brocante.sizing import in_small_tasks

# Sets of relationships are encoded as bitmasks, which Spark aggregates in a fixed-size buffer.
_RELATIONSHIP_BITS = {
    relationship: 1 << index
    for index, relationship in enumerate(RELATIONSHIP_PRECEDENCE)
}


def explode_event_edges() -> Column:
    """Explode each event into two (``src``, ``dst``, ``relationship``) rows."""
    product = F.col("product_id")
    return explode_rows(
        {"src": F.col("user_id"), "dst": product, "relationship": F.col("action_type")},
        {"src": F.col("seller_id"), "dst": product, "relationship": OFFER},
    )


def get_endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct ids that appear as an edge's source or destination."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def preferred_vertices(candidates: DataFrame) -> DataFrame:
    """Deduplicate vertices by id, preferring user over product over seller, then the smallest label.

    The result is independent of row order, so this can also merge vertices from separate batches.
    """
    attribute_columns = [name for name in candidates.columns if name != "id"]
    preferred = F.min(
        F.struct(
            position_in_order(F.col("type"), ROLE_FIELDS).alias("rank"),
            *attribute_columns,
        )
    )
    return (
        candidates.groupBy("id")
        .agg(preferred.alias("best"))
        .select("id", "best.*")
        .drop("rank")
    )


def build_vertices(events: DataFrame) -> DataFrame:
    """Build the vertex table, with one row per id. Product labels combine the id and the category.

    Spark needs a sort aggregate for the minimum of a string, so a hash aggregate deduplicates first.
    """
    category_by_role = {PRODUCT: F.col("product_cat")}
    candidate_rows = [
        {"id": F.col(field), "category": category_by_role.get(role), "rank": rank}
        for rank, (role, field) in enumerate(ROLE_FIELDS.items())
    ]
    return preferred_vertices(
        events.select(explode_rows(*candidate_rows))
        .groupBy("id", "category")
        .agg(F.lit(list(ROLE_FIELDS))[F.min("rank")].alias("type"))
        .select("id", "type", F.concat_ws(" - ", "id", "category").alias("label"))
    )


def build_edges(events: DataFrame) -> DataFrame:
    """Build the edge table, with one row per source, destination and relationship."""
    return events.select(explode_event_edges()).distinct()


def aggregate_edges(events: DataFrame) -> DataFrame:
    """Return one edge per directed pair, with its highest-precedence relationship and its event count."""
    pairs = (
        events.select(explode_event_edges(), "timestamp_ts")
        .groupBy("src", "dst")
        .agg(
            F.bit_or(_relationship_bit()).alias("bits"),
            F.count("*").alias("weight"),
            F.min("timestamp_ts").alias("first_seen"),
            F.max("timestamp_ts").alias("last_seen"),
        )
    )
    bitmask = F.col("bits")
    strongest = F.coalesce(
        *[
            F.when(_has_any_relationship(bitmask, name), name)
            for name in RELATIONSHIP_PRECEDENCE
        ]
    )
    return pairs.select(
        "src",
        "dst",
        strongest.alias("relationship"),
        F.bit_count(bitmask).alias("nb_relationships"),
        "weight",
        "first_seen",
        "last_seen",
    )


def compute_vertex_degrees(events: DataFrame) -> DataFrame:
    """Compute each vertex's type, out-degree, in-degree, buyer count and distinct neighbor count."""
    is_low_to_high = F.col("src") <= F.col("dst")
    undirected_pairs = (
        events.select(explode_event_edges())
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.bit_or(F.when(is_low_to_high, _relationship_bit()).otherwise(0)).alias(
                "up"
            ),
            F.bit_or(F.when(is_low_to_high, 0).otherwise(_relationship_bit())).alias(
                "down"
            ),
        )
    )
    endpoints = undirected_pairs.select(
        (F.col("low") != F.col("high")).alias("is_neighbor"),
        explode_rows(
            {"id": F.col("low"), "outgoing": F.col("up"), "incoming": F.col("down")},
            {"id": F.col("high"), "outgoing": F.col("down"), "incoming": F.col("up")},
        ),
    )
    vertex_type = (
        F.when(_has_any_relationship(F.bit_or("outgoing"), *ACTIONS), USER)
        .when(F.bit_or("incoming") > 0, PRODUCT)
        .otherwise(SELLER)
    )
    return endpoints.groupBy("id").agg(
        vertex_type.alias("type"),
        F.sum(F.bit_count("outgoing")).alias("out_degree"),
        F.sum(F.bit_count("incoming")).alias("in_degree"),
        F.count_if(_has_any_relationship(F.col("incoming"), PURCHASE)).alias(
            "nb_buyers"
        ),
        F.count_if("is_neighbor").alias("nb_neighbors"),
    )


@in_small_tasks
def daily_growth(events: DataFrame) -> DataFrame:
    """Count new and cumulative vertices and edges of each kind, for every day with events."""
    day = utc_day("timestamp_ts")
    product = F.col("product_id")
    elements = explode_rows(
        *[
            {"kind": role, "id": F.col(field), "to": ""}
            for role, field in ROLE_FIELDS.items()
        ],
        {"kind": F.col("action_type"), "id": F.col("user_id"), "to": product},
        {"kind": OFFER, "id": F.col("seller_id"), "to": product},
        # Emit a placeholder for the day so that days with no new vertices or edges still appear.
        {"kind": "day", "id": F.unix_date(day).cast("string"), "to": ""},
    )
    kinds = (*ROLE_FIELDS, *ACTIONS, OFFER)
    daily_counts = checkpointed(
        events.select(day.alias("event_day"), elements)
        .groupBy("kind", "id", "to")
        .agg(F.min("event_day").alias("event_day"))
        .groupBy("event_day")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    )
    # An unpartitioned window is safe: there is one row per calendar day regardless of event volume.
    running_window = Window.orderBy("event_day")
    totals = daily_counts.withColumns(
        {f"{kind}_total": F.sum(kind).over(running_window) for kind in kinds}
    )
    unpivoted_rows = [
        {"kind": kind, "nb_new": F.col(kind), "nb_total": F.col(f"{kind}_total")}
        for kind in kinds
    ]
    return totals.select("event_day", explode_rows(*unpivoted_rows))


def compute_daily_edge_churn(events: DataFrame) -> DataFrame:
    """Count the edges added, kept and removed in each day's graph relative to the previous day."""
    daily_edges = events.select(
        explode_event_edges(), utc_day("timestamp_ts").alias("day")
    ).distinct()
    # Each edge has at most one row per day, so the number of days bounds the window partition size.
    edge_window = Window.partitionBy(*EDGE_COLUMNS).orderBy("day")
    day, next_day = F.col("day"), F.date_add("day", 1)
    flagged_edges = daily_edges.withColumns(
        {
            "was_there": F.lag("day")
            .over(edge_window)
            .eqNullSafe(F.date_sub("day", 1)),
            "stays": F.lead("day").over(edge_window).eqNullSafe(next_day),
        }
    )
    changes = explode_rows(
        {
            "event_day": day,
            "change": F.when(F.col("was_there"), "kept").otherwise("added"),
        },
        {"event_day": next_day, "change": F.when(~F.col("stays"), "removed")},
    )
    change_counts = [
        F.count_if(F.col("change") == change).alias(f"nb_{change}")
        for change in ("added", "kept", "removed")
    ]
    return (
        flagged_edges.select("relationship", changes)
        .filter(F.col("change").isNotNull())
        .groupBy("event_day", "relationship")
        .agg(*change_counts)
    )


def _relationship_bit() -> Column:
    return translate(F.col("relationship"), _RELATIONSHIP_BITS, 0)


def _has_any_relationship(bitmask: Column, *relationships: str) -> Column:
    return (
        bitmask.bitwiseAND(sum(_RELATIONSHIP_BITS[name] for name in relationships)) != 0
    )
