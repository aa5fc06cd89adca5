"""Referential integrity and consistency checks across the stored vertex, edge and KPI logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.operators.joins import HotKeys, salted_join, union_by_name
from brocante.schema import EDGE_COLUMNS, UNIQUE_COUNT_COLUMNS
from brocante.scratch import checkpointed


def flag_missing_endpoints(
    edges: DataFrame, vertices: DataFrame, *scope_columns: str
) -> DataFrame:
    """Add ``missing``, which names the endpoint with no vertex (src, dst or both) and is otherwise null.

    A vertex must also match the edge on ``scope_columns``.
    """
    edges = checkpointed(edges)
    vertex_ids = checkpointed(vertices.select(*scope_columns, "id").distinct())
    flagged_edges = edges
    for endpoint in ("src", "dst"):
        join_key = [*scope_columns, endpoint]
        endpoint_lookup = vertex_ids.toDF(*join_key).withColumn(
            f"has_{endpoint}", F.lit(True)
        )
        flagged_edges = salted_join(
            flagged_edges,
            endpoint_lookup,
            join_key,
            "left",
            HotKeys.find(edges, join_key),
        )
    no_src = F.col("has_src").isNull()
    no_dst = F.col("has_dst").isNull()
    missing = F.when(no_src & no_dst, "both").when(no_src, "src").when(no_dst, "dst")
    return flagged_edges.select(*edges.columns, missing.alias("missing"))


def dangling_edges(edge_log: DataFrame, vertex_log: DataFrame) -> DataFrame:
    """Return distinct edges with an endpoint missing from every batch, with their batch count and last batch id."""
    edges = edge_log.groupBy(*EDGE_COLUMNS).agg(
        F.count_distinct("batch_id").alias("nb_batches"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return (
        flag_missing_endpoints(edges, vertex_log)
        .filter(F.col("missing").isNotNull())
        .select(*EDGE_COLUMNS, "missing", "nb_batches", "last_batch_id")
    )


def audit_batches(
    vertex_log: DataFrame, edge_log: DataFrame, kpi_log: DataFrame
) -> DataFrame:
    """Report each batch's vertex and edge counts, with a ``status`` naming the first failed consistency check."""
    vertices = vertex_log.select("batch_id", "id").distinct()
    edges = flag_missing_endpoints(
        edge_log.select("batch_id", *EDGE_COLUMNS).distinct(), vertices, "batch_id"
    )
    expected_vertices = sum(F.col(name) for name in UNIQUE_COUNT_COLUMNS.values())
    batch_stats = [
        vertices.groupBy("batch_id").agg(F.count("*").alias("vertex_count")),
        edges.groupBy("batch_id").agg(
            F.count("*").alias("edge_count"), F.count("missing").alias("dangling_edges")
        ),
        kpi_log.select(
            "batch_id", "total_events", expected_vertices.alias("expected_vertices")
        ),
    ]
    count_columns = ("vertex_count", "edge_count", "dangling_edges")
    no_vertices, no_edges, no_dangling_edges = (
        F.col(name) == 0 for name in count_columns
    )
    status = (
        F.when(F.col("total_events").isNull(), "no_kpis")
        .when((F.col("total_events") == 0) & no_vertices & no_edges, "empty")
        .when(no_vertices, "no_vertices")
        .when(no_edges, "no_edges")
        .when(
            no_dangling_edges & (F.col("vertex_count") == F.col("expected_vertices")),
            "ok",
        )
        .otherwise("mismatch")
    )
    return (
        union_by_name(*batch_stats)
        .groupBy("batch_id")
        .agg(
            *[F.zeroifnull(F.max(name)).alias(name) for name in count_columns],
            *[
                F.max(name).alias(name)
                for name in ("expected_vertices", "total_events")
            ],
        )
        .select("batch_id", *count_columns, "expected_vertices", status.alias("status"))
    )
