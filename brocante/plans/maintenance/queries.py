"""Jobs that validate and update stored output. Updates only modify a copy in ``work_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brocante.operators import integrity, upserts
from brocante.operators.graph_tables import build_vertices, explode_event_edges
from brocante.operators.kpis import compute_cumulative_kpis
from brocante.operators.versions import (
    compact_windows,
    get_first_seen_edges,
    get_latest_vertices,
)
from brocante.operators.windows import aggregate_window_activity
from brocante.plans.inputs import (
    DELIVERY_STARTS,
    read_clean_interactions,
    read_valid_interactions,
)
from brocante.scratch import create_scratch_folder
from brocante.sources.archive import archive_delivery, describe_archive, read_archive
from brocante.sources.replay import in_delivery
from brocante.sources.snapshots import publish
from brocante.sources.store import Store
from brocante.sources.tables import read_table


def snapshot_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored batch is complete, empty, or has missing or inconsistent tables."""
    table_names = ("stored_vertices", "stored_edges", "stored_kpis")
    return integrity.audit_batches(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def graph_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored edges whose source or destination is missing from the stored vertices."""
    edges = read_table(spark, data_dir, "stored_edges")
    return integrity.dangling_edges(
        edges, read_table(spark, data_dir, "stored_vertices")
    )


def kpis_from_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative KPIs after each stored batch without reading any events."""
    kpis = read_table(spark, data_dir, "stored_kpis")
    return compute_cumulative_kpis(kpis, read_table(spark, data_dir, "stored_vertices"))


def window_log_compact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the window update log to the latest row per window and publish the result."""
    windows = compact_windows(read_table(spark, data_dir, "stored_windows"))
    return publish(windows, work_dir or create_scratch_folder(spark), "windows")


def windows_backfill_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute all windows, including late events, and upsert them into the stored windows."""
    store = Store(spark, work_dir or create_scratch_folder(spark), "window_backfill")
    stored_windows = compact_windows(read_table(spark, data_dir, "stored_windows"))
    upserts.seed_table(store, upserts.WINDOW_VERSIONS, stored_windows)
    return upserts.upsert_windows(
        store, aggregate_window_activity(read_valid_interactions(spark, data_dir))
    )


def vertices_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert vertices from the interactions into the stored vertices and report the changes."""
    store = Store(spark, work_dir or create_scratch_folder(spark), "vertex_upsert")
    stored_vertices = get_latest_vertices(
        read_table(spark, data_dir, "stored_vertices")
    )
    upserts.seed_table(store, upserts.VERTEX_VERSIONS, stored_vertices)
    return upserts.upsert_vertices(
        store, build_vertices(read_clean_interactions(spark, data_dir))
    )


def edges_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the stored edge log and the edges from the interactions into one table."""
    store = Store(spark, work_dir or create_scratch_folder(spark), "edge_merge")
    stored_edges = get_first_seen_edges(read_table(spark, data_dir, "stored_edges"))
    upserts.seed_table(
        store,
        upserts.DISTINCT_EDGES,
        stored_edges.withColumnRenamed("batch_id", "first_batch_id"),
    )
    return upserts.merge_edges(
        store, read_clean_interactions(spark, data_dir).select(explode_event_edges())
    )


def events_daily_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery_starts: Sequence[datetime] = DELIVERY_STARTS,
) -> DataFrame:
    """Archive clean events by event date, one delivery at a time, and return an archive summary."""
    events = read_clean_interactions(spark, data_dir)
    archive_dir = f"{work_dir or create_scratch_folder(spark)}/archive"
    for delivery in range(1, len(delivery_starts) + 2):
        archive_delivery(
            events.filter(in_delivery(delivery, delivery_starts)), archive_dir, delivery
        )
    return describe_archive(read_archive(spark, archive_dir))
