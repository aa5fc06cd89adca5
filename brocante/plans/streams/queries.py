"""Streaming jobs that run until all recorded interactions are processed.

Jobs whose results depend on arrival time replay the table in deliveries split by ``landed_at``.
All other jobs stream the table's files in place. If ``work_dir`` is set, they persist their tables
and checkpoint there, and the next run reads only new files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brocante.plans.inputs import DELIVERY_STARTS
from brocante.schema import WINDOW_KEY
from brocante.sources.replay import Deliveries
from brocante.sources.store import Store
from brocante.sources.tables import read_table, stream_table
from brocante.streaming import (
    events,
    graph,
    intents,
    products,
    sketches,
    users,
    windows,
)
from brocante.streaming.backtest import (
    map_batches_to_deliveries,
    replay_continuously,
    replay_with_restarts,
)
from brocante.streaming.jobs import JobFolders, TableJob


def stream_window_activity(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: Sequence[datetime] = DELIVERY_STARTS,
) -> DataFrame:
    """Build the live window table, excluding late events dropped by the two-minute watermark."""
    job = windows.window_job()
    folders = JobFolders.scratch(spark)
    replay_continuously(
        job, _build_window_deliveries(spark, data_dir, delivery_starts), folders
    )
    return job.store(spark, folders.output).read(windows.WINDOWS)


def stream_windows_closed(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: Sequence[datetime] = DELIVERY_STARTS,
) -> DataFrame:
    """Return the windows finalized by the watermark, each appended once."""
    job = windows.closed_window_job()
    folders = JobFolders.scratch(spark)
    replay_continuously(
        job, _build_window_deliveries(spark, data_dir, delivery_starts), folders
    )
    return job.read(spark, folders.output)


def stream_windows_restart(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: Sequence[datetime] = DELIVERY_STARTS,
) -> DataFrame:
    """Run the job once per delivery and return the windows updated by each delivery."""
    job = windows.window_job()
    folders = JobFolders.scratch(spark)
    deliveries = _build_window_deliveries(spark, data_dir, delivery_starts)
    last_batch_ids = replay_with_restarts(job, deliveries, folders)
    window_log = job.store(spark, folders.output).log(windows.WINDOWS)
    return map_batches_to_deliveries(
        window_log.select("batch_id", *WINDOW_KEY, "nb_events", "nb_achat"),
        last_batch_ids,
    )


def stream_graph_batch_snapshots(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: Sequence[datetime] = DELIVERY_STARTS,
) -> DataFrame:
    """Return the non-cumulative KPIs and graph size from each delivery's published snapshot."""
    job = graph.snapshot_job()
    folders = JobFolders.scratch(spark)
    deliveries = Deliveries(
        read_table(spark, data_dir, "interactions"), delivery_starts
    )
    last_batch_ids = replay_continuously(job, deliveries, folders)
    return map_batches_to_deliveries(
        graph.get_snapshot_sizes(job.store(spark, folders.output)), last_batch_ids
    )


def stream_graph_vertices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the interactions into the live vertex table."""
    job = graph.graph_job([graph.VERTEX_STEP], name="vertices")
    return _run_job(job, spark, data_dir, work_dir).read(graph.VERTICES)


def stream_graph_edges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the interactions into the live edge table."""
    job = graph.graph_job([graph.EDGE_STEP], name="edges")
    return _run_job(job, spark, data_dir, work_dir).read(graph.EDGES)


def stream_kpis_cumulative(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one row of cumulative KPIs over all streamed events, with exact distinct counts."""
    job = graph.graph_job([graph.KPI_STEP], name="kpis")
    return graph.read_current_kpis(_run_job(job, spark, data_dir, work_dir))


def stream_events_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of valid events."""
    return _run_job(events.dedup_job(), spark, data_dir, work_dir).read(
        events.UNIQUE_EVENTS
    )


def stream_category_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly activity and revenue per catalog category."""
    job = products.category_job(read_table(spark, data_dir, "listings"))
    return _run_job(job, spark, data_dir, work_dir).read(products.CATEGORY_HOURS)


def stream_trending_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the five most active products per hour, with their counts for the previous hour."""
    return _run_job(products.trending_job(), spark, data_dir, work_dir).read(
        products.TRENDING
    )


def stream_product_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each product's latest known seller, category and price."""
    job = products.product_state_job()
    return _run_job(job, spark, data_dir, work_dir).read(products.PRODUCT_STATE)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than thirty minutes."""
    return users.read_sessions(_run_job(users.session_job(), spark, data_dir, work_dir))


def stream_user_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts for users with ten or more events in a minute."""
    return _run_job(users.burst_job(), spark, data_dir, work_dir).read(users.BURSTS)


def stream_intent_purchases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match purchases to the intents that preceded them by up to one day."""
    return _run_job(intents.match_job(), spark, data_dir, work_dir).read(
        intents.MATCHES
    )


def stream_abandoned_intents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the intents that have no matching purchase after a full day."""
    return _run_job(intents.abandonment_job(), spark, data_dir, work_dir).read(
        intents.ABANDONED_INTENTS
    )


def stream_window_uniques_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct user, product and seller counts in hourly windows."""
    return _run_job(sketches.uniques_job(), spark, data_dir, work_dir).read(
        sketches.WINDOW_UNIQUES
    )


def stream_hot_keys_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find hot keys: users, products and sellers that account for at least 0.2% of events."""
    return _run_job(sketches.hot_key_job(), spark, data_dir, work_dir).read(
        sketches.HOT_KEYS
    )


def _build_window_deliveries(
    spark: SparkSession, data_dir: str, delivery_starts: Sequence[datetime]
) -> Deliveries:
    required_columns = ["landed_at", "timestamp", "action_type", "price"]
    return Deliveries(
        read_table(spark, data_dir, "interactions").select(*required_columns),
        delivery_starts,
    )


def _run_job(
    job: TableJob, spark: SparkSession, data_dir: str, work_dir: str | None
) -> Store:
    folders = JobFolders.under(work_dir) if work_dir else JobFolders.scratch(spark)
    return job.catch_up(stream_table(spark, data_dir, "interactions"), folders)
