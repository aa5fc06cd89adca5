"""Jobs that process the JSON feed. Jobs that need a feed folder restore it from ``feed_lines``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante import application, dashboard
from brocante.operators.feed_quality import audit_files, quarantine
from brocante.operators.joins import union_by_name
from brocante.operators.serving import get_latest_kpis
from brocante.plans.inputs import FEED_DELIVERY_STARTS, read_clean_interactions
from brocante.schema import WINDOW_SCHEMA, folder_names
from brocante.scratch import create_scratch_folder, materialize_to_parquet
from brocante.sources.clickstream import clicks_to_events
from brocante.sources.feed import FILES_PER_BATCH, read_feed, stream_feed, write_feed
from brocante.sources.replay import deliver_feed, restore_feed
from brocante.sources.snapshots import OUTPUT_TABLES, read_first_non_empty
from brocante.sources.store import Store
from brocante.sources.tables import conform_to_schema, read_table
from brocante.streaming.events import clean_event_job
from brocante.streaming.graph import snapshot_job
from brocante.streaming.jobs import JobFolders, supervise


def marketplace_stream_job(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the full application on the feed and return the status of its output tables.

    The restored files are processed in arrival order, with no delay between micro-batches.
    """
    folders = JobFolders.scratch(spark)
    application.run(
        spark,
        _restore_feed_folder(spark, data_dir),
        folders.output,
        folders.checkpoints,
        files_per_batch=files_per_batch,
        interval=None,
    )
    return application.status(spark, folders.output)


def batch_rebuild_from_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild all four output tables from the feed in one batch run and return the window table."""
    output_dir = work_dir or create_scratch_folder(spark)
    return application.rebuild(
        spark, _restore_feed_folder(spark, data_dir), output_dir
    )["windows"]


def marketplace_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: Sequence[datetime] = FEED_DELIVERY_STARTS,
) -> DataFrame:
    """Return dashboard metrics at startup and after each delivery, with each batch replacing the graph."""
    feed_dir = create_scratch_folder(spark)
    folders = JobFolders.scratch(spark)
    pages = dashboard.poll_dashboard(spark, folders.output, seconds=0)
    store = snapshot_job().store(spark, folders.output)

    def poll_metrics(delivery: int) -> DataFrame:
        page = next(pages)
        node_count = page.nodes.agg(F.count("*")).scalar().alias("node_count")
        metric_columns = [
            "total_events",
            "revenue",
            "vertex_count",
            "edge_count",
            node_count,
            "newest_window_start",
        ]
        return application.get_output_status(page.tables).select(
            F.lit(delivery).alias("delivery"), *metric_columns
        )

    delivery_metrics = [poll_metrics(0)]
    for delivery in deliver_feed(
        read_table(spark, data_dir, "feed_lines"), delivery_starts, feed_dir
    ):
        previous_batch_count = store.batch_count()
        _process_available_files(spark, feed_dir, folders, per_batch=True)
        if store.batch_count() > previous_batch_count:
            delivery_metrics.append(
                poll_metrics(delivery).filter(F.col("total_events") > 0)
            )
    return union_by_name(*delivery_metrics)


def live_output_rebuild_resume(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: Sequence[datetime] = FEED_DELIVERY_STARTS,
    rebuild_at: int = 3,
) -> DataFrame:
    """Return published table counts after each delivery, with a mid-stream rebuild to recover late events."""
    feed_dir = create_scratch_folder(spark)
    folders = JobFolders.scratch(spark)
    delivery_counts = []
    for delivery in deliver_feed(
        read_table(spark, data_dir, "feed_lines"), delivery_starts, feed_dir
    ):
        if delivery == rebuild_at:
            application.rebuild(spark, feed_dir, folders.output)
        else:
            _process_available_files(spark, feed_dir, folders)
        delivery_counts.append(
            materialize_to_parquet(
                _count_published_rows(spark, folders.output).select(
                    F.lit(delivery).alias("delivery"), "*"
                )
            )
        )
        if delivery == rebuild_at:
            # Restart the streams so that they recover their watermark before more files arrive.
            _process_available_files(spark, feed_dir, folders)
    return union_by_name(*delivery_counts)


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into the eight event fields. Malformed lines become all-null rows."""
    return read_feed(spark, _restore_feed_folder(spark, data_dir))


def stream_feed_clean_events(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the feed into a table of clean events."""
    job = clean_event_job()
    folders = JobFolders.scratch(spark)
    supervise(
        job.start(
            stream_feed(spark, _restore_feed_folder(spark, data_dir), files_per_batch),
            folders,
        )
    )
    return job.read(spark, folders.output)


def feed_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine each line the graph job would drop, with its location and rejection reason."""
    store = Store(spark, work_dir or create_scratch_folder(spark), "quarantine")
    return quarantine(store, read_table(spark, data_dir, "feed_lines"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's usable events, time range and the file it duplicates, if any."""
    return audit_files(read_table(spark, data_dir, "feed_lines"))


def events_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean interactions to a JSON feed folder and read them back."""
    feed_dir = create_scratch_folder(spark)
    write_feed(read_clean_interactions(spark, data_dir), feed_dir)
    return read_feed(spark, feed_dir)


def events_from_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ``events`` clickstream table to marketplace events."""
    table_names = ("events", "customer", "nation", "part", "lineitem")
    return clicks_to_events(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def _process_available_files(
    spark: SparkSession, feed_dir: str, folders: JobFolders, per_batch: bool = False
) -> None:
    paths = (feed_dir, folders.output, folders.checkpoints)
    application.run(
        spark, *paths, files_per_batch=None, interval=None, per_batch=per_batch
    )


def _count_published_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build the dashboard from the published folders, as an external reader would, and count rows."""
    published_tables = {
        name: read_first_non_empty(spark, output_dir, folder_names(name))[1]
        for name in OUTPUT_TABLES
    }
    tables = dashboard.build_dashboard(published_tables).tables
    windows = conform_to_schema(tables["windows"], WINDOW_SCHEMA)
    metrics = {
        "vertex_count": tables["vertices"].agg(F.count("*")),
        "edge_count": tables["edges"].agg(F.count("*")),
        "window_count": windows.agg(F.count("*")),
        "window_events": windows.agg(F.sum("nb_events")),
    }
    metric_columns = [metric.scalar().alias(name) for name, metric in metrics.items()]
    return (
        get_latest_kpis(tables["kpis"])
        .select("total_events", *metric_columns)
        .fillna(0)
    )


def _restore_feed_folder(spark: SparkSession, data_dir: str) -> str:
    lines = read_table(spark, data_dir, "feed_lines")
    return restore_feed(lines, f"{create_scratch_folder(spark)}/feed")
