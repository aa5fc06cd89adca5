"""End-to-end pipeline that builds window aggregates, a graph and KPIs from JSON-lines events."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.dashboard import load_output
from brocante.functions.times import ACTIVITY_WINDOWS, SlidingWindow
from brocante.operators import serving
from brocante.operators.events import valid_events, filter_non_null_ids
from brocante.operators.windows import aggregate_window_activity
from brocante.schema import EDGE_SCHEMA, VERTEX_SCHEMA
from brocante.scratch import materialize_to_parquet
from brocante.session import run_concurrently
from brocante.sources import files, ownership
from brocante.sources.feed import FILES_PER_BATCH, read_feed, stream_feed
from brocante.sources.store import Store
from brocante.sources.tables import conform_to_schema
from brocante.streaming.graph import BUILDERS, graph_job, snapshot_job
from brocante.streaming.jobs import AppendJob, JobFolders, TableJob, run_together
from brocante.streaming.windows import WATERMARK_DELAY, WINDOWS, window_job

INPUT_DIR = "data/input_json"
OUTPUT_DIR = "output"
CHECKPOINT_DIR = "checkpoints"
INTERVAL = "5 seconds"


def run(
    spark: SparkSession,
    input_dir: str = INPUT_DIR,
    output_dir: str = OUTPUT_DIR,
    checkpoint_dir: str = CHECKPOINT_DIR,
    *,
    files_per_batch: int | None = FILES_PER_BATCH,
    interval: str | None = INTERVAL,
    windowing: SlidingWindow = ACTIVITY_WINDOWS,
    lateness: int = WATERMARK_DELAY,
    per_batch: bool = False,
    write_aliases: bool = True,
    extra_jobs: Sequence[AppendJob | TableJob] = (),
) -> None:
    """Stream events from ``input_dir`` and keep the window, vertex, edge and KPI tables up to date.

    The graph and KPIs are cumulative or, with ``per_batch``, cover only the latest micro-batch.
    Windows, graph and any ``extra_jobs`` are separate queries, and each resumes from its own
    checkpoint. If one fails, the others are stopped and the error is raised. With ``interval=None``
    the call returns once the available files are processed; otherwise it runs until it is stopped.

    After a `rebuild`, the queries first restore their state by replaying the input in one batch.
    """
    for folder in (input_dir, output_dir, checkpoint_dir):
        files.make_folder(spark, folder)
    folders = JobFolders(output_dir, checkpoint_dir)
    jobs = [
        window_job(windowing, lateness),
        (snapshot_job if per_batch else graph_job)(write_aliases=write_aliases),
    ]
    if rebuilt_jobs := [job for job in jobs if job.was_rebuilt(spark, output_dir)]:
        run_together(
            rebuilt_jobs,
            stream_feed(spark, input_dir, files_per_batch=None),
            folders,
            interval=None,
        )
    run_together(
        [*jobs, *extra_jobs],
        stream_feed(spark, input_dir, files_per_batch),
        folders,
        interval,
    )


def status(spark: SparkSession, output_dir: str = OUTPUT_DIR) -> DataFrame:
    """Summarize any job's output folder in one row: KPIs, graph size and the latest window."""
    return get_output_status(load_output(spark, output_dir))


def get_output_status(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute the `status` row from already loaded output tables."""
    latest_window_df = serving.get_latest_windows(tables["windows"], 1)
    metrics = {
        "vertex_count": conform_to_schema(tables["vertices"], VERTEX_SCHEMA).agg(
            F.count_distinct("id")
        ),
        "edge_count": conform_to_schema(tables["edges"], EDGE_SCHEMA)
        .distinct()
        .agg(F.count("*")),
        "newest_window_start": latest_window_df.agg(F.max("window_start")),
        "newest_window_events": latest_window_df.agg(F.max("nb_events")),
    }
    scalars = [metric_df.scalar().alias(name) for name, metric_df in metrics.items()]
    return serving.get_latest_kpis(tables["kpis"]).select("*", *scalars).fillna(0)


def rebuild(
    spark: SparkSession, input_dir: str = INPUT_DIR, output_dir: str = OUTPUT_DIR
) -> dict[str, DataFrame]:
    """Run a full refresh of the four output tables from all input files, and return them by name.

    This is a batch run, so no event is dropped as late. The JSON is parsed once for all four tables,
    and no table is replaced until all are written. Stop any stream writing to the output first; it
    can resume afterwards.
    """
    valid_df = materialize_to_parquet(
        valid_events(read_feed(spark, input_dir)).drop("timestamp", "user_city")
    )
    outputs = {WINDOWS: aggregate_window_activity(valid_df)}
    outputs |= {
        table: build(filter_non_null_ids(valid_df)) for table, build in BUILDERS.items()
    }
    with ExitStack() as stack:
        batches, writes = {}, []
        for table, df in outputs.items():
            default_job = window_job() if table is WINDOWS else graph_job()
            owner = (
                ownership.get_table_owner(spark, output_dir, table.name)
                or default_job.name
            )
            ownership.claim_table(spark, output_dir, table.name, owner, adopt=True)
            if owner not in batches:
                batches[owner] = stack.enter_context(
                    Store(spark, output_dir, owner).next_batch(afresh=True)
                )
            writes.append(partial(batches[owner].write, table, df))
        return {
            table.name: df
            for table, df in zip(outputs, run_concurrently(spark, *writes))
        }
