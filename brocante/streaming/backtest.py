"""Backtest a streaming job by replaying historical data one delivery at a time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brocante.sources.replay import Deliveries
from brocante.streaming.jobs import AppendJob, JobFolders, TableJob, supervise


def replay_continuously(
    job: AppendJob | TableJob, deliveries: Deliveries, folders: JobFolders
) -> dict[int, int]:
    """Replay deliveries through one running query, fully processing each before landing the next.

    Returns the last batch id for each delivery.
    """
    query = job.start(deliveries.stream(), folders, interval="0 seconds")
    last_batch_ids = {}
    try:
        for number in deliveries:
            query.processAllAvailable()
            last_batch_ids[number] = _get_last_batch_id(query)
    finally:
        query.stop()
    return last_batch_ids


def replay_with_restarts(
    job: AppendJob | TableJob, deliveries: Deliveries, folders: JobFolders
) -> dict[int, int]:
    """Like `replay_continuously`, but restart from the checkpoint for each delivery, as a scheduler would.

    Each run stops once it has caught up. A final run executes with no new data.
    """
    stream, last_batch_ids = deliveries.stream(), {}
    for number in deliveries:
        query = job.start(stream, folders)
        supervise(query)
        last_batch_ids[number] = _get_last_batch_id(query)
    supervise(job.start(stream, folders))
    return last_batch_ids


def map_batches_to_deliveries(
    log_df: DataFrame, last_batch_ids: Mapping[int, int]
) -> DataFrame:
    """Replace a log's ``batch_id`` with the number of the ``delivery`` that the batch processed."""
    when_clauses = [
        F.when(F.col("batch_id") <= last_id, n)
        for n, last_id in sorted(last_batch_ids.items())
    ]
    delivery = F.coalesce(*when_clauses, F.lit(None).cast("int"))
    return log_df.select(delivery.alias("delivery"), "*").drop("batch_id")


def _get_last_batch_id(query: StreamingQuery) -> int:
    """Return the last executed batch id, ignoring idle progress updates, which report the next id."""
    return max(
        progress.batchId
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    )
