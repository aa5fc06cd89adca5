"""Streaming jobs that write event-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brocante.operators.events import CANONICAL_COLUMNS, clean_events, valid_events
from brocante.operators.incremental import append_new_rows
from brocante.schema import EVENT_DETAILS_SCHEMA
from brocante.sources.store import Table
from brocante.streaming.jobs import AppendJob, TableJob

UNIQUE_EVENTS = Table(
    "unique_events",
    f"timestamp_ts timestamp, {EVENT_DETAILS_SCHEMA}",
    day_of="timestamp_ts",
)


def clean_event_job() -> AppendJob:
    """Build a job that appends clean events, including duplicate and late ones, in the nine canonical columns."""

    def prepare(events: DataFrame) -> DataFrame:
        return clean_events(events).select(*CANONICAL_COLUMNS)

    schema = f"timestamp string, timestamp_ts timestamp, {EVENT_DETAILS_SCHEMA}"
    return AppendJob("clean_events", schema, prepare)


def dedup_job() -> TableJob:
    """Build a job that deduplicates valid events into `UNIQUE_EVENTS`, however late a duplicate arrives.

    Duplicates share the original's event time, so each batch is checked against only the day
    partitions it touches in the target table. This avoids an unbounded state store.
    """
    return TableJob(
        "dedup",
        lambda events: valid_events(events).select(*UNIQUE_EVENTS.columns),
        lambda events, batch: append_new_rows(batch, UNIQUE_EVENTS, events),
    )
