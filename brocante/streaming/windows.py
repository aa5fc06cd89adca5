"""Windowed streaming activity aggregations with an event-time watermark.

The watermark lags the maximum event time by ``lateness``. Events are dropped from windows that end
at or before the watermark, and Spark evicts those windows, which keeps the state small.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import activity_metrics
from brocante.functions.times import (
    ACTIVITY_WINDOWS,
    MINUTE,
    SlidingWindow,
    window_bounds,
)
from brocante.operators.events import valid_events
from brocante.operators.versions import keep_latest_by_key
from brocante.schema import WINDOW_KEY, WINDOW_SCHEMA
from brocante.sources.store import Batch, Table
from brocante.streaming.jobs import AppendJob, TableJob

WATERMARK_DELAY = 2 * MINUTE
# Each task pre-aggregates its events by window, so it sends only a few rows to the state store.
STATE_PARTITIONS = 2

WINDOWS = Table(
    "windows", WINDOW_SCHEMA, fold=keep_latest_by_key(*WINDOW_KEY), published=True
)


def window_job(
    windowing: SlidingWindow = ACTIVITY_WINDOWS,
    lateness: int = WATERMARK_DELAY,
    state_partitions: int | None = STATE_PARTITIONS,
) -> TableJob:
    """Upsert the running totals of the windows changed by each batch into `WINDOWS`."""

    def update(changed: DataFrame, batch: Batch) -> None:
        min_window_start = batch.cache(changed).agg(F.min("window_start")).scalar()
        batch.write(
            WINDOWS,
            changed,
            lambda published: published.filter(
                F.col("window_start") >= min_window_start
            ),
        )

    prepare = partial(
        _aggregate_watermarked_activity, windowing=windowing, lateness=lateness
    )
    return TableJob(
        "windows",
        prepare,
        update,
        output_mode="update",
        state_partitions=state_partitions,
    )


def closed_window_job(
    windowing: SlidingWindow = ACTIVITY_WINDOWS,
    lateness: int = WATERMARK_DELAY,
    state_partitions: int | None = STATE_PARTITIONS,
) -> AppendJob:
    """Append each window once, after the watermark has passed it and its totals are final."""
    prepare = partial(
        _aggregate_watermarked_activity, windowing=windowing, lateness=lateness
    )
    return AppendJob("closed_windows", WINDOW_SCHEMA, prepare, state_partitions)


def _aggregate_watermarked_activity(
    events: DataFrame, windowing: SlidingWindow, lateness: int
) -> DataFrame:
    watermarked = valid_events(events).withWatermark(
        "timestamp_ts", f"{lateness} seconds"
    )
    # Spark's watermark starts at the Unix epoch, which would close pre-1970 windows before any event arrives.
    # To avoid that, the event-time column is the window end, clamped to at least one second after the epoch.
    closes_at = F.greatest("window.end", F.timestamp_seconds(F.lit(1))).alias(
        "closes_at", metadata=watermarked.schema["timestamp_ts"].metadata
    )
    return (
        watermarked.select(windowing.of("timestamp_ts"), "action_type", "price")
        .select(*window_bounds(), closes_at, "action_type", "price")
        .groupBy(*WINDOW_KEY, "closes_at")
        .agg(*activity_metrics())
        .drop("closes_at")
    )
