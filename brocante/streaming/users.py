"""Streaming user tables: sessions and bot-like activity bursts.

Lateness is unbounded, so the history that late events can update is stored in time-sorted Parquet
rather than in a state store. Each batch reads only the time slots affected by its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import count_action, sum_columns
from brocante.functions.times import (
    ACTIVITY_WINDOWS,
    HOUR,
    SlidingWindow,
    floor_time,
    shift_time,
    period_index,
    window_bounds,
)
from brocante.operators.events import clean_events
from brocante.operators.incremental import read_matching_rows
from brocante.operators.joins import union_by_name
from brocante.operators.ordering import top_n_per_group
from brocante.operators.versions import keep_latest_by_key
from brocante.operators.visits import SESSION_GAP, assemble_sessions, session_pieces
from brocante.schema import LIKE
from brocante.sources.store import Batch, Store, Table
from brocante.streaming.jobs import TableJob

SESSION_PIECES = Table(
    "session_pieces",
    "user_id string, slot timestamp, product_id string, first_at timestamp, last_at timestamp, "
    "nb_events bigint, nb_achat bigint, revenue double",
    day_of="slot",
)
# A session has one row per hour it spans, so nearby sessions can be looked up by an event's hour.
SESSION_HOURS = Table(
    "sessions",
    "user_id string, session_start timestamp, session_end timestamp, nb_events bigint, "
    "nb_products bigint, nb_achat bigint, revenue double, hour timestamp, deleted boolean",
    fold=keep_latest_by_key("user_id", "session_start", "hour"),
    day_of="hour",
)
USER_PANES = Table(
    "user_panes",
    "user_id string, pane timestamp, product_id string, nb_events bigint, nb_aime bigint",
    day_of="pane",
)
BURSTS = Table(
    "bursts",
    "user_id string, window_start timestamp, window_end timestamp, nb_events bigint, "
    "nb_products bigint, nb_aime bigint",
    fold=keep_latest_by_key("user_id", "window_start"),
)


def session_job(gap: int = SESSION_GAP) -> TableJob:
    """Incrementally sessionize each user's events. Read the result with `read_sessions`.

    Each batch reloads the partial aggregates of stored sessions near its events and merges them with
    the new ones. A session is tombstoned when its start time is no longer valid, because a late event
    extended it backward or merged it into another session.
    """
    key_cols = ["user_id", "session_start", "hour"]

    def prepare(events: DataFrame) -> DataFrame:
        required_cols = [
            "user_id",
            "product_id",
            "timestamp_ts",
            "action_type",
            "price",
        ]
        return clean_events(events).select(*required_cols)

    def update(events: DataFrame, batch: Batch) -> None:
        new_partials = batch.write(SESSION_PIECES, session_pieces(events, gap))
        lookup_hours = _explode_periods("first_at", "last_at", HOUR, margin=gap).alias(
            "hour"
        )
        nearby_sessions = read_matching_rows(
            batch, SESSION_HOURS, new_partials.select("user_id", lookup_hours)
        )
        nearby_sessions = nearby_sessions.drop("hour").distinct()
        slots = _explode_periods("session_start", "session_end", gap).alias("slot")
        existing_partials = read_matching_rows(
            batch, SESSION_PIECES, nearby_sessions.select("user_id", slots)
        )
        sessions = assemble_sessions(new_partials.unionByName(existing_partials), gap)
        changes = (
            sessions.withColumn("deleted", F.lit(False))
            .unionByName(nearby_sessions.withColumn("deleted", F.lit(True)))
            .withColumn("hour", _explode_periods("session_start", "session_end", HOUR))
        )
        batch.write(SESSION_HOURS, top_n_per_group(changes, key_cols, ["deleted"], 1))

    return TableJob("sessions", prepare, update)


def read_sessions(store: Store) -> DataFrame:
    """Return one row per session, including open sessions."""
    return store.read(
        SESSION_HOURS, lambda df: df.filter(F.col("hour") <= F.col("session_start"))
    ).drop("hour")


def burst_job(
    min_events: int = 10, windowing: SlidingWindow = ACTIVITY_WINDOWS
) -> TableJob:
    """Upsert an alert into `BURSTS` for each user and window with at least ``min_events`` events."""

    def prepare(events: DataFrame) -> DataFrame:
        pane = floor_time("timestamp_ts", windowing.pane).alias("pane")
        return clean_events(events).select("user_id", pane, "product_id", "action_type")

    def update(events: DataFrame, batch: Batch) -> None:
        counts = events.groupBy("user_id", "pane", "product_id").agg(
            F.count("*").alias("nb_events"), count_action(LIKE).alias("nb_aime")
        )
        new_counts = batch.write(USER_PANES, counts)
        lookup_margin = windowing.length - windowing.pane
        panes = _explode_periods(
            "pane", "pane", windowing.pane, margin=lookup_margin
        ).alias("pane")
        existing_counts = read_matching_rows(
            batch, USER_PANES, new_counts.select("user_id", panes)
        )
        alerts = (
            union_by_name(
                new_counts.withColumn("touched", F.lit(True)), existing_counts
            )
            .groupBy("user_id", windowing.of("pane"))
            .agg(
                *sum_columns("nb_events", "nb_aime"),
                F.count_distinct("product_id").alias("nb_products"),
                F.bool_or("touched").alias("touched"),
            )
            .filter(F.col("touched") & (F.col("nb_events") >= min_events))
        )
        batch.write(BURSTS, alerts.select("*", *window_bounds()))

    return TableJob("bursts", prepare, update)


def _explode_periods(
    start_col: str, end_col: str, period_seconds: int, margin: int = 0
) -> Column:
    """Explode a time range, padded by ``margin`` seconds, into the start time of each period it overlaps."""
    first_index = period_index(shift_time(start_col, -margin), period_seconds)
    last_index = period_index(shift_time(end_col, margin), period_seconds)
    period_starts = F.transform(
        F.sequence(first_index, last_index),
        lambda n: F.timestamp_seconds(n * period_seconds),
    )
    return F.explode(period_starts)
