"""Activity metrics over sliding event-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows
from brocante.functions.measures import (
    activity_metrics,
    count_action,
    total_revenue,
    sum_columns,
)
from brocante.functions.times import (
    ACTIVITY_WINDOWS,
    DAY,
    HOUR,
    MINUTE,
    SlidingWindow,
    floor_time,
    shift_time,
    period_index,
    window_bounds,
)
from brocante.operators.ordering import with_running_aggregates
from brocante.schema import PURCHASE, WINDOW_KEY
from brocante.scratch import checkpointed

CANDIDATE_DELAYS = (0, 30, 2 * MINUTE, 10 * MINUTE, HOUR, DAY)


def aggregate_window_activity(
    events: DataFrame, windowing: SlidingWindow = ACTIVITY_WINDOWS
) -> DataFrame:
    """Aggregate events, likes, intents, purchases and revenue per window (batch or streaming)."""
    metrics = events.groupBy(windowing.of("timestamp_ts")).agg(*activity_metrics())
    return metrics.select(*window_bounds(), *metrics.columns[1:])


def detect_activity_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 3
) -> DataFrame:
    """Return windows with at least ``min_events`` and ``factor`` times the previous hour's event rate."""
    panes = events.groupBy(
        floor_time("timestamp_ts", ACTIVITY_WINDOWS.pane).alias("pane")
    ).agg(F.count("*").alias("nb_events"), count_action(PURCHASE).alias("nb_achat"))
    # Windows overlap, so sum only each one's first pane to avoid double counting the previous hour.
    first_pane_events = F.when(
        F.col("pane") == F.col("window.start"), F.col("nb_events")
    )
    windows = (
        panes.select("*", ACTIVITY_WINDOWS.of("pane"))
        .groupBy(*window_bounds())
        .agg(
            *sum_columns("nb_events", "nb_achat"),
            F.sum(first_pane_events).alias("opening_events"),
        )
    )
    # Partition by day for parallelism, replicating the previous day's last hour into each partition.
    window_day = period_index("window_start", DAY)
    partition_days = F.sequence(
        window_day, period_index(shift_time("window_start", HOUR), DAY)
    )
    previous_hour_window = (
        Window.partitionBy("day")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-HOUR, -1)
    )
    hourly_rate = F.col("nb_events") * (HOUR // ACTIVITY_WINDOWS.length)
    return (
        windows.withColumn("day", F.explode(partition_days))
        .withColumn(
            "previous_hour_events",
            F.zeroifnull(F.sum("opening_events").over(previous_hour_window)),
        )
        .filter((F.col("day") == window_day) & (F.col("nb_events") >= min_events))
        .filter(hourly_rate >= factor * F.col("previous_hour_events"))
        .select(*WINDOW_KEY, "nb_events", "nb_achat", "previous_hour_events")
    )


def simulate_watermark_drops(
    events: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute the late data that each watermark delay, in seconds, would drop.

    The watermark is assumed to advance after every arrival, to the maximum event time so far minus
    the delay. An event is dropped from any window ending at or before the watermark set by earlier
    arrivals. It counts as ``nb_lost`` if dropped from both its windows, ``nb_half_lost`` if from one.
    """
    slide = ACTIVITY_WINDOWS.slide
    arrivals = events.groupBy(
        F.unix_micros("landed_at").alias("landed"),
        (period_index("timestamp_ts", slide) * slide).alias("pane"),
    ).agg(
        F.count("*").alias("events"),
        total_revenue().alias("revenue"),
        F.max(F.unix_seconds("timestamp_ts")).alias("newest"),
    )
    with_max_event_time = with_running_aggregates(
        checkpointed(arrivals),
        "landed",
        {"clock": (F.max, "newest")},
        block_width=MINUTE * 1_000_000,
        strictly_before=True,
    )

    def build_drop_metrics(delay: int) -> dict:
        lateness = F.col("clock") - delay - F.col("pane")
        misses_first_window = lateness >= slide
        misses_both_windows = lateness >= ACTIVITY_WINDOWS.length
        metric_exprs = {
            "nb_events": F.col("events"),
            "nb_lost": F.when(misses_both_windows, F.col("events")),
            "nb_half_lost": F.when(
                misses_first_window & ~misses_both_windows, F.col("events")
            ),
            "lost_revenue": F.when(misses_both_windows, F.col("revenue")),
        }
        metric_aggs = {
            name: F.zeroifnull(F.sum(expr)) for name, expr in metric_exprs.items()
        }
        return {"delay_seconds": delay, **metric_aggs}

    return with_max_event_time.select(
        explode_rows(*[build_drop_metrics(delay) for delay in delays])
    )
