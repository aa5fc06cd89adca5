"""Sketch-based streaming estimates whose state does not grow with id cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.times import HOUR, MINUTE, SlidingWindow, window_bounds
from brocante.operators.events import clean_events, explode_roles
from brocante.operators.sketches import id_sketch_aggs
from brocante.operators.versions import keep_latest_by_key
from brocante.schema import ROLE_FIELDS, WINDOW_KEY
from brocante.sources.store import Table
from brocante.streaming.jobs import ROCKSDB_STATE_SETTINGS, TableJob

AUDIENCE_WINDOWS = SlidingWindow(length=HOUR, slide=30 * MINUTE)

WINDOW_UNIQUES = Table(
    "window_uniques",
    "window_start timestamp, window_end timestamp, nb_events bigint, "
    "unique_users bigint, unique_products bigint, unique_sellers bigint",
    fold=keep_latest_by_key(*WINDOW_KEY),
)
HOT_KEYS = Table(
    "hot_ids",
    "type string, id string, estimated_events bigint, total_events bigint",
    whole=True,
)


def uniques_job(
    windowing: SlidingWindow = AUDIENCE_WINDOWS, lateness: int | None = None
) -> TableJob:
    """Maintain approximate distinct user, product and seller counts per window in `WINDOW_UNIQUES`.

    Each window's state is three HLL sketches. State is retained indefinitely so that all late events
    are counted, unless ``lateness`` sets a watermark delay, in seconds, after which it can be evicted.
    """

    def prepare(events: DataFrame) -> DataFrame:
        cleaned = clean_events(events)
        if lateness is not None:
            cleaned = cleaned.withWatermark("timestamp_ts", f"{lateness} seconds")
        estimates = [
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in id_sketch_aggs().items()
        ]
        return (
            cleaned.groupBy(windowing.of("timestamp_ts"))
            .agg(F.count("*").alias("nb_events"), *estimates)
            .select("*", *window_bounds())
        )

    return TableJob(
        "uniques",
        prepare,
        lambda changed, batch: batch.write(WINDOW_UNIQUES, changed),
        output_mode="update",
        settings=ROCKSDB_STATE_SETTINGS,
    )


def hot_key_job(frequency_threshold: float = 0.002) -> TableJob:
    """Write the most frequent ids seen so far to `HOT_KEYS` after each batch.

    Every id whose fraction of events reaches ``frequency_threshold`` is included, and none below half
    of that. The state is one frequent-items sketch per role, which overestimates by less than a
    quarter of the threshold.
    """
    top_k = math.ceil(2 / frequency_threshold)
    max_items_tracked = math.ceil(12 / frequency_threshold)

    def prepare(events: DataFrame) -> DataFrame:
        frequent_items = F.call_function(
            "approx_top_k", F.col("id"), F.lit(top_k), F.lit(max_items_tracked)
        )
        return (
            clean_events(events)
            .select(explode_roles())
            .groupBy("type")
            .agg(frequent_items.alias("frequent"), F.count("*").alias("total_events"))
            .select(
                "type",
                F.inline("frequent").alias("id", "estimated_events"),
                "total_events",
            )
            .filter(
                F.col("estimated_events")
                >= 0.75 * frequency_threshold * F.col("total_events")
            )
        )

    return TableJob(
        "hot_ids",
        prepare,
        lambda hot_keys, batch: batch.write(HOT_KEYS, hot_keys),
        output_mode="complete",
        state_partitions=len(ROLE_FIELDS),
    )
